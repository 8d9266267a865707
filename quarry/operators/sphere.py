"""Nearest neighbours and groups of near places on a sphere.

Places are points in space, so nothing special happens at the poles or the 180th meridian. Space is cut
into cubes. Whatever lies within a cube's width of a place is in the 27 cubes around it, so a neighbour
found there at most that far away is the nearest one. Places without such a neighbour look again in wider
cubes. The first cubes are so narrow that none is crowded: a dense town is settled before they grow.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.linked import least_reachable
from quarry.sources.tables import written

EARTH_RADIUS_KM = 6371.0
# Widths of the cubes, in radii: about 6 m at first, the sphere's diameter at last.
_WIDTHS = [2.0 ** -e for e in range(20, -2, -3)]
# Places that one of the first cubes may hold, unless even the narrowest ones hold more.
_CROWD = 64


def on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """x, y and z of a place on the unit sphere, from degrees."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def arc_km(a: str, b: str) -> Column:
    """Length of the great circle between two points, exact for near and for opposite ones."""
    norm = lambda sign: F.sqrt(sum((F.col(f"{a}.{c}") + sign * F.col(f"{b}.{c}"))
                                   * (F.col(f"{a}.{c}") + sign * F.col(f"{b}.{c}")) for c in "xyz"))
    return 2 * EARTH_RADIUS_KM * F.atan2(norm(-1), norm(1))


def _cell(point: str, width: float, offset: Column | None = None) -> Column:
    at = [F.floor(F.col(f"{point}.{c}") / F.lit(width)) for c in "xyz"]
    if offset is not None:
        at = [a + offset[c] for a, c in zip(at, "xyz")]
    return F.struct(*at)


def _first_width(points: DataFrame) -> int:
    """Which of the widths to begin with."""
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("width"), _cell("point", w).alias("cell"))
                                for i, w in enumerate(_WIDTHS)])).alias("at")
    fullest = points.select(cells).groupBy("at").count().groupBy("at.width").agg(F.max("count").alias("most"))
    return max((r["width"] for r in fullest.where(F.col("most") <= _CROWD).collect()), default=0)


def nearest_places(places: DataFrame, id_col: str, latitude: str, longitude: str,
                   tie_km: float = 1e-6) -> DataFrame:
    """For each id: the distance to the nearest other one, and its id.

    Ids are distinct. Of several within ``tie_km`` of the least distance, the smallest id is taken. A sole
    place has null in both. Returns ``id_col``, nearest and distance_km.
    """
    # Ids at the same place are one point, however many they are.
    place = [F.col(latitude).alias("lat"), F.col(longitude).alias("lon")]
    points = written(places.groupBy(*place).agg(F.min(id_col).alias("id"), F.count("*").alias("n")).select(
        "id", "n", F.struct(*[c.alias(n) for n, c in zip("xyz", on_sphere(F.col("lat"), F.col("lon")))])
        .alias("point"), "lat", "lon"), "places")
    around = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip("xyz", offset)])
                                 for offset in itertools.product((-1, 0, 1), repeat=3)]))
    found, waiting = [], points
    for width in _WIDTHS[_first_width(points):]:
        others = points.select(F.col("id").alias("other"), F.col("point").alias("there"),
                               _cell("point", width).alias("cell"))
        pairs = (waiting.select("id", "n", "point", around.alias("offset"))
                 .withColumn("cell", _cell("point", width, F.col("offset")))
                 .join(others, "cell").where("id <> other")
                 .select("id", F.when(F.col("n") == 1, arc_km("point", "there")).alias("km"), "other",
                         arc_km("point", "there").alias("apart")))
        # Where several ids share a place they are 0 km apart, and others only count as ties.
        least = pairs.groupBy("id").agg(F.coalesce(F.min("km"), F.lit(0.0)).alias("km"))
        near = (pairs.drop("km").join(least, "id").where(F.col("apart") <= F.col("km") + tie_km)
                .groupBy("id").agg(F.min("other").alias("other")))
        here = written(waiting.join(least, "id", "left").join(near, "id", "left")
                       .withColumn("km", F.when(F.col("n") > 1, F.lit(0.0)).otherwise(F.col("km"))),
                       "nearest-places")
        # A straight line of the cubes' width spans this much of the sphere.
        reach = 2 * EARTH_RADIUS_KM * math.asin(width / 2) - tie_km
        sure = F.lit(width == _WIDTHS[-1]) | F.coalesce(F.col("km") <= reach, F.lit(False))
        found.append(here.where(sure).select("lat", "lon", "id", "km", "other"))
        waiting = here.where(~sure).select(*points.columns)
        if waiting.isEmpty():
            break
    # The second id of a place is the neighbour of its first.
    shared = points.where("n > 1").select("lat", "lon", F.col("id").alias("first"))
    second = (places.select(*place, F.col(id_col).alias("id")).join(shared, ["lat", "lon"])
              .where("id <> first").groupBy("lat", "lon").agg(F.min("id").alias("second")))
    known = functools.reduce(DataFrame.union, found).join(second, ["lat", "lon"], "left")
    beside = F.when(F.col("own") == F.col("id"), F.col("second")).otherwise(F.col("id"))
    return (places.select(*place, F.col(id_col).alias("own")).join(known, ["lat", "lon"])
            .select(F.col("own").alias(id_col), F.least("other", beside).alias("nearest"),
                    F.col("km").alias("distance_km")))


# Boxes this much narrower follow when those of one width leave it open whether two cubes are linked.
_NARROWER = 4
# Two places in one of the last boxes are less than half a millimetre apart.
_LAST_BOX_KM = 2.5e-7


def _boxes(points: DataFrame, width: float, *groups: str) -> DataFrame:
    """What lies in each cube of a width: the least id, the number of ids, the extent and one place."""
    extent = [f(F.col(f"point.{c}")).alias(f"{n}_{c}") for c in "xyz" for n, f in (("low", F.min), ("high", F.max))]
    return (points.groupBy(*groups, _cell("point", width).alias("cell"))
            .agg(F.min("id").alias("id"), F.count("*").alias("n"), F.min("point").alias("point"), *extent))


def _square(differences: list[Column]) -> Column:
    return sum(d * d for d in differences)


def places_within_reach(places: DataFrame, id_col: str, latitude: str, longitude: str,
                        leg_km: float) -> DataFrame:
    """Groups of places that can be reached from one another in legs of at most ``leg_km``.

    Ids are distinct whole numbers. Returns ``id_col``, group (the least id of the group) and n_places. A
    distance within a millimetre of ``leg_km`` may count either way.

    All places in a cube whose diagonal is one leg are linked, so only cubes have to be linked with each
    other, and there are no more of them than fit on the sphere. Two cubes are linked if one place in each
    is near enough, and not if their contents lie too far apart. Where neither is sure, both are cut into
    smaller boxes, of which only those near enough to matter are compared. No dense region is paired off.
    """
    reach = 2 * math.sin(min(leg_km / EARTH_RADIUS_KM, math.pi) / 2)
    width = reach / math.sqrt(3.0001)
    points = written(places.select(F.col(id_col).alias("id"), F.struct(
        *[c.alias(n) for n, c in zip("xyz", on_sphere(F.col(latitude), F.col(longitude)))]).alias("point")),
        "places")
    cubes = written(_boxes(points, width), "cubes")
    side = lambda boxes, name: boxes.select(F.struct(*boxes.columns).alias(name))
    # A leg spans up to two cubes' borders. Of two opposite directions one is enough.
    around = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip("xyz", offset)])
                                 for offset in itertools.product(range(-2, 3), repeat=3)
                                 if offset > (0, 0, 0)]))
    beside = F.struct(*[F.col(f"a.cell.{c}") + F.col(f"offset.{o}")
                        for c, o in zip(cubes.schema["cell"].dataType.names, "xyz")])
    pairs = (side(cubes, "a").select("a", around.alias("offset")).withColumn("beside", beside)
             .join(side(cubes, "b"), F.col("beside") == F.col("b.cell"))
             .select(F.col("a.id").alias("one"), F.col("b.id").alias("other"), "a", "b"))
    apart = _square([F.col(f"a.point.{c}") - F.col(f"b.point.{c}") for c in "xyz"])
    gap = _square([F.greatest(F.col(f"a.low_{c}") - F.col(f"b.high_{c}"),
                              F.col(f"b.low_{c}") - F.col(f"a.high_{c}"), F.lit(0.0)) for c in "xyz"])
    links = []
    while True:
        judged = written(pairs.where(gap <= reach ** 2).select(
            "one", "other", F.col("a.cell").alias("a"), F.col("b.cell").alias("b"),
            (apart <= reach ** 2).alias("near")), "box-pairs")
        links.append(judged.where("near").select("one", "other").distinct())
        unsure = judged.join(links[-1], ["one", "other"], "left_anti").drop("near")
        if width * EARTH_RADIUS_KM < _LAST_BOX_KM or unsure.isEmpty():
            break
        within = unsure.select(F.col("a").alias("outer")).union(unsure.select("b")).distinct()
        inner = _boxes(points.withColumn("outer", _cell("point", width)).join(within, "outer", "left_semi"),
                       width / _NARROWER, "outer")
        pairs = (unsure.withColumnsRenamed({"a": "in_a", "b": "in_b"})
                 .join(side(inner, "a"), F.col("in_a") == F.col("a.outer"))
                 .join(side(inner, "b"), F.col("in_b") == F.col("b.outer")).select("one", "other", "a", "b"))
        width /= _NARROWER
    groups = cubes.select("cell", "id", "n").join(
        least_reachable(functools.reduce(DataFrame.union, links)), "id", "left").select(
        "cell", "n", F.coalesce("least", "id").alias("group"))
    sizes = groups.groupBy("group").agg(F.sum("n").alias("n_places"))
    return (points.select(F.col("id").alias(id_col), _cell("point", reach / math.sqrt(3.0001)).alias("cell"))
            .join(groups.select("cell", "group").join(sizes, "group"), "cell")
            .select(id_col, "group", "n_places"))
