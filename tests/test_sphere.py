"""Nearest neighbours and groups on the sphere, against the distances of all pairs."""

import csv
import math
import os
import random
import re

import pytest

from quarry.operators.sphere import nearest_places, places_within_reach
from quarry.plans import airports
from tests.compare import duck

TIE = 1e-6


def _km(a, b):
    """Great-circle distance by the angle between two directions."""
    x, y = ([math.cos(math.radians(p)) * math.cos(math.radians(q)),
             math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))]
            for p, q in (a, b))
    cross = math.hypot(x[1] * y[2] - x[2] * y[1], x[2] * y[0] - x[0] * y[2], x[0] * y[1] - x[1] * y[0])
    return 6371.0 * math.atan2(cross, sum(i * j for i, j in zip(x, y)))


def _check(got, places):
    assert len(got) == len(places) and {r[0] for r in got} == set(places)
    for own, nearest, km in got:
        away = {i: _km(places[own], p) for i, p in places.items() if i != own}
        if not away:
            assert nearest is None and km is None
            continue
        least = min(away.values())
        assert km == pytest.approx(least, rel=1e-9, abs=1e-9)
        assert away[nearest] <= least + TIE * 1.001
        assert nearest <= min(i for i, d in away.items() if d <= least + TIE * 0.999)


def _found(spark, places):
    rows = [(i, float(a), float(b)) for i, (a, b) in places.items()]
    df = spark.createDataFrame(rows, "number long, lat double, lon double").repartition(3)
    return [tuple(r) for r in nearest_places(df, "number", "lat", "lon").collect()]


def test_nearest_places_match_all_pairs(spark):
    rng = random.Random(2)
    spots = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(80)]
    spots += [(47 + rng.gauss(0, 1e-3), 8 + rng.gauss(0, 1e-3)) for _ in range(80)]  # a dense town
    spots += [(10, 180), (10, -180), (10.5, -179.9), (90, 20), (90, -70), (89.9, 100), (-90, 0)]
    spots += [(0, 0)] * 30 + [(0, 1e-12), (5, 5), (5, 5), (-5, 5.0), (-5, 5 + 1e-11)]
    numbers = rng.sample(range(-500, 500), len(spots))
    _check(_found(spark, dict(zip(numbers, spots))), dict(zip(numbers, spots)))


def test_few_places(spark):
    for places in ({}, {7: (1, 2)}, {1: (0, 0), 2: (0, 180)}, {1: (90, 0), 2: (-90, 0), 3: (-90, 50)},
                   {4: (3, 3), 2: (3, 3)}):
        _check(_found(spark, places), places)


def _groups(places, leg):
    """Least reachable id and group size, by walking over all pairs."""
    found, todo = {}, sorted(places)
    for start in todo:
        if start in found:
            continue
        group, edge = {start}, [start]
        while edge:
            here = edge.pop()
            new = [i for i in places if i not in group and _km(places[here], places[i]) <= leg]
            group.update(new)
            edge += new
        found.update({i: (start, len(group)) for i in group})
    return found


def _reached(spark, places, leg):
    rows = [(i, float(a), float(b)) for i, (a, b) in places.items()]
    df = spark.createDataFrame(rows, "number long, lat double, lon double").repartition(3)
    return {r[0]: (r[1], r[2]) for r in places_within_reach(df, "number", "lat", "lon", leg).collect()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    spots = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(250)]
    spots += [(rng.gauss(20, 1), rng.gauss(20, 1)) for _ in range(100)]  # a dense region
    # A chain, the 180th meridian, a pole, and places just within and just beyond a leg of another.
    spots += [(-60, 4.0 * i) for i in range(30)] + [(5, 179), (5, -179), (89, 0), (89, 180)]
    degrees = math.degrees(900 / 6371.0)
    spots += [(-85, 0), (-85 + degrees - 1e-7, 0), (-85 + 2 * degrees + 1e-7, 0)]
    places = dict(zip(rng.sample(range(-500, 500), len(spots)), spots))
    assert _reached(spark, places, 900.0) == _groups(places, 900.0)


def test_groups_of_facing_rows_need_narrow_boxes(spark):
    gap = math.degrees(500 / 6371.0)
    for off, groups in ((-2e-7, 1), (2e-7, 2)):
        places = {i: (0.0, -i * 1e-4) for i in range(40)}
        places |= {100 + i: (0.0, gap + off + i * 1e-4) for i in range(40)}
        got = _reached(spark, places, 500.0)
        assert len(set(got.values())) == groups and len(got) == 80


def test_groups_of_few_places(spark):
    for places in ({}, {7: (1, 2)}, {1: (0, 0), 2: (0, 180)}, {4: (3, 3), 2: (3, 3)}):
        assert _reached(spark, places, 500.0) == _groups(places, 500.0)


def _stored_airports(tables):
    places, number = {}, re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
    for _, value in duck(tables, "SELECT line_id, value FROM airport_lines ORDER BY line_id"):
        fields = next(csv.reader([value.removesuffix("\r")]), [])
        if len(fields) == 12 and re.fullmatch(r"[+-]?[0-9]+", fields[0]) and all(
                number.fullmatch(f) for f in fields[6:8]):
            spot = tuple(map(float, fields[6:8]))
            if abs(spot[0]) <= 90 and abs(spot[1]) <= 180 and abs(int(fields[0])) < 2 ** 63:
                places.setdefault(int(fields[0]), spot)
    return places


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_airports_of_the_stored_lines(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    places = _stored_airports(tables)
    got = [(r["airport_number"], r["nearest_number"], r["distance_km"])
           for r in airports.airport_nearest_neighbour(spark, tables).collect()]
    assert places
    _check(got, places)
    groups = {r["airport_number"]: (r["group_number"], r["n_airports"])
              for r in airports.airport_hop_groups(spark, tables).collect()}
    assert groups == _groups(places, 500.0)
