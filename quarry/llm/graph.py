"""Connected components of link tables that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _to_least_below(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them; ``a`` is the larger end."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    ends = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return ends.where("a <> b").union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least id that each linked id reaches, as columns ``id`` and ``component_id``.

    ``edges`` has two id columns, in either direction; repeated and self links do no harm, and a
    null end is ignored. Ids without a link to another are not returned. Stars are contracted in
    turns, so the number of passes grows with the logarithm of the graph's size. Each pass is a
    stored table.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    current = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    before = None
    while True:
        current = stored(_to_least_below(_to_least_neighbour(current)), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (current.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .union(current.select("b", "b").distinct()))
