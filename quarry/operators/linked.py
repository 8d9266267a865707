"""Groups of linked things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import written


def least_reachable(links: DataFrame) -> DataFrame:
    """For every linked number, the least one that it reaches over any number of links: id, least.

    ``links`` has two columns of whole numbers without nulls, in either direction. In each pass, a number
    tells what it has reached to its neighbours and to the one that it stood for, and takes over what
    that one has reached. Ways already found are doubled so, and long chains need few passes.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    both = written(links.select(a.alias("a"), b.alias("b")).union(links.select(b, a)).distinct(), "links")
    reached = both.select(F.col("a").alias("id"), F.col("a").alias("least")).distinct()
    before = None
    while True:
        told = (both.join(reached.select(F.col("id").alias("b"), F.col("least").alias("offer")), "b")
                .join(reached.withColumnRenamed("id", "a"), "a"))
        heard = (reached.union(told.select("a", "offer")).union(told.select("least", "offer"))
                 .groupBy("id").agg(F.min("least").alias("via")))
        further = heard.select(F.col("id").alias("via"), F.col("via").alias("least"))
        reached = written(heard.join(further, "via").select("id", "least"), "reached")
        # What is reached only ever gets smaller.
        total = reached.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return reached
        before = total
