"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_tag, work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet and read back.

    Later steps then start from files that outlive any executor, and a table used several times is
    computed once. Every call writes to a folder of its own.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{fresh_tag()}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """The same rows, marked to be sent to every task if they are at most ``rows``.

    For the narrow side of a join with texts, which then need not be shuffled. A larger side is joined
    by shuffling both.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
