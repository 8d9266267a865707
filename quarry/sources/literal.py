"""Small literal tables given in code."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_values(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """Distribute literal rows with an explicit schema (no inference pass)."""
    return spark.createDataFrame([tuple(r) for r in rows], schema=schema)
