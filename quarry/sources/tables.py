"""Tables stored as Parquet under one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_tag, work_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table lazily; projections and filters applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder that all machines share and read back.

    For a step that several later ones use: its files outlive any executor.
    """
    path = work_path(df.sparkSession, "steps", f"{name}-{fresh_tag()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
