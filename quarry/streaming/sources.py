"""File stream sources with arrival-order columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARRIVAL_COLUMNS = ["_file_time", "_row"]


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching the table stored as ``<name>.parquet`` (a file or a folder of files)."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None,
                with_arrival: bool = False) -> DataFrame:
    """Stream the Parquet files under ``path`` in arrival order, with a declared schema.

    With ``with_arrival`` each row carries its file's modification time and its row index in
    the file, which order rows of one micro-batch by arrival.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    if with_arrival:
        df = df.select("*", F.unix_micros(F.col("_metadata.file_modification_time")).alias("_file_time"),
                       F.col("_metadata.row_index").alias("_row"))
    return df
