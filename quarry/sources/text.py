"""Plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row (``value``) per line; blank lines are kept.

    By default a line ends at LF, CR or CRLF. With ``line_sep`` only that separator ends a
    line, so for example ``"\n"`` keeps a carriage return left at the end of a line.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def write_text_lines(df: DataFrame, column: str, path: str, order_by: str | None = None,
                     mode: str = "overwrite") -> None:
    """Write one line per row, each followed by a line feed.

    With ``order_by``, rows are range-partitioned and sorted so that the part files, read in
    name order, hold the lines in that order.
    """
    out = df.select(F.col(column).alias("value"), *([F.col(order_by)] if order_by else []))
    if order_by:
        out = out.orderBy(order_by).select("value")
    out.write.mode(mode).option("lineSep", "\n").text(path)
