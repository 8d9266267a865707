"""CSV files with or without a header line.

Text is written and read without trimming, so leading and trailing spaces survive a round trip;
nulls are written as empty unquoted fields and timestamps as ISO-8601 text with microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV part files under ``path``."""
    (df.write.mode(mode).options(**_KEEP_SPACES)
       .option("header", str(header).lower())
       .option("timestampFormat", TIMESTAMP_FORMAT)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV with names from the header line.

    Without ``schema`` the column types are inferred from the values in one pass over the
    data; passing a schema skips that pass, which is what large inputs should do.
    """
    reader = (spark.read.options(**_KEEP_SPACES)
              .option("header", str(header).lower())
              .option("timestampFormat", TIMESTAMP_FORMAT))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_headerless(spark: SparkSession, path: str, names: Sequence[str],
                        schema: StructType | str | None = None) -> DataFrame:
    """Read CSV whose first line is data, naming the columns by position."""
    df = read_csv(spark, path, schema=schema, header=False)
    if len(df.columns) != len(names):
        raise ValueError(f"file has {len(df.columns)} columns, {len(names)} names given")
    return df.toDF(*names)
