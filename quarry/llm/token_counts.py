"""Token totals by source, language and tokenizer version, maintained from changes.

A change adds a document's tokens to the totals or takes them back: an insert counts +1, a delete -1,
and a revision takes the old count back and adds the new one. A batch of changes is summed up and
appended as a small table of its own. Then one row in the commit log makes it count. A batch that is
delivered again, or that was cut off before its commit, leaves the totals as they are: of all
attempts at a batch, only the one that the log names first counts. Nothing written is ever changed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.bpe import encoder
from quarry.session import fresh_tag

KEYS = ("source", "lang", "tokenizer_version")
_SUMS = "source string, lang string, tokenizer_version string, documents long, tokens long"


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The documents' columns but the text, and ``n_tokens`` of the whole text; 0 for a null one."""
    kept = documents.drop("n_tokens", "text")
    names = [*kept.columns, "n_tokens"]

    def run(batches):
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(batch.num_columns - 1))
            counts = [len(ids) // 4 for ids in encoder(vocabulary).encode(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())],
                                             names)

    schema = T.StructType([*kept.schema.fields, T.StructField("n_tokens", T.LongType())])
    return documents.select(*[F.col(f"`{c}`") for c in kept.columns], "text").mapInArrow(run, schema)


def changes(counted: DataFrame, sign: int, version: str | Column) -> DataFrame:
    """Signed changes from counted documents: 1 to insert them, -1 to delete them."""
    version = F.lit(version) if isinstance(version, str) else version
    return counted.select("source", "lang", version.alias("tokenizer_version"),
                          F.lit(sign).cast("long").alias("sign"), "n_tokens")


class TokenTotals:
    """Totals in a folder that all machines share."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")
        # Empty first parts, so that both tables can be read before the first batch.
        self._append(spark.createDataFrame([], "batch string, attempt string"), "log")
        self._append(spark.createDataFrame([], f"{_SUMS}, batch string, attempt string"), "sums")

    def _append(self, rows: DataFrame, table: str) -> None:
        rows.write.mode("append").parquet(f"{self._folder}/{table}")

    def _log(self) -> DataFrame:
        return self._spark.read.schema("batch string, attempt string").parquet(f"{self._folder}/log")

    def apply(self, batch: str, changed: DataFrame) -> bool:
        """Commit a batch of changes once; returns False if it was committed before.

        ``changed`` has source, lang, tokenizer_version, sign and n_tokens. A null key forms a group
        of its own, and a null count adds no tokens.
        """
        if self._log().where(F.col("batch") == batch).take(1):
            return False
        attempt = fresh_tag()
        sums = changed.groupBy(*KEYS).agg(
            F.sum("sign").alias("documents"),
            F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
        self._append(sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}), "sums")
        self._append(self._spark.createDataFrame([(batch, attempt)], "batch string, attempt string"),
                     "log")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens for each source, language and tokenizer version that has any."""
        counted = self._log().groupBy("batch").agg(F.min("attempt").alias("attempt"))
        sums = self._spark.read.schema(f"{_SUMS}, batch string, attempt string").parquet(
            f"{self._folder}/sums")
        return (sums.join(counted, ["batch", "attempt"], "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))
