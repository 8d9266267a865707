"""A keyed table that streaming micro-batches upsert into.

Every micro-batch writes its rows to its own folder ``batch_id=N``; a replayed batch rewrites
that same folder, so replays never duplicate rows. The current table keeps, for each key, the
row that is greatest by the table's version order.

Every ``snapshot_every`` batches the merged table is also written, whole, to
``_snapshots/upto=N`` (hidden from the batch folders by its leading underscore). Reading then
merges only the latest snapshot with the batches written after it, so the cost of a read is
bounded by the table's size plus recent changes rather than by its whole history. Writes never
delete anything: a replayed batch rewrites its own folder and, when it closes a snapshot
interval, its own snapshot, with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.operators.relational import latest_per_key

BATCH = "batch_id"
SNAPSHOTS = "_snapshots"


class KeyedTable:
    """Rows keyed by ``keys``; ``version(df)`` gives the columns that decide which row wins
    (compared left to right, larger wins)."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType,
                 version: Callable[[DataFrame], Sequence[Column]], snapshot_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.version = version
        self.snapshot_every = snapshot_every
        self.full_schema = StructType(list(schema.fields) + [StructField(BATCH, LongType())])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch (idempotent for a given batch_id), then a snapshot when due."""
        batch.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/{BATCH}={batch_id}")
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            merged = self._merged(batch.sparkSession, upto=batch_id)
            merged.write.mode("overwrite").parquet(self._snapshot_path(batch_id))

    def stored(self, spark: SparkSession) -> DataFrame:
        """Every row of every batch folder, with its ``batch_id``."""
        try:
            return spark.read.schema(self.full_schema).parquet(self.path)
        except Exception as err:  # no batch written yet
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return spark.createDataFrame([], self.full_schema)
            raise

    def read(self, spark: SparkSession, columns: Sequence[str] | None = None) -> DataFrame:
        """The current table: one row per key."""
        current = self._merged(spark, upto=None)
        return current.select(*(columns or [f.name for f in self.schema.fields]))

    def snapshot_ids(self) -> list[int]:
        """Batch ids closed by a completely written snapshot, ascending."""
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(self.path)
        folder = f"{root}/{SNAPSHOTS}"
        infos = filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
        ids = []
        for info in infos:
            name = info.base_name
            if info.type == pafs.FileType.Directory and name.startswith("upto="):
                done = filesystem.get_file_info(f"{folder}/{name}/_SUCCESS")
                if done.type == pafs.FileType.File:
                    ids.append(int(name[len("upto="):]))
        return sorted(ids)

    def _snapshot_path(self, batch_id: int) -> str:
        return f"{self.path}/{SNAPSHOTS}/upto={batch_id}"

    def _merged(self, spark: SparkSession, upto: int | None) -> DataFrame:
        """One row per key over the latest snapshot at or below ``upto`` and the batches after
        it (up to ``upto``); every row keeps its ``batch_id``."""
        usable = [i for i in self.snapshot_ids() if upto is None or i <= upto]
        rows = self.stored(spark)
        if upto is not None:
            rows = rows.where(F.col(BATCH) <= upto)
        if usable:
            last = usable[-1]
            snapshot = spark.read.schema(self.full_schema).parquet(self._snapshot_path(last))
            rows = rows.where(F.col(BATCH) > last).unionByName(snapshot)
        return latest_per_key(rows, self.keys, list(self.version(rows)))
