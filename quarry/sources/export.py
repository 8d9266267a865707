"""A side effect for every row: each input slice writes its rows to its own file.

Every slice (partition) writes an Arrow-batched Parquet file named after its partition number.
The file is first written under a hidden temporary name and then moved into place, so a retried
or speculative attempt replaces the file whole: readers never see a partial file and a slice
never appears twice. Files are written through ``pyarrow.fs``, so the folder may be local,
HDFS or an object store.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY = "slice int, rows bigint, file string"


def _slice_writer(folder: str):
    def write(batches):
        from pyarrow import fs as pafs

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        filesystem, root = pafs.FileSystem.from_uri(folder)
        final = f"{root}/part-{part:05d}.parquet"
        temp = f"{root}/.part-{part:05d}-{attempt}-{uuid.uuid4().hex}.tmp"
        writer = None
        rows = 0
        try:
            for batch in batches:
                if writer is None:
                    writer = pq.ParquetWriter(temp, batch.schema, filesystem=filesystem)
                writer.write_batch(batch)
                rows += batch.num_rows
        finally:
            if writer is not None:
                writer.close()
        if writer is not None:
            filesystem.move(temp, final)
        yield pa.RecordBatch.from_pydict(
            {"slice": [part], "rows": [rows], "file": [final if rows or writer else ""]},
            schema=pa.schema([("slice", pa.int32()), ("rows", pa.int64()), ("file", pa.string())]))

    return write


def export_slices(df: DataFrame, folder: str) -> int:
    """Write every partition of ``df`` to ``folder/part-NNNNN.parquet``; return the row count.

    ``folder`` must be new or hold only files of an earlier attempt of this same export.
    """
    from pyarrow import fs as pafs

    filesystem, root = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(root, recursive=True)
    summary = df.mapInArrow(_slice_writer(folder), _SUMMARY)
    total = summary.agg(F.sum("rows").alias("rows")).first()["rows"]
    return int(total or 0)
