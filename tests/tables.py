"""Writing small made-up tables in the stored layout (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_table(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    return path
