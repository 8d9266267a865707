"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__"):
        return float(f"{float(v):.6g}")
    return v


def normalised(rows) -> list[str]:
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(spark_rows, expected_rows):
    got, want = normalised(spark_rows), normalised(expected_rows)
    if got != want:
        only_got = sorted(set(got) - set(want))[:3]
        only_want = sorted(set(want) - set(got))[:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only ours {only_got}; "
                             f"only expected {only_want}")
