"""The keyed table behind the stream upserts: newest version per key, snapshots, replays."""

import os

from pyspark.sql import functions as F

from quarry.streaming.keyed_table import BATCH, KeyedTable

SCHEMA = "k bigint, v string, ver bigint"

# Made-up batches: (key, value, version). Key 1 is last changed before the first snapshot,
# key 2 gets an older version after a newer one, key 4 only appears late.
BATCHES = [
    [(1, "a", 5), (2, "b", 1)],
    [(2, "c", 3), (3, "d", 1)],
    [(3, "e", 2)],
    [(2, "f", 2), (4, "g", 1)],
    [(3, "h", 2)],
    [(4, "i", 7), (2, "j", 9)],
    [(5, "k", 1), (1, "l", 4)],
]


def _table(spark, path, every):
    schema = spark.createDataFrame([], SCHEMA).schema
    return KeyedTable(path, ["k"], schema, lambda df: [F.col("ver"), F.col(BATCH)], every)


def _expected(upto):
    best = {}
    for batch_id, rows in enumerate(BATCHES[: upto + 1]):
        for k, v, ver in rows:
            if k not in best or (ver, batch_id) > best[k][0]:
                best[k] = ((ver, batch_id), v)
    return sorted((k, v, ver) for k, ((ver, _), v) in best.items())


def _read(table, spark):
    return sorted(tuple(r) for r in table.read(spark).collect())


def test_newest_version_wins_across_snapshots_and_replays(spark, scratch):
    path = os.path.join(scratch, "table")
    table = _table(spark, path, 3)
    for batch_id, rows in enumerate(BATCHES):
        table.write_batch(spark.createDataFrame(rows, SCHEMA), batch_id)
        assert _read(table, spark) == _expected(batch_id)
    assert table.snapshot_ids() == [2, 5]
    # Replaying the batch that closed a snapshot rewrites the same rows.
    table.write_batch(spark.createDataFrame(BATCHES[5], SCHEMA), 5)
    assert table.snapshot_ids() == [2, 5]
    assert _read(table, spark) == _expected(len(BATCHES) - 1)


def test_table_without_snapshots_reads_the_same(spark, scratch):
    table = _table(spark, os.path.join(scratch, "plain"), 0)
    for batch_id, rows in enumerate(BATCHES):
        table.write_batch(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert table.snapshot_ids() == []
    assert _read(table, spark) == _expected(len(BATCHES) - 1)


def test_empty_table_reads_empty(spark, scratch):
    assert _table(spark, os.path.join(scratch, "none"), 3).read(spark).count() == 0
