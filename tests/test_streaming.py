"""Stream jobs stopped and restarted over a growing source folder.

Each table is cut, in stored (arrival) order, into four files. The first two files are streamed,
the query stops, the last two files arrive, and the query restarts from its checkpoint. A third
run with nothing new must leave the output unchanged. The result must equal the job's reference
SQL over every row, except that event-time jobs may drop rows that were already more than the
allowed lateness behind the newest event time of the earlier batch.
"""

import datetime
import os
import time

import pyarrow.parquet as pq
import pytest

from quarry.plans import streams
from quarry.streaming import jobs, schemas
from tests.compare import assert_same, duck

PARTS = 4


def _split(table_path: str, source: str) -> list[str]:
    """Cut a stored table into PARTS files in row order; return their paths (not yet visible)."""
    table = pq.read_table(table_path)
    step = -(-table.num_rows // PARTS)
    staged = os.path.join(source, "_staged")
    os.makedirs(staged)
    paths = []
    for i in range(PARTS):
        path = os.path.join(staged, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _publish(paths: list[str], target: str) -> None:
    os.makedirs(target, exist_ok=True)
    for path in paths:
        dest = os.path.join(target, os.path.basename(path))
        os.rename(path, dest)
        stamp = time.time()
        os.utime(dest, (stamp, stamp))
        time.sleep(0.01)


def _run_in_two_phases(spark, table_path, scratch, start, result):
    source = os.path.join(scratch, "source")
    parts = _split(table_path, scratch)
    folders = jobs.StreamFolders(os.path.join(scratch, "job"))
    files = os.path.join(source, "files")
    outputs = []
    for batch in (parts[:2], parts[2:], []):
        _publish(batch, files)
        query = start(spark, files, folders)
        query.awaitTermination()
        assert query.exception() is None
        outputs.append(sorted(map(tuple, result(spark, folders).collect()), key=repr))
    assert outputs[1] == outputs[2], "a replay with nothing new changed the output"
    return outputs[1]


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name,table,start,result,sql", [
    ("click_category_counts", "clickstream", jobs.start_click_category_counts,
     jobs.click_category_counts_result, streams.CLICK_CATEGORY_COUNTS_STREAM_SQL),
    ("click_log_ingest", "clickstream", jobs.start_click_log_ingest,
     jobs.click_log_result, streams.CLICK_LOG_INGEST_SQL),
    ("word_count", "passages", jobs.start_word_count, jobs.word_count_result,
     streams.WORD_COUNT_STREAM_SQL),
    ("bank_call_ingest", "bank_calls", jobs.start_bank_call_ingest, jobs.bank_call_result,
     streams.BANK_CALL_INGEST_SQL),
])
def test_restart_counts_every_row_once(spark, tables, scratch, name, table, start, result, sql):
    got = _run_in_two_phases(spark, os.path.join(tables, f"{table}.parquet"), scratch, start, result)
    assert_same(got, duck(tables, sql))


@pytest.mark.parametrize("table,make_table,schema,columns,sql", [
    ("listings", jobs.listing_table, schemas.LISTINGS,
     ["listing_id", "location", "price", "bedrooms", "bathrooms", "size_sqft", "price_per_sqft",
      "status", "updated_at"], streams.LISTING_STATUS_UPSERT_SQL),
    ("market_points", jobs.market_table, schemas.MARKET_POINTS,
     ["region", "month", "point_id", "unemployment_rate", "stock_index_price", "published_at"],
     streams.MARKET_POINTS_UPSERT_SQL),
])
@pytest.mark.parametrize("snapshot_every", [20, 1])
def test_restarted_upserts_keep_the_newest_version(spark, tables, scratch, table, make_table,
                                                   schema, columns, sql, snapshot_every):
    def start(spark, files, folders):
        return jobs.start_upsert(spark, files, schema, make_table(spark, folders, snapshot_every),
                                 folders, table)

    def result(spark, folders):
        return make_table(spark, folders, snapshot_every).read(spark, columns)

    got = _run_in_two_phases(spark, os.path.join(tables, f"{table}.parquet"), scratch, start, result)
    assert_same(got, duck(tables, sql))


def _kept_clicks(tables: str, folder: str) -> str:
    """The click rows the lateness rule must keep, written as a table folder for DuckDB."""
    rows = duck(tables, "SELECT * FROM clickstream")
    step = -(-len(rows) // PARTS)
    first_two = rows[:2 * step]
    newest = max(r[5] for r in first_two)
    cutoff = newest - datetime.timedelta(days=4)
    kept = first_two + [r for r in rows[2 * step:] if r[5] >= cutoff]
    table = pq.read_table(os.path.join(tables, "clickstream.parquet"))
    ids_kept = {id(r) for r in kept}
    mask = [id(r) in ids_kept for r in rows]
    os.makedirs(folder)
    pq.write_table(table.filter(mask), os.path.join(folder, "clickstream.parquet"))
    return folder


@pytest.mark.parametrize("start,result,sql", [
    (jobs.start_hourly_channel_windows, jobs.hourly_channel_windows_result,
     streams.CLICK_HOURLY_CHANNEL_WINDOWS_SQL),
    (jobs.start_user_sessions, jobs.user_sessions_result, streams.CLICK_USER_SESSIONS_SQL),
    (jobs.start_channel_switches, jobs.channel_switches_result, streams.CLICK_CHANNEL_SWITCHES_SQL),
    (jobs.start_category_returns, jobs.category_returns_result, streams.CLICK_CATEGORY_RETURNS_SQL),
])
def test_restarted_event_time_jobs(spark, tables, scratch, start, result, sql):
    got = _run_in_two_phases(spark, os.path.join(tables, "clickstream.parquet"), scratch, start,
                             result)
    kept = _kept_clicks(tables, os.path.join(scratch, "kept"))
    assert_same(got, duck(kept, sql))


def test_a_session_ends_after_exactly_thirty_minutes(spark, scratch):
    # Made-up clicks: gaps of 30 minutes, of one microsecond less, and an old user whose sessions close.
    start = datetime.datetime(2026, 1, 5, 8, 0, tzinfo=datetime.timezone.utc)
    gap, tick = datetime.timedelta(minutes=30), datetime.timedelta(microseconds=1)
    times = {"apart": [start, start + gap], "joined": [start, start + gap - tick]}
    later = {f"late {u}": [t + datetime.timedelta(days=30) for t in ts] for u, ts in times.items()}
    folders = jobs.StreamFolders(f"{scratch}/job")
    number = 0
    for part in (times, later):
        rows = []
        for user, moments in part.items():
            for t in moments:
                number += 1
                rows.append((number, user, "c", "p", "Web", t, t))
        (spark.createDataFrame(rows, schemas.CLICKS).coalesce(1)
         .write.mode("append").parquet(f"{scratch}/clicks"))
        jobs.start_user_sessions(spark, f"{scratch}/clicks", folders).awaitTermination()
    got = {}
    for r in jobs.user_sessions_result(spark, folders).collect():
        got.setdefault(r["user_name"], []).append((r["session_end"] - r["session_start"], r["n_clicks"]))
    for prefix in ("", "late "):
        assert got[prefix + "apart"] == [(gap, 1), (gap, 1)]
        assert got[prefix + "joined"] == [(2 * gap - tick, 2)]


def test_switches_of_equal_times_and_late_clicks(spark, scratch):
    # Made-up clicks on one product: (hours from the start, click_id, channel), in two files.
    start = datetime.datetime(2026, 1, 5, 8, 0, tzinfo=datetime.timezone.utc)
    first = [(0, 1, "Web"), (0, 2, "App"), (1, 3, "App"), (1, 4, "App"), (1, 5, "Web"), (25, 6, "Shop"),
             (50, 7, "Web"), (200, 8, "Web")]
    late = [(0, 1, "Web"), (104, 9, "App"), (190, 10, "App"), (201, 11, "App"), (400, 12, "App")]
    folders = jobs.StreamFolders(f"{scratch}/job")
    for part in (first, late):
        rows = [(i, "u", "c", "p", channel, start + datetime.timedelta(hours=h), start)
                for h, i, channel in part]
        (spark.createDataFrame(rows, schemas.CLICKS).coalesce(1)
         .write.mode("append").parquet(f"{scratch}/clicks"))
        jobs.start_channel_switches(spark, f"{scratch}/clicks", folders).awaitTermination()
    hours = lambda t: (t.astimezone(datetime.timezone.utc) - start) / datetime.timedelta(hours=1)
    got = {r["click_id"]: (r["from_channel"], hours(r["previous_at"]))
           for r in jobs.channel_switches_result(spark, folders).collect()}
    assert got == {3: ("Web", 0), 4: ("Web", 0), 5: ("App", 0), 6: ("Web", 1), 8: ("App", 190),
                   11: ("Web", 200)}
    # Clicks are gone through once in each batch, not held in stores that are asked click by click.
    assert not os.path.exists(f"{folders.checkpoint}/state")
