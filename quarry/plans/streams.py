"""Stream jobs replayed over the stored tables.

Each job streams a table's files from the start (``availableNow``), waits until everything
available has been committed, and returns the job's output table. Checkpoints live under the
shared folder, keyed by job and source, so running a job again over the same source resumes
from its checkpoint and returns the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import stable_tag, work_path
from quarry.streaming import jobs, schemas
from quarry.streaming.sources import table_glob


# Version of the jobs' state and output layout. A checkpoint only resumes a query with the same
# stateful operators, so a change to them takes a new version, and with it new folders.
LAYOUT_VERSION = "4"

# Files taken in by one micro-batch. A failed job starts again at its last committed batch.
FILES_PER_BATCH = 256


def _folders(spark: SparkSession, job: str, source: str) -> jobs.StreamFolders:
    return jobs.StreamFolders(work_path(spark, "streams", job, stable_tag(source, LAYOUT_VERSION)))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def click_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated click table (one row per click_id), stored by event date."""
    source = table_glob(tables_dir, "clickstream")
    folders = _folders(spark, "click_log_ingest", source)
    _run(jobs.start_click_log_ingest(spark, source, folders,
         max_files_per_trigger=FILES_PER_BATCH))
    return jobs.click_log_result(spark, folders)


def click_category_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct-click counts per category: category, n_clicks."""
    source = table_glob(tables_dir, "clickstream")
    folders = _folders(spark, "click_category_counts", source)
    _run(jobs.start_click_category_counts(spark, source, folders,
         max_files_per_trigger=FILES_PER_BATCH))
    return jobs.click_category_counts_result(spark, folders)


def click_hourly_channel_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per channel and hourly window: channel, window_start, window_end, n_clicks."""
    source = table_glob(tables_dir, "clickstream")
    folders = _folders(spark, "hourly_channel_windows", source)
    _run(jobs.start_hourly_channel_windows(spark, source, folders,
         max_files_per_trigger=FILES_PER_BATCH))
    return jobs.hourly_channel_windows_result(spark, folders)


def click_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click sessions per user: user_name, session_start, session_end, n_clicks."""
    source = table_glob(tables_dir, "clickstream")
    folders = _folders(spark, "user_sessions", source)
    _run(jobs.start_user_sessions(spark, source, folders,
         max_files_per_trigger=FILES_PER_BATCH))
    return jobs.user_sessions_result(spark, folders)


def click_channel_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products looked at in one channel and within a day again in another, to see which channels feed
    which: click_id, user_name, product, from_channel, to_channel, previous_at, switched_at."""
    source = table_glob(tables_dir, "clickstream")
    folders = _folders(spark, "channel_switches", source)
    _run(jobs.start_channel_switches(spark, source, folders,
         max_files_per_trigger=FILES_PER_BATCH))
    return jobs.channel_switches_result(spark, folders)


def click_category_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When users left a product category for a week or more and when they came back, to time reminders:
    user_name, category, left_at, returned_at (null while they stay away)."""
    source = table_glob(tables_dir, "clickstream")
    folders = _folders(spark, "category_returns", source)
    _run(jobs.start_category_returns(spark, source, folders,
         max_files_per_trigger=FILES_PER_BATCH))
    return jobs.category_returns_result(spark, folders)


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over streamed lines: word, n."""
    source = table_glob(tables_dir, "passages")
    folders = _folders(spark, "word_count", source)
    _run(jobs.start_word_count(spark, source, folders,
         max_files_per_trigger=FILES_PER_BATCH))
    return jobs.word_count_result(spark, folders)


def bank_call_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated, normalised call table (one row per call_id)."""
    source = table_glob(tables_dir, "bank_calls")
    folders = _folders(spark, "bank_call_ingest", source)
    _run(jobs.start_bank_call_ingest(spark, source, folders,
         max_files_per_trigger=FILES_PER_BATCH))
    return jobs.bank_call_result(spark, folders)


def listing_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings merged from streamed versions (newer updated_at wins)."""
    source = table_glob(tables_dir, "listings")
    folders = _folders(spark, "listing_status_upsert", source)
    table = jobs.listing_table(spark, folders)
    _run(jobs.start_upsert(spark, source, schemas.LISTINGS, table, folders, "listing_status_upsert",
                           max_files_per_trigger=FILES_PER_BATCH))
    return table.read(spark, ["listing_id", "location", "price", "bedrooms", "bathrooms",
                              "size_sqft", "price_per_sqft", "status", "updated_at"])


def market_points_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published figures per (region, month), merged from streamed revisions."""
    source = table_glob(tables_dir, "market_points")
    folders = _folders(spark, "market_points_upsert", source)
    table = jobs.market_table(spark, folders)
    _run(jobs.start_upsert(spark, source, schemas.MARKET_POINTS, table, folders,
                           "market_points_upsert", max_files_per_trigger=FILES_PER_BATCH))
    return table.read(spark, ["region", "month", "point_id", "unemployment_rate",
                              "stock_index_price", "published_at"])


# Reference SQL (DuckDB): the tables each job holds after replaying its whole source.

CLICK_LOG_INGEST_SQL = """
SELECT DISTINCT * FROM clickstream
"""

CLICK_CATEGORY_COUNTS_STREAM_SQL = """
SELECT category, count(DISTINCT click_id) AS n_clicks FROM clickstream GROUP BY category
"""

# One replayed file is one micro-batch, so no row of it is late.
CLICK_HOURLY_CHANNEL_WINDOWS_SQL = """
SELECT channel, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(DISTINCT click_id) AS n_clicks
FROM clickstream GROUP BY 1, 2, 3
"""

CLICK_USER_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name, ts FROM clickstream),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts
      FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM g)
SELECT user_name, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_clicks
FROM s GROUP BY user_name, session_no
"""

CLICK_CHANNEL_SWITCHES_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name, product, channel, ts FROM clickstream
           WHERE product IS NOT NULL AND channel IS NOT NULL)
SELECT a.click_id, a.user_name, a.product, arg_max(b.channel, (b.ts, b.click_id)) AS from_channel,
       a.channel AS to_channel, max(b.ts) AS previous_at, a.ts AS switched_at
FROM c a JOIN c b ON a.user_name = b.user_name AND a.product = b.product AND a.channel <> b.channel
                 AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 24 HOUR
GROUP BY a.click_id, a.user_name, a.product, a.channel, a.ts
"""

CLICK_CATEGORY_RETURNS_SQL = """
SELECT user_name, category, ts AS left_at, next_ts AS returned_at
FROM (SELECT user_name, category, ts,
             lead(ts) OVER (PARTITION BY user_name, category ORDER BY ts, click_id) AS next_ts
      FROM (SELECT DISTINCT click_id, user_name, category, ts FROM clickstream WHERE category IS NOT NULL))
WHERE coalesce(next_ts, (SELECT max(ts) FROM clickstream)) >= ts + INTERVAL 7 DAY
"""

WORD_COUNT_STREAM_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM passages)
GROUP BY word
"""

BANK_CALL_INGEST_SQL = """
WITH n AS (
  SELECT call_id, age, lower(trim(job)) AS job, lower(trim(marital)) AS marital,
         lower(trim(education)) AS education, lower(trim(has_default)) AS has_default, balance,
         lower(trim(housing)) AS housing, lower(trim(loan)) AS loan, lower(trim(contact)) AS contact,
         day, lower(trim(month)) AS month, duration, campaign, pdays, previous,
         lower(trim(poutcome)) AS poutcome, lower(trim(deposit)) AS deposit, called_at
  FROM bank_calls)
SELECT DISTINCT * FROM n
WHERE age IS NOT NULL AND balance IS NOT NULL AND age BETWEEN 18 AND 100
  AND duration >= 0 AND campaign >= 0 AND previous >= 0 AND pdays <> 0 AND pdays >= -1
  AND coalesce(has_default IN ('yes', 'no'), false) AND coalesce(housing IN ('yes', 'no'), false)
  AND coalesce(loan IN ('yes', 'no'), false) AND coalesce(deposit IN ('yes', 'no'), false)
  AND coalesce(month IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct',
                         'nov', 'dec'), false)
"""

LISTING_STATUS_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC) AS rn
  FROM listings) WHERE rn = 1
"""

MARKET_POINTS_UPSERT_SQL = """
SELECT region, month, point_id, unemployment_rate, stock_index_price, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region, month ORDER BY published_at DESC) AS rn
  FROM market_points) WHERE rn = 1
"""
