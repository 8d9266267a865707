"""The stream jobs. ``start_*`` starts a query and returns it; ``*_result`` reads the output.

Every job takes its checkpoint and output folders explicitly. Stopping a query and starting it
again with the same folders resumes after the last committed batch without reprocessing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.functions.text import normalise, split_on_spaces
from quarry.streaming import schemas
from quarry.streaming.keyed_table import BATCH, KeyedTable
from quarry.streaming.sources import read_stream
from quarry.streaming.state import open_state

LATENESS = "4 days"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


@dataclass
class StreamFolders:
    """Checkpoint and output folders of one stream job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _start(writer, folders: StreamFolders, available_now: bool, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", folders.checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _utc_date(ts: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


# ---------------------------------------------------------------- click log ingest

FILES_PER_DATE = 4

def start_click_log_ingest(spark: SparkSession, source: str, folders: StreamFolders,
                           available_now: bool = True, max_files_per_trigger: int | None = None
                           ) -> StreamingQuery:
    """Append each click once to a Parquet table partitioned by the UTC date of ts.

    Redelivered copies are dropped whenever they arrive: the de-duplication state keeps every
    click_id seen (in the RocksDB state store), since a copy may arrive arbitrarily late. The
    file sink commits each batch atomically through its own log, so a restart neither loses
    nor repeats a click.
    """
    clicks = read_stream(spark, source, schemas.CLICKS, max_files_per_trigger)
    unique = clicks.dropDuplicates(["click_id"]).withColumn("event_date", _utc_date(F.col("ts")))
    # A few files for each date and batch, whatever the number of tasks.
    unique = unique.repartition("event_date", F.pmod(F.xxhash64("click_id"), F.lit(FILES_PER_DATE)))
    writer = (unique.writeStream.format("parquet").outputMode("append")
              .option("path", folders.output).partitionBy("event_date"))
    return _start(writer, folders, available_now, "click_log_ingest")


def click_log_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    cols = [f.name for f in _schema(spark, schemas.CLICKS).fields]
    return spark.read.parquet(folders.output).select(*cols)


# ---------------------------------------------------------------- running counts

def _counts_table(spark: SparkSession, folders: StreamFolders, key: str, key_type: str) -> KeyedTable:
    schema = _schema(spark, f"{key} {key_type}, n bigint")
    return KeyedTable(folders.output, [key], schema, lambda df: [F.col(BATCH)])


def start_click_category_counts(spark: SparkSession, source: str, folders: StreamFolders,
                                available_now: bool = True,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running distinct-click counts per category, upserted into a keyed table every batch."""
    clicks = read_stream(spark, source, schemas.CLICKS, max_files_per_trigger)
    counts = clicks.dropDuplicates(["click_id"]).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"))
    table = _counts_table(spark, folders, "category", "string")
    writer = counts.writeStream.outputMode("update").foreachBatch(table.write_batch)
    return _start(writer, folders, available_now, "click_category_counts")


def click_category_counts_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    table = _counts_table(spark, folders, "category", "string")
    return table.read(spark).select("category", F.col("n").alias("n_clicks"))


def start_word_count(spark: SparkSession, source: str, folders: StreamFolders,
                     available_now: bool = True, max_files_per_trigger: int | None = None
                     ) -> StreamingQuery:
    """Running word counts (split at single spaces), upserted into a keyed table every batch."""
    lines = read_stream(spark, source, schemas.PASSAGES, max_files_per_trigger)
    counts = (lines.select(F.explode(split_on_spaces("value")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    table = _counts_table(spark, folders, "word", "string")
    writer = counts.writeStream.outputMode("update").foreachBatch(table.write_batch)
    return _start(writer, folders, available_now, "word_count")


def word_count_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return _counts_table(spark, folders, "word", "string").read(spark)


# ---------------------------------------------------------------- event-time windows and sessions

def _late_tolerant_clicks(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    # A copy of a click shares its ts: it is either still in the de-duplication state or
    # already older than the watermark, so either way it is not counted again.
    clicks = read_stream(spark, source, schemas.CLICKS, max_files_per_trigger)
    return clicks.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["click_id"])


def start_hourly_channel_windows(spark: SparkSession, source: str, folders: StreamFolders,
                                 available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clicks per channel in hourly UTC windows, each emitted once the watermark passes it."""
    clicks = _late_tolerant_clicks(spark, source, max_files_per_trigger)
    windows = clicks.groupBy(F.window("ts", "1 hour").alias("window"), "channel").agg(
        F.count(F.lit(1)).alias("n_clicks"))
    out = windows.select("channel", F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "n_clicks")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", folders.output)
    return _start(writer, folders, available_now, "hourly_channel_windows")


def hourly_channel_windows_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Emitted windows plus those still open when the input ended."""
    cols = ["channel", "window_start", "window_end", "n_clicks"]
    emitted = spark.read.parquet(folders.output).select(*cols)
    held = open_state(spark, folders.checkpoint, "stateStoreSave")
    if held is None:
        return emitted
    # State rows: the grouping key (window, channel) and the count's aggregation buffer.
    return emitted.unionByName(held.select(
        "channel", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), F.col("count").alias("n_clicks")))


# A click exactly 30 minutes after the last one starts a new session, while a session window still
# takes in what falls on its end. The window is therefore one microsecond shorter.
SESSION_GAP = "1799999999 microseconds"


def _session_end(window: str) -> Column:
    return F.col(f"{window}.end") + F.expr("interval 1 microsecond")


def start_user_sessions(spark: SparkSession, source: str, folders: StreamFolders,
                        available_now: bool = True, max_files_per_trigger: int | None = None
                        ) -> StreamingQuery:
    """Per user, sessions closing after 30 minutes without a click; emitted once closed."""
    clicks = _late_tolerant_clicks(spark, source, max_files_per_trigger)
    sessions = clicks.groupBy(F.session_window("ts", SESSION_GAP).alias("session"), "user_name") \
        .agg(F.count(F.lit(1)).alias("n_clicks"))
    out = sessions.select("user_name", F.col("session.start").alias("session_start"),
                          _session_end("session").alias("session_end"), "n_clicks")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", folders.output)
    return _start(writer, folders, available_now, "user_sessions")


def user_sessions_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Emitted sessions plus those still open when the input ended."""
    cols = ["user_name", "session_start", "session_end", "n_clicks"]
    emitted = spark.read.parquet(folders.output).select(*cols)
    held = open_state(spark, folders.checkpoint, "sessionWindowStateStoreSaveExec")
    if held is None:
        return emitted
    # State rows: user_name, the merged session window and the count's aggregation buffer.
    return emitted.unionByName(held.select(
        "user_name", F.col("session_window.start").alias("session_start"),
        _session_end("session_window").alias("session_end"), F.col("count").alias("n_clicks")))


# ---------------------------------------------------------------- leaving a category and coming back

AWAY = "7 days"
# As with the sessions above: a click exactly seven days after the last one is a return.
AWAY_GAP = "604799999999 microseconds"


def start_category_returns(spark: SparkSession, source: str, folders: StreamFolders,
                           available_now: bool = True, max_files_per_trigger: int | None = None
                           ) -> StreamingQuery:
    """Per user and category, stays: clicks that follow each other within seven days.

    A stay is emitted, and so its end reported as a leaving, once the watermark is seven days past its last
    click and no late click can prolong it. State holds one row for each open stay, not its clicks. Clicks
    without a category are kept as stays too, since they tell how far the log has come.
    """
    clicks = _late_tolerant_clicks(spark, source, max_files_per_trigger)
    stays = clicks.groupBy(F.session_window("ts", AWAY_GAP).alias("stay"), "user_name", "category").agg(
        F.count(F.lit(1)).alias("n_clicks"))
    out = stays.select("user_name", "category", F.col("stay.start").alias("came_at"),
                       _last_click("stay").alias("left_at"))
    writer = out.writeStream.format("parquet").outputMode("append").option("path", folders.output)
    return _start(writer, folders, available_now, "category_returns")


def _last_click(window: str) -> Column:
    return F.col(f"{window}.end") - F.expr(f"interval {AWAY_GAP}")


def category_returns_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Every leaving so far, with the time of the return if there was one.

    The click that begins an open stay is the return from the stay before, and is shown as soon as it has
    been read. The last stay counts as left once the log has gone on for seven days.
    """
    stays = spark.read.schema("user_name string, category string, came_at timestamp, left_at timestamp"
                              ).parquet(folders.output)
    held = open_state(spark, folders.checkpoint, "sessionWindowStateStoreSaveExec")
    if held is not None:
        stays = stays.unionByName(held.select(
            "user_name", "category", F.col("session_window.start").alias("came_at"),
            _last_click("session_window").alias("left_at")))
    latest = stays.agg(F.max("left_at").alias("latest")).select("latest").scalar()
    # One row for each stay of at least a week apart, so a user's part is small.
    following = F.lead("came_at").over(Window.partitionBy("user_name", "category").orderBy("came_at"))
    return (stays.where("category is not null").withColumn("returned_at", following)
            .where(F.col("returned_at").isNotNull()
                   | (F.col("left_at") + F.expr(f"interval {AWAY}") <= latest))
            .select("user_name", "category", "left_at", "returned_at"))


# ---------------------------------------------------------------- switches between channels

LATENESS_MICROS = 4 * 86_400_000_000
SWITCH_MICROS = 86_400_000_000
_CLICK = "user_name string, product string, click_id bigint, channel string, at bigint"
_SWITCH_ROWS = (f"{_CLICK}, previous struct<at: bigint, click_id: bigint, channel: string>, pending boolean, "
                f"{BATCH} bigint, kind string")


def start_channel_switches(spark: SparkSession, source: str, folders: StreamFolders,
                           available_now: bool = True, max_files_per_trigger: int | None = None
                           ) -> StreamingQuery:
    """Clicks on a product that the same user clicked in another channel up to 24 hours earlier.

    Every batch is put together with the clicks kept from the batch before, and each user's clicks on a
    product are gone through once in order of time. A switch is final, and is written as such, once it is
    four days older than the latest click, when no late click can come between any more. Kept for the next
    batch are the clicks of these four days and the day before. A batch writes to a folder of its own, which
    a repeated batch writes anew, so nothing is emitted twice.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        clicks = (batch.withColumn("at", F.unix_micros("ts"))
                  .where("user_name is not null and product is not null and channel is not null "
                         "and at is not null"))
        latest, passed = clicks.agg(F.max("at")).first()[0], None
        if batch_id:
            kept = (batch.sparkSession.read.schema(_SWITCH_ROWS)
                    .parquet(f"{folders.output}/{BATCH}={batch_id - 1}").where("kind = 'kept'"))
            before = kept.agg(F.max("at")).first()[0]
            if before is not None:
                passed = before - LATENESS_MICROS
                latest = max(before, latest or before)
                clicks = clicks.where(F.col("at") >= passed)
            clicks = clicks.unionByName(kept, allowMissingColumns=True)
        final = (latest or 0) - LATENESS_MICROS
        found = _with_previous(clicks.select("user_name", "product", "click_id", "channel", "at"))
        due = F.col("previous").isNotNull() & (F.lit(True) if passed is None else F.col("at") >= passed)
        kinds = F.array_compact(F.array(
            F.when(due & (F.col("at") < final), "final"),
            F.when(F.col("at") >= final - SWITCH_MICROS, "kept")))
        (found.withColumns({"pending": due & (F.col("at") >= final), "kind": F.explode(kinds)})
         .write.mode("overwrite").partitionBy("kind").parquet(f"{folders.output}/{BATCH}={batch_id}"))

    clicks = read_stream(spark, source, schemas.CLICKS, max_files_per_trigger)
    writer = clicks.writeStream.outputMode("append").foreachBatch(merge)
    return _start(writer, folders, available_now, "channel_switches")


def _with_previous(clicks: DataFrame) -> DataFrame:
    """Each click once, with ``previous``: the latest earlier click in another channel, within 24 hours."""
    same = Window.partitionBy("user_name", "product")
    in_order = same.orderBy("at", "click_id")
    # Copies of a click are equal, so they meet where the windows need them.
    rows = clicks.repartition("user_name", "product").dropDuplicates(["user_name", "product", "click_id"])
    rows = rows.withColumn("_before", F.lag(F.struct("at", "click_id", "channel")).over(in_order))
    switched = F.when(F.col("_before.channel") != F.col("channel"), F.col("_before"))
    rows = rows.withColumn("_other", F.last(switched, ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The last click of an earlier moment, or else the last one before it in another channel than its own.
    rows = rows.withColumn("_last", F.max(F.struct("at", "click_id", "channel", "_other")).over(
        same.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)))
    previous = F.when(F.col("_last.channel") != F.col("channel"),
                      F.struct("_last.at", "_last.click_id", "_last.channel")).otherwise(F.col("_last._other"))
    near = F.when(F.col("at") - previous["at"] <= SWITCH_MICROS, previous)
    return rows.withColumn("previous", near).drop("_before", "_other", "_last")


def channel_switches_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Final switches plus those that a late click could still have changed when the input ended."""
    rows = spark.read.schema(_SWITCH_ROWS).parquet(folders.output)
    last = rows.where("kind = 'kept'").agg(F.max(BATCH).alias("last")).select("last").scalar()
    return rows.where((F.col("kind") == "final") | (F.col("pending") & (F.col(BATCH) == last)
                                                    & (F.col("kind") == "kept"))).select(
        "click_id", "user_name", "product", F.col("previous.channel").alias("from_channel"),
        F.col("channel").alias("to_channel"), F.timestamp_micros("previous.at").alias("previous_at"),
        F.timestamp_micros("at").alias("switched_at"))


# ---------------------------------------------------------------- keyed upserts

def _arrival_first(df: DataFrame) -> list[Column]:
    """Earlier arrival wins among equal versions: negate (batch, file time, row)."""
    return [-F.col(BATCH), -F.col("_file_time"), -F.col("_row")]


def _arrival_last(df: DataFrame) -> list[Column]:
    return [F.col(BATCH), F.col("_file_time"), F.col("_row")]


def listing_table(spark: SparkSession, folders: StreamFolders, snapshot_every: int = 20) -> KeyedTable:
    schema = _schema(spark, schemas.LISTINGS + ", _file_time bigint, _row bigint")
    return KeyedTable(folders.output, ["listing_id"], schema,
                      lambda df: [F.unix_micros("updated_at"), *_arrival_first(df)], snapshot_every)


def market_table(spark: SparkSession, folders: StreamFolders, snapshot_every: int = 20) -> KeyedTable:
    schema = _schema(spark, schemas.MARKET_POINTS + ", _file_time bigint, _row bigint")
    return KeyedTable(folders.output, ["region", "month"], schema,
                      lambda df: [F.unix_micros("published_at"), *_arrival_first(df)], snapshot_every)


def start_upsert(spark: SparkSession, source: str, schema: str, table: KeyedTable,
                 folders: StreamFolders, name: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge every micro-batch into ``table``; the table's version order decides winners."""
    rows = read_stream(spark, source, schema, max_files_per_trigger, with_arrival=True)
    writer = rows.writeStream.outputMode("append").foreachBatch(table.write_batch)
    return _start(writer, folders, available_now, name)


BANK_TEXT = ["job", "marital", "education", "has_default", "housing", "loan", "contact", "month",
             "poutcome", "deposit"]


def bank_call_problem(df: DataFrame) -> Column:
    """Why a normalised call is invalid (null when it is valid)."""
    def yes_no(c: str) -> Column:
        return F.coalesce(F.col(c).isin("yes", "no"), F.lit(False))

    return (F.when(F.col("age").isNull(), F.lit("age is null"))
            .when(F.col("balance").isNull(), F.lit("balance is null"))
            .when(~F.col("age").between(18, 100), F.lit("age outside 18..100"))
            .when(F.col("duration") < 0, F.lit("negative duration"))
            .when(F.col("campaign") < 0, F.lit("negative campaign"))
            .when(F.col("previous") < 0, F.lit("negative previous"))
            .when((F.col("pdays") == 0) | (F.col("pdays") < -1), F.lit("pdays is 0 or below -1"))
            .when(~yes_no("has_default"), F.lit("has_default is not yes/no"))
            .when(~yes_no("housing"), F.lit("housing is not yes/no"))
            .when(~yes_no("loan"), F.lit("loan is not yes/no"))
            .when(~yes_no("deposit"), F.lit("deposit is not yes/no"))
            .when(~F.coalesce(F.col("month").isin(*MONTHS), F.lit(False)), F.lit("unknown month")))


def bank_call_table(spark: SparkSession, folders: StreamFolders) -> KeyedTable:
    schema = _schema(spark, schemas.BANK_CALLS + ", _file_time bigint, _row bigint")
    return KeyedTable(folders.output, ["call_id"], schema, _arrival_last)


def start_bank_call_ingest(spark: SparkSession, source: str, folders: StreamFolders,
                           available_now: bool = True, max_files_per_trigger: int | None = None
                           ) -> StreamingQuery:
    """Normalise text (trim, lower case), quarantine invalid calls with a reason, and upsert
    valid ones by call_id (a later arrival replaces an earlier one)."""
    calls = read_stream(spark, source, schemas.BANK_CALLS, max_files_per_trigger, with_arrival=True)
    normal = calls.select(*[normalise(c).alias(c) if c in BANK_TEXT else F.col(c)
                            for c in calls.columns])
    checked = normal.withColumn("_problem", bank_call_problem(normal))
    table = bank_call_table(spark, folders)
    quarantine = folders.quarantine

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.where(F.col("_problem").isNotNull())
             .select("call_id", F.col("_problem").alias("reason"), "_file_time", "_row")
             .write.mode("overwrite").parquet(f"{quarantine}/{BATCH}={batch_id}"))
            table.write_batch(batch.where(F.col("_problem").isNull()), batch_id)
        finally:
            batch.unpersist()

    writer = checked.writeStream.outputMode("append").foreachBatch(merge)
    return _start(writer, folders, available_now, "bank_call_ingest")


def bank_call_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    cols = [f.name for f in _schema(spark, schemas.BANK_CALLS).fields]
    return bank_call_table(spark, folders).read(spark, cols)
