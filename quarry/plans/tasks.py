"""Jobs over the team task tracker (``task_log``: one row per task, its last known state)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalise
from quarry.operators import profile, relational
from quarry.session import fresh_tag, work_path
from quarry.sources.export import export_slices
from quarry.sources.tables import load_table


def _tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "task_log")


def head_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n tasks with the smallest task_id, all columns, in task_id order."""
    return relational.head_rows(_tasks(spark, tables_dir), n, ["task_id"])


def task_hours_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and normalised status: n_tasks, total_hours, avg_hours (non-null hours)."""
    tasks = _tasks(spark, tables_dir).select("team", normalise("status").alias("status"), "hours")
    return tasks.groupBy("team", "status").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.sum("hours").alias("total_hours"),
        F.avg("hours").alias("avg_hours"))


def task_status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status as stored (null its own group): n_tasks and share_pct of all tasks."""
    return profile.share_of_total(_tasks(spark, tables_dir).select("status"), "status",
                                  "n_tasks", "share_pct")


def task_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks opened, closed and still open per team and UTC day on which any opened or closed.

    A task that is done or cancelled closed at its last update; all others stay open.
    """
    day = lambda ts: F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
    closed = F.coalesce(normalise("status").isin("done", "cancelled"), F.lit(False))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    moves = F.array(
        F.struct(day("created_at").alias("day"), one.alias("opened"), none.alias("closed")),
        F.struct(F.when(closed, day(F.greatest("created_at", "updated_at"))).alias("day"),
                 none.alias("opened"), one.alias("closed")))
    days = (_tasks(spark, tables_dir).select("team", F.inline(moves)).where("day is not null")
            .groupBy("team", "day").agg(F.sum("opened").alias("n_opened"),
                                        F.sum("closed").alias("n_closed")))
    # The running total goes over one row for each day of a team.
    so_far = Window.partitionBy("team").orderBy("day")
    return days.withColumn("n_open", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far))


def partition_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every slice of the task log to its own file, then read the folder back."""
    out = folder or work_path(spark, "task_export", fresh_tag())
    tasks = _tasks(spark, tables_dir)
    if not export_slices(tasks, out):
        return tasks.limit(0)
    return spark.read.schema(tasks.schema).parquet(out)


def task_time_to_done(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each team's tasks take to get done: the share still open after so many days.

    Tasks that are not done count as long as they were followed: cancelled ones to their last update,
    others to the last update of the whole log. One row per team and number of days after which a task was
    done: team, days, n_at_risk (tasks followed for at least as long), n_done and open_share (the
    Kaplan-Meier estimate).
    """
    tasks = _tasks(spark, tables_dir)
    last = tasks.agg(F.max("updated_at").alias("last")).select("last").scalar()
    status = F.coalesce(normalise("status"), F.lit(""))
    until = F.when(status.isin("done", "cancelled"), F.col("updated_at")).otherwise(last)
    days = F.greatest(F.floor((F.unix_micros(until) - F.unix_micros("created_at")) / 86_400_000_000),
                      F.lit(0))
    counts = tasks.select("team", days.cast("int").alias("days"), (status == "done").alias("done")).groupBy(
        "team", "days").agg(F.count("*").alias("n"), F.count_if("done").alias("n_done"))
    # One row for each team and number of days.
    by_days = Window.partitionBy("team").orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = counts.withColumn("n_at_risk", at_risk).where("n_done > 0")
    left = F.sum(F.ln((F.col("n_at_risk") - F.col("n_done")) / F.col("n_at_risk"))).over(by_days)
    # Only on a team's last row can all remaining tasks be done.
    share = F.when(F.col("n_done") == F.col("n_at_risk"), F.lit(0.0)).otherwise(F.exp(left))
    return rows.select("team", "days", "n_at_risk", "n_done", share.alias("open_share"))



# Reference SQL (DuckDB) of the jobs above.

HEAD_ROWS_SQL = """
SELECT * FROM task_log ORDER BY task_id LIMIT 20
"""

TASK_HOURS_BY_TEAM_SQL = """
SELECT team, lower(trim(status)) AS status, count(*) AS n_tasks, sum(hours) AS total_hours,
       avg(hours) AS avg_hours
FROM task_log GROUP BY 1, 2
"""

TASK_BACKLOG_BY_DAY_SQL = """
WITH m AS (SELECT team, CAST(created_at AS DATE) AS day, 1 AS opened, 0 AS closed FROM task_log
           UNION ALL
           SELECT team, CAST(greatest(created_at, updated_at) AS DATE), 0, 1 FROM task_log
           WHERE lower(trim(status)) IN ('done', 'cancelled')),
     d AS (SELECT team, day, CAST(sum(opened) AS BIGINT) AS n_opened,
                  CAST(sum(closed) AS BIGINT) AS n_closed FROM m GROUP BY 1, 2)
SELECT team, day, n_opened, n_closed,
       CAST(sum(n_opened - n_closed) OVER (PARTITION BY team ORDER BY day) AS BIGINT) AS n_open FROM d
"""

TASK_STATUS_SHARE_SQL = """
WITH g AS (SELECT status, count(*) AS n_tasks FROM task_log GROUP BY status),
     t AS (SELECT CAST(sum(n_tasks) AS BIGINT) AS total FROM g)
SELECT status, n_tasks, CAST((2000 * n_tasks + total) // (2 * total) AS DOUBLE) / 10 AS share_pct
FROM g, t
"""

PARTITION_EXPORT_SQL = """
SELECT * FROM task_log
"""

TASK_TIME_TO_DONE_SQL = """
WITH t AS (
  SELECT team, lower(trim(status)) IS NOT DISTINCT FROM 'done' AS done,
         greatest(0, (epoch_us(CASE WHEN lower(trim(status)) IN ('done', 'cancelled') THEN updated_at
                                    ELSE (SELECT max(updated_at) FROM task_log) END)
                      - epoch_us(created_at)) // 86400000000) AS days
  FROM task_log),
r AS (SELECT team, days, count(*) FILTER (WHERE done) AS n_done,
             CAST(sum(count(*)) OVER (PARTITION BY team ORDER BY days DESC) AS BIGINT) AS n_at_risk
      FROM t GROUP BY team, days)
SELECT team, CAST(days AS INTEGER) AS days, n_at_risk, n_done,
       product(1 - n_done / n_at_risk) OVER (PARTITION BY team ORDER BY days) AS open_share
FROM r WHERE n_done > 0
"""
