"""Batch jobs over bank marketing calls (``bank_calls``: one row per call; about 1% of calls
appear twice as identical rows; category values may differ in case or surrounding spaces)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.binning import equal_width_bin
from quarry.functions.text import normalise
from quarry.operators import approx, ordered, profile, relational
from quarry.operators.sampling import split_label
from quarry.plans.report import note, preview
from quarry.plans.sql_parts import describe_sql, unit_hash_sql
from quarry.sources.csv import read_csv
from quarry.sources.tables import load_table

INTEGER_COLUMNS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
HISTOGRAM_COLUMNS = ["age", "balance", "duration", "campaign", "pdays", "previous"]
MODEL_COLUMNS = ["age", "job", "marital", "education", "has_default", "balance", "housing",
                 "loan", "contact", "duration", "campaign", "pdays", "previous", "poutcome",
                 "deposit"]


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "bank_calls")


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column: position, name, short type and observed null count."""
    return profile.schema_profile(_calls(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of the integer measures (call_id left out)."""
    return profile.describe_numeric(_calls(spark, tables_dir), INTEGER_COLUMNS)


def column_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width ten-bin histogram of each integer measure, empty bins included."""
    return profile.column_histograms(_calls(spark, tables_dir), HISTOGRAM_COLUMNS, 10)


def balance_histogram_by_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin balance histogram (bins over all calls) split by normalised deposit outcome."""
    stored = _calls(spark, tables_dir).select("call_id", "balance", "deposit").where(
        F.col("balance").isNotNull())
    calls = relational.drop_copies(stored)
    # Copies of a call are identical, so the bounds of the stored rows are those of the distinct
    # calls: one scalar subquery over the scan, with no de-duplicating shuffle.
    # Each bound is referenced once: every reference to a scalar subquery is planned anew.
    lo, hi = stored.select(F.min("balance")).scalar(), stored.select(F.max("balance")).scalar()
    bounded = calls.select("balance", "deposit", lo.alias("_lo"), hi.alias("_hi"))
    binned = bounded.select(normalise("deposit").alias("deposit"),
                            equal_width_bin(F.col("balance"), F.col("_lo"), F.col("_hi"), 10)
                            .alias("bin"))
    return binned.groupBy("deposit", "bin").agg(F.count(F.lit(1)).alias("n"))


def deposit_rate_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised job: calls, term deposits and their share."""
    calls = relational.drop_copies(
        _calls(spark, tables_dir).select("call_id", "job", "deposit"))
    grouped = calls.groupBy(normalise("job").alias("job")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(normalise("deposit") == "yes").alias("n_yes"))
    return grouped.withColumn("yes_rate", F.col("n_yes") / F.col("n_calls"))


def deposit_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised month of last contact and contact channel: calls, term deposits and
    their share, to show when and how calls convert best. Each call counts once."""
    calls = relational.drop_copies(
        _calls(spark, tables_dir).select("call_id", "month", "contact", "deposit"))
    grouped = calls.groupBy(normalise("month").alias("month"),
                            normalise("contact").alias("contact")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(normalise("deposit") == "yes").alias("n_yes"))
    return grouped.withColumn("yes_rate", F.col("n_yes") / F.col("n_calls"))


def deposit_rate_by_campaign_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, term deposits and their share by the contacts made in the campaign, to show when
    further calls stop paying off. Each call counts once."""
    calls = relational.drop_copies(_calls(spark, tables_dir).select("call_id", "campaign", "deposit"))
    grouped = calls.groupBy("campaign").agg(F.count(F.lit(1)).alias("n_calls"),
                                            F.count_if(normalise("deposit") == "yes").alias("n_yes"))
    return grouped.withColumn("yes_rate", F.col("n_yes") / F.col("n_calls"))


def bank_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside 1.5 quartile ranges in each integer column, to decide which ones to clip.

    Quartiles are exact: the smallest value that at least a quarter (or three) of the values do not
    exceed. A column without values has counts of 0 and nulls elsewhere. Each call counts once.
    """
    calls = _calls(spark, tables_dir)
    names = relational.columns_of_type(calls, ["int"])
    calls = relational.drop_copies(calls.select("call_id", *names))
    values = calls.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                      F.col(c).alias("value")) for c in names]))) \
        .where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("k"))
    up_to = F.sum("k").over(Window.partitionBy("column_name").orderBy("value"))
    total = F.sum("k").over(Window.partitionBy("column_name"))
    ranked = values.withColumns({"up_to": up_to, "n": total})
    fences = ranked.groupBy("column_name").agg(
        F.max("n").alias("n"), F.min(F.when(4 * F.col("up_to") >= F.col("n"), F.col("value"))).alias("q1"),
        F.min(F.when(4 * F.col("up_to") >= 3 * F.col("n"), F.col("value"))).alias("q3"))
    reach = 1.5 * (F.col("q3").cast("double") - F.col("q1"))
    fences = fences.withColumns({"lower_fence": F.col("q1") - reach, "upper_fence": F.col("q3") + reach})
    # One row for each column on the broadcast sides.
    outside = values.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.sum(F.when(F.col("value") < F.col("lower_fence"), F.col("k")).otherwise(0)).alias("n_low"),
        F.sum(F.when(F.col("value") > F.col("upper_fence"), F.col("k")).otherwise(0)).alias("n_high"))
    every = spark.createDataFrame([(c,) for c in names], "column_name string")
    none = F.lit(0).cast("long")
    return (every.join(fences, "column_name", "left").join(outside, "column_name", "left")
            .select("column_name", F.coalesce("n", none).alias("n"), "q1", "q3", "lower_fence",
                    "upper_fence", F.coalesce("n_low", none).alias("n_low"),
                    F.coalesce("n_high", none).alias("n_high")))


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance deciles of distinct calls (values present in the data, rank error < 1%)."""
    calls = relational.drop_copies(
        _calls(spark, tables_dir).select("call_id", "balance"))
    calls = calls.where(F.col("balance").isNotNull())
    deciles = [round(0.1 * i, 1) for i in range(1, 10)]
    return approx.approx_quantiles(calls, "balance", deciles, 10000, "q")


def deposit_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of call duration as a score for deposit == 'yes' (every row; ties count 1/2)."""
    calls = _calls(spark, tables_dir).select(
        "duration", F.coalesce(F.col("deposit") == "yes", F.lit(False)).alias("_positive"))
    return ordered.tie_aware_auc(calls, "duration", "_positive")


def split_rows(spark: SparkSession, tables_dir: str, seed: str = "42") -> DataFrame:
    """Train (70%) or test (30%) for every distinct call, by a hash of (seed, call_id)."""
    calls = _calls(spark, tables_dir).select("call_id").distinct()
    return calls.select("call_id", split_label("call_id", [0.7, 0.3], ["train", "test"], seed)
                        .alias("split"))


def cached_multi_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Several totals from one loaded copy: n_rows, n_calls, n_yes, total_duration, max_campaign.

    The four needed columns are read once and kept in memory; each total is an action over
    that copy, which is released before the one-row result is returned.
    """
    kept = _calls(spark, tables_dir).select("call_id", "deposit", "duration", "campaign").persist()
    try:
        n_rows = kept.count()
        n_calls = kept.select("call_id").distinct().count()
        sums = kept.agg(F.count_if(F.col("deposit") == "yes").alias("n_yes"),
                        F.sum("duration").cast("bigint").alias("total_duration"),
                        F.max("campaign").alias("max_campaign")).first()
    finally:
        kept.unpersist()
    return spark.createDataFrame(
        [(n_rows, n_calls, sums["n_yes"], sums["total_duration"], sums["max_campaign"])],
        "n_rows bigint, n_calls bigint, n_yes bigint, total_duration bigint, max_campaign int")


def profile_calls(calls: DataFrame) -> DataFrame:
    """Profile loaded calls and keep the columns the deposit models use.

    Keeps the table in memory, reports the first five rows, the row count, a summary and the
    correlations of the integer columns and the kept schema; returns call_id and the 15 model
    columns of every row. The kept copy is released after the reports.
    """
    held = calls.persist()
    try:
        preview(held, 5, "first calls")
        note("calls", held.count())
        measures = relational.select_by_type(relational.drop_columns(held, ["call_id"]), ["int"])
        ints = measures.columns
        note("integer summary", [r.asDict() for r in profile.describe_numeric(measures, ints).collect()])
        note("integer correlations",
             [r.asDict() for r in profile.correlation_matrix(measures, ints).collect()])
    finally:
        held.unpersist()
    kept = calls.select(F.col("call_id").cast("bigint"), *MODEL_COLUMNS)
    note("kept schema", kept.schema.simpleString())
    return kept


def bank_profile_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the call file as CSV (header line, inferred types) and profile it."""
    return profile_calls(read_csv(spark, csv_path))


def bank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the stored calls and keep the model columns (see ``profile_calls``)."""
    return profile_calls(_calls(spark, tables_dir))


# Reference SQL (DuckDB) of the jobs above.

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count(*) FILTER (WHERE {name} IS NULL) AS null_count FROM bank_calls"
    for i, (name, kind) in enumerate([
        ("call_id", "bigint"), ("age", "int"), ("job", "string"), ("marital", "string"),
        ("education", "string"), ("has_default", "string"), ("balance", "int"),
        ("housing", "string"), ("loan", "string"), ("contact", "string"), ("day", "int"),
        ("month", "string"), ("duration", "int"), ("campaign", "int"), ("pdays", "int"),
        ("previous", "int"), ("poutcome", "string"), ("deposit", "string"),
        ("called_at", "timestamp")]))

DESCRIBE_NUMERIC_SQL = describe_sql("bank_calls", INTEGER_COLUMNS)

COLUMN_HISTOGRAMS_SQL = """
WITH b AS ({bounds}),
v AS ({values}),
grid AS (SELECT column_name, lo, hi, unnest(range(10)) AS bin FROM b WHERE lo IS NOT NULL),
cnt AS (SELECT v.column_name,
               CASE WHEN hi = lo THEN 0 ELSE least((10 * (x - lo)) // (hi - lo), 9) END AS bin,
               count(*) AS n
        FROM v JOIN b USING (column_name) GROUP BY 1, 2)
SELECT grid.column_name, CAST(grid.bin AS INTEGER) AS bin,
       CAST(lo AS DOUBLE) + grid.bin * (CAST(hi - lo AS DOUBLE) / 10.0) AS bin_lo,
       CAST(lo AS DOUBLE) + (grid.bin + 1) * (CAST(hi - lo AS DOUBLE) / 10.0) AS bin_hi,
       coalesce(n, 0) AS n
FROM grid LEFT JOIN cnt ON grid.column_name = cnt.column_name AND grid.bin = cnt.bin
""".format(
    bounds=" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST(min({c}) AS BIGINT) AS lo, "
                              f"CAST(max({c}) AS BIGINT) AS hi FROM bank_calls"
                              for c in HISTOGRAM_COLUMNS),
    values=" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS x "
                              f"FROM bank_calls WHERE {c} IS NOT NULL" for c in HISTOGRAM_COLUMNS))

BALANCE_HISTOGRAM_BY_DEPOSIT_SQL = """
WITH c AS (SELECT DISTINCT call_id, CAST(balance AS BIGINT) AS balance, deposit FROM bank_calls
           WHERE balance IS NOT NULL),
b AS (SELECT min(balance) AS lo, max(balance) AS hi FROM c)
SELECT lower(trim(deposit)) AS deposit,
       CAST(CASE WHEN hi = lo THEN 0 ELSE least((10 * (balance - lo)) // (hi - lo), 9) END AS INTEGER) AS bin,
       count(*) AS n
FROM c, b GROUP BY 1, 2
"""

DEPOSIT_RATE_BY_JOB_SQL = """
WITH c AS (SELECT DISTINCT call_id, job, deposit FROM bank_calls)
SELECT lower(trim(job)) AS job, count(*) AS n_calls,
       count(*) FILTER (WHERE lower(trim(deposit)) = 'yes') AS n_yes,
       count(*) FILTER (WHERE lower(trim(deposit)) = 'yes') / count(*) AS yes_rate
FROM c GROUP BY 1
"""

DEPOSIT_RATE_BY_MONTH_SQL = """
WITH c AS (SELECT DISTINCT call_id, month, contact, deposit FROM bank_calls)
SELECT lower(trim(month)) AS month, lower(trim(contact)) AS contact, count(*) AS n_calls,
       count(*) FILTER (WHERE lower(trim(deposit)) = 'yes') AS n_yes,
       count(*) FILTER (WHERE lower(trim(deposit)) = 'yes') / count(*) AS yes_rate
FROM c GROUP BY 1, 2
"""

DEPOSIT_RATE_BY_CAMPAIGN_CONTACTS_SQL = """
SELECT campaign, count(*) AS n_calls, count(*) FILTER (WHERE lower(trim(deposit)) = 'yes') AS n_yes,
       count(*) FILTER (WHERE lower(trim(deposit)) = 'yes') / count(*) AS yes_rate
FROM (SELECT DISTINCT call_id, campaign, deposit FROM bank_calls) GROUP BY 1
"""

BANK_OUTLIER_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count(x) AS n, any_value(q1) AS q1, any_value(q3) AS q3,
       any_value(q1 - 1.5 * (q3 - q1)) AS lower_fence, any_value(q3 + 1.5 * (q3 - q1)) AS upper_fence,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1)) AS n_low,
       count(*) FILTER (WHERE x > q3 + 1.5 * (q3 - q1)) AS n_high
FROM (SELECT DISTINCT call_id, {c} AS x FROM bank_calls),
     (SELECT quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3
      FROM (SELECT DISTINCT call_id, {c} AS x FROM bank_calls))
""" for c in INTEGER_COLUMNS)

DEPOSIT_AUC_SQL = """
WITH s AS (SELECT CAST(duration AS DOUBLE) AS score,
                  count(*) FILTER (WHERE deposit = 'yes') AS pos,
                  count(*) FILTER (WHERE deposit IS DISTINCT FROM 'yes') AS neg
           FROM bank_calls WHERE duration IS NOT NULL GROUP BY 1),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING), 0) AS below FROM s)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM r
"""

SPLIT_ROWS_SQL = """
SELECT DISTINCT call_id, CASE WHEN {u} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM bank_calls
""".format(u=unit_hash_sql("42", "call_id"))

CACHED_MULTI_AGGREGATE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT call_id) AS n_calls,
       count(*) FILTER (WHERE deposit = 'yes') AS n_yes,
       CAST(sum(duration) AS BIGINT) AS total_duration, max(campaign) AS max_campaign
FROM bank_calls
"""
