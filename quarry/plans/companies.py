"""Employee-count models over yearly company rankings (``companies``: one row per ranking
entry; a company keeps its company_id across years).

Regression rows have employees present; training rows satisfy u('42', entry_id) < 0.7. The
employee model is the elastic-net line on rank (regularisation 0.3, L1 share 0.8).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import unit_hash
from quarry.models import evaluation, features, regression
from quarry.operators import profile, sampling
from quarry.plans.report import note
from quarry.plans.sql_parts import unit_hash_sql
from quarry.sources.tables import load_table

REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
MEASURES = ["rank", "revenue_musd", "profit_musd", "assets_musd"]


def _companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "companies")


def _is_train():
    return unit_hash("42", "entry_id") < F.lit(0.7)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _companies(spark, tables_dir).where(F.col("employees").isNotNull())


def employee_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: slope and intercept of the elastic-net line employees ~ rank on training rows."""
    train = _labelled(spark, tables_dir).where(_is_train())
    return regression.elastic_net_line(train, "rank", "employees", REG_PARAM, ELASTIC_NET_PARAM)


def company_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with the line's prediction: entry_id, rank, employees, prediction."""
    test = _labelled(spark, tables_dir).where(~_is_train()).select("entry_id", "rank", "employees")
    return regression.predict_line(test, employee_line(spark, tables_dir), "rank")


def company_train_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training rows: n, rmse, mae, r2."""
    train = _labelled(spark, tables_dir).where(_is_train()).select("rank", "employees")
    scored = regression.predict_line(train, employee_line(spark, tables_dir), "rank")
    return evaluation.regression_metrics(scored, "employees")


def company_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error on held-out rows: n, rmse, mae, r2 (r2 about the held-out mean)."""
    return evaluation.regression_metrics(company_predictions(spark, tables_dir), "employees")


def company_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line's terms: ('rank', slope) and ('intercept', intercept).

    Also reports a numeric overview of an 80% key-hash sample (the data behind a scatter
    matrix), the number of held-out predictions, the training summary and the test metrics.
    """
    sample = sampling.sample_by_key(_companies(spark, tables_dir), "entry_id", 0.8, "42")
    numeric = ["rank", "revenue_musd", "profit_musd", "assets_musd", "employees"]
    note("sampled overview", [r.asDict() for r in profile.describe_numeric(sample, numeric).collect()])
    note("held-out predictions", company_predictions(spark, tables_dir).count())
    note("training summary", company_train_summary(spark, tables_dir).first().asDict())
    note("test metrics", company_test_metrics(spark, tables_dir).first().asDict())
    line = employee_line(spark, tables_dir)
    return line.select(F.inline(F.array(
        F.struct(F.lit("rank").alias("term"), F.col("slope").alias("value")),
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("value")))))


def company_sorted_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net employees ~ rank, revenue, profit, assets; coefficients smallest first.

    The penalty is that of ``employee_line``. A constant feature has the coefficient 0, and so have all
    if every company has as many employees.
    """
    rows = _labelled(spark, tables_dir).where(_is_train())
    for m in MEASURES:
        rows = rows.where(F.col(m).isNotNull())
    train = features.assemble(rows, MEASURES, "features").select(
        "features", F.col("employees").cast("double").alias("employees"))
    model = regression.fit_elastic_net(train, "features", "employees", REG_PARAM, ELASTIC_NET_PARAM)
    coefs = spark.createDataFrame(regression.coefficient_rows(model, MEASURES),
                                  "feature string, coefficient double")
    w = Window.orderBy(F.col("coefficient").asc(), F.col("feature").asc())
    return coefs.select(F.row_number().over(w).cast("int").alias("position"), "feature", "coefficient")


def company_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year movement of each company within each ranking list.

    One row per entry whose company also has an entry in the same list the year before (one
    row per such pair): list_id, company_id, year, rank, previous_rank, rank_change
    (previous_rank - rank, positive when the company climbed), revenue_musd,
    previous_revenue_musd and revenue_growth (revenue / previous revenue - 1, null when the
    previous revenue is 0). The join pairs entries by (list_id, company_id, year), so both
    sides shuffle a few columns by company; a company has at most one entry per list and year
    in practice, and repeated ones simply pair up.
    """
    entries = _companies(spark, tables_dir).select("list_id", "company_id", "year", "rank",
                                                   "revenue_musd")
    before = entries.select("list_id", "company_id", (F.col("year") + 1).alias("year"),
                            F.col("rank").alias("previous_rank"),
                            F.col("revenue_musd").alias("previous_revenue_musd"))
    paired = entries.join(before, ["list_id", "company_id", "year"], "inner")
    growth = F.when(F.col("previous_revenue_musd") != 0,
                    F.col("revenue_musd") / F.col("previous_revenue_musd") - 1)
    return paired.select("list_id", "company_id", "year", "rank", "previous_rank",
                         (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
                         "revenue_musd", "previous_revenue_musd", growth.alias("revenue_growth"))


def company_sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and sector: entries, total revenue, total profit and average staff."""
    return _companies(spark, tables_dir).groupBy("year", "sector").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("revenue_musd").alias("total_revenue_musd"),
        F.sum("profit_musd").alias("total_profit_musd"), F.avg("employees").alias("avg_employees"))


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.8,
                seed: str = "42") -> DataFrame:
    """A reproducible sample: rows with u(seed, entry_id) < fraction, all columns."""
    return sampling.sample_by_key(_companies(spark, tables_dir), "entry_id", fraction, seed)


# Reference SQL (DuckDB) of the line-based jobs: the closed-form elastic-net line.

_LINE = """
d AS (SELECT *, {u} AS u FROM companies WHERE employees IS NOT NULL),
t AS (SELECT avg(rank) AS mx, avg(employees) AS my, stddev_pop(rank) AS sx,
             stddev_pop(employees) AS sy, covar_pop(rank, employees) AS cxy FROM d WHERE u < 0.7),
m AS (SELECT CASE WHEN sx > 0 AND sy > 0
                  THEN sign(cxy / sx) * greatest(abs(cxy / sx) - {t}, 0) / (sx * (1 + {l2} / sy))
                  ELSE 0 END AS slope, mx, my FROM t),
line AS (SELECT slope, my - slope * mx AS intercept FROM m)
""".format(u=unit_hash_sql("42", "entry_id"), t=REG_PARAM * ELASTIC_NET_PARAM,
           l2=REG_PARAM * (1 - ELASTIC_NET_PARAM))

_METRICS = """
SELECT count(*) AS n, sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum(r * r) / (var_pop(y) * count(*)) END AS r2
FROM (SELECT employees AS y, employees - (intercept + slope * rank) AS r FROM d, line WHERE {where})
"""

COMPANY_REGRESSION_SQL = "WITH " + _LINE + """
SELECT 'rank' AS term, slope AS value FROM line
UNION ALL SELECT 'intercept' AS term, intercept AS value FROM line
"""

COMPANY_PREDICTIONS_SQL = "WITH " + _LINE + """
SELECT entry_id, rank, employees, intercept + slope * rank AS prediction FROM d, line WHERE u >= 0.7
"""

COMPANY_TRAIN_SUMMARY_SQL = "WITH " + _LINE + _METRICS.format(where="u < 0.7")

COMPANY_TEST_METRICS_SQL = "WITH " + _LINE + _METRICS.format(where="u >= 0.7")

COMPANY_RANK_CHANGES_SQL = """
SELECT c.list_id, c.company_id, c.year, c.rank, p.rank AS previous_rank,
       p.rank - c.rank AS rank_change, c.revenue_musd, p.revenue_musd AS previous_revenue_musd,
       CASE WHEN p.revenue_musd <> 0 THEN c.revenue_musd / p.revenue_musd - 1 END AS revenue_growth
FROM companies c JOIN companies p
  ON c.list_id = p.list_id AND c.company_id = p.company_id AND c.year = p.year + 1
"""

COMPANY_SECTOR_SUMMARY_SQL = """
SELECT year, sector, count(*) AS n_entries, sum(revenue_musd) AS total_revenue_musd,
       sum(profit_musd) AS total_profit_musd, avg(employees) AS avg_employees
FROM companies GROUP BY year, sector
"""

SAMPLE_ROWS_SQL = """
SELECT * FROM companies WHERE {u} < 0.8
""".format(u=unit_hash_sql("42", "entry_id"))
