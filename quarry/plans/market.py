"""Jobs over monthly market figures (``market_points``: unemployment rate and stock index per
region and month; a month may be republished with revised figures)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile, relational
from quarry.plans.sql_parts import exact_bin_sql
from quarry.sources.tables import load_table


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "market_points")


def latest_revisions(points: DataFrame) -> DataFrame:
    """The most recently published row of every (region, month)."""
    return relational.latest_per_key(points, ["region", "month"], [F.col("published_at")])


def market_region_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, over the latest figures: n and Pearson r of unemployment vs stock index."""
    latest = latest_revisions(_points(spark, tables_dir))
    x, y = F.col("unemployment_rate"), F.col("stock_index_price")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    out = latest.groupBy("region").agg(F.count_if(both).alias("n"), r.alias("_r"),
                                       (F.min(xs) < F.max(xs)).alias("_vx"),
                                       (F.min(ys) < F.max(ys)).alias("_vy"))
    varies = (F.col("n") >= 2) & F.col("_vx") & F.col("_vy")
    r_final = F.when(varies, F.least(F.greatest("_r", F.lit(-1.0)), F.lit(1.0)))
    return out.select("region", F.col("n").cast("bigint"), r_final.alias("r"))


def rate_index_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment (x) vs stock index (y) cloud on a 20 x 20 grid: counts and centroids."""
    return profile.scatter_grid(_points(spark, tables_dir), "unemployment_rate",
                                "stock_index_price", 20)


def index_line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average stock index per month (all revisions count), ordered by month."""
    series = profile.line_series(_points(spark, tables_dir), "month", "stock_index_price")
    return series.select("month", F.col("n").cast("bigint"),
                         F.col("avg_stock_index_price").alias("avg_price"))


# Reference SQL (DuckDB) of the jobs above.

MARKET_REGION_CORRELATION_SQL = """
WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, month
                                              ORDER BY published_at DESC) AS rn
                 FROM market_points) WHERE rn = 1),
s AS (
  SELECT region,
         count(*) FILTER (WHERE unemployment_rate IS NOT NULL AND stock_index_price IS NOT NULL) AS n,
         covar_samp(unemployment_rate, stock_index_price) AS c,
         stddev_samp(unemployment_rate) FILTER (WHERE stock_index_price IS NOT NULL) AS sx,
         stddev_samp(stock_index_price) FILTER (WHERE unemployment_rate IS NOT NULL) AS sy,
         min(unemployment_rate) FILTER (WHERE stock_index_price IS NOT NULL)
           < max(unemployment_rate) FILTER (WHERE stock_index_price IS NOT NULL) AS vx,
         min(stock_index_price) FILTER (WHERE unemployment_rate IS NOT NULL)
           < max(stock_index_price) FILTER (WHERE unemployment_rate IS NOT NULL) AS vy
  FROM k GROUP BY region)
SELECT region, n, CASE WHEN n >= 2 AND vx AND vy
                       THEN greatest(least(c / (sx * sy), 1.0), -1.0) END AS r
FROM s
"""

RATE_INDEX_SCATTER_SQL = """
WITH p AS (SELECT unemployment_rate AS x, stock_index_price AS y FROM market_points
           WHERE unemployment_rate IS NOT NULL AND stock_index_price IS NOT NULL),
b AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM p)
SELECT {x_bin} AS x_bin, {y_bin} AS y_bin, count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean
FROM p, b GROUP BY 1, 2
""".format(x_bin=exact_bin_sql("x", "xlo", "xhi", 20), y_bin=exact_bin_sql("y", "ylo", "yhi", 20))

INDEX_LINE_SERIES_SQL = """
SELECT month, count(*) AS n, avg(stock_index_price) AS avg_price
FROM market_points WHERE stock_index_price IS NOT NULL
GROUP BY month ORDER BY month
"""
