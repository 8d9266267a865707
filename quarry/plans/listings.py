"""Jobs over property listing versions (``listings``: one row each time a listing changes;
identical repeated rows occur; locations may differ in case or surrounding spaces)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalise
from quarry.operators import approx, intervals, ordered, profile, relational
from quarry.plans.report import note
from quarry.plans.sql_parts import correlation_sql, describe_sql, exact_bin_sql
from quarry.sources.csv import read_csv
from quarry.sources.tables import load_table

NUMERIC = ["price", "bedrooms", "bathrooms", "size_sqft", "price_per_sqft"]


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "listings")


def latest_versions(listings: DataFrame) -> DataFrame:
    """Each listing's version with the greatest updated_at (copies collapse to one row)."""
    return relational.latest_per_key(listings, ["listing_id"], [F.col("updated_at")])


def listing_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every listing, all columns as stored."""
    return latest_versions(_listings(spark, tables_dir))


def listing_price_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised town, over current versions: listings, priced listings, mean price and
    mean price / size_sqft (computed, not the published figure)."""
    current = latest_versions(_listings(spark, tables_dir).select(
        "listing_id", "location", "price", "size_sqft", "updated_at"))
    per_sqft = F.when(F.col("price").isNotNull() & (F.col("size_sqft") > 0),
                      F.col("price") / F.col("size_sqft"))
    return current.groupBy(normalise("location").alias("location")).agg(
        F.count(F.lit(1)).alias("n_listings"), F.count("price").alias("n_priced"),
        F.avg("price").alias("avg_price"), F.avg(per_sqft).alias("avg_price_per_sqft"))


def approx_listing_price_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised town with priced current versions: n_priced and an approximate median."""
    current = latest_versions(_listings(spark, tables_dir).select(
        "listing_id", "location", "price", "updated_at"))
    medians = approx.approx_median_by(current.withColumn("location", normalise("location")),
                                      ["location"], "price", 10000, "median_price")
    return medians.select("location", F.col("n").alias("n_priced"), "median_price")


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing, how its asking price moved across its versions.

    Rows: listing_id, n_versions, first_price and latest_price (prices of the earliest and the
    latest version, null when that version has none), n_price_cuts (versions priced below the
    version just before them, both prices present) and price_change (latest minus first).
    Copies of a version count once. Rows are hashed by listing_id once; de-duplication, the
    lag within each listing (a handful of versions) and the aggregate all reuse that
    partitioning, so the job shuffles once.
    """
    by_listing = _listings(spark, tables_dir).select("listing_id", "price", "updated_at") \
        .repartition("listing_id")
    versions = relational.drop_copies(by_listing)
    previous = F.lag("price").over(Window.partitionBy("listing_id").orderBy("updated_at"))
    flagged = versions.withColumn("_cut", F.coalesce(F.col("price") < previous, F.lit(False)))
    per_listing = flagged.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("price", "updated_at").alias("first_price"),
        F.max_by("price", "updated_at").alias("latest_price"),
        F.count_if("_cut").alias("n_price_cuts"))
    return per_listing.withColumn("price_change", F.col("latest_price") - F.col("first_price"))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric listing columns (all rows, pairwise complete)."""
    return profile.correlation_matrix(_listings(spark, tables_dir), NUMERIC)


def pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 x 10 bin counts for every pair of numeric listing columns (non-empty cells)."""
    return profile.pair_density(_listings(spark, tables_dir), NUMERIC, 10)


def preview_transposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five listing rows by (listing_id, updated_at), one output row per column."""
    return profile.preview_transposed(_listings(spark, tables_dir), ["listing_id", "updated_at"], 5)


def profile_listings(listings: DataFrame) -> DataFrame:
    """Profile loaded listings; returns the numeric summary.

    Keeps the table in memory while it reports a transposed preview of the first five rows, each
    column's name and type, the correlation matrix and the histogram of each numeric column.
    Rows: position, column_name, n, mean, stddev, min_value, max_value.
    """
    held = listings.persist()
    try:
        order = [c for c in ["listing_id", "updated_at"] if c in held.columns]
        note("preview", [r.asDict() for r in profile.preview_transposed(held, order, 5).collect()])
        note("columns", [(f.name, f.dataType.simpleString()) for f in held.schema.fields])
        numeric = [c for c in NUMERIC if c in held.columns]
        note("correlations", [r.asDict() for r in profile.correlation_matrix(held, numeric).collect()])
        note("histograms", [r.asDict() for r in profile.column_histograms(held, numeric, 10).collect()])
        summary = profile.describe_numeric(held, numeric)
        # One row for each column.
        return listings.sparkSession.createDataFrame(summary.collect(), summary.schema)
    finally:
        held.unpersist()


def listing_profile_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the listing file as CSV (header line, inferred types) and profile it."""
    return profile_listings(read_csv(spark, csv_path))


def listing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the stored listings (see ``profile_listings``)."""
    return profile_listings(_listings(spark, tables_dir))


def listing_price_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each property should cost by its town, size and rooms, to find prices far from comparable ones.

    One least-squares fit over all current listings: the logarithm of the price is a level for each town
    plus shared effects of ln(size_sqft), bedrooms and bathrooms. Rows: listing_id, town, price,
    expected_price and price_ratio (price to expected price). Listings without a positive price and size
    or without room counts are left out.

    The town levels drop out when every value is taken relative to its town's mean. So one aggregation by
    town suffices, and only the 3 x 4 sums over all towns reach the driver.
    """
    inputs = {"x0": F.ln("size_sqft"), "x1": F.col("bedrooms").cast("double"),
              "x2": F.col("bathrooms").cast("double"), "y": F.ln("price")}
    current = latest_versions(_listings(spark, tables_dir).select(
        "listing_id", "location", "price", "size_sqft", "bedrooms", "bathrooms", "updated_at"))
    rows = (current.where("price > 0 and size_sqft > 0 and bedrooms is not null and bathrooms is not null")
            .select("listing_id", normalise("location").alias("town"), "price",
                    *[value.alias(name) for name, value in inputs.items()]))
    pairs = [(a, b) for a in ("x0", "x1", "x2") for b in inputs]
    towns = rows.groupBy("town").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in inputs],
        *[(F.count("*") * F.covar_pop(a, b)).alias(f"{a}_{b}") for a, b in pairs])
    sums = towns.agg(*[F.coalesce(F.sum(f"{a}_{b}"), F.lit(0.0)) for a, b in pairs]).first()
    products = np.array(sums, dtype=float).reshape(3, 4)
    effects = np.linalg.lstsq(products[:, :3], products[:, 3], rcond=1e-12)[0].tolist()

    levels = towns.select(F.col("town").alias("_town"), *[f"mean_{c}" for c in inputs])
    fitted = F.col("mean_y")
    for i, effect in enumerate(effects):
        fitted = fitted + F.lit(effect) * (F.col(f"x{i}") - F.col(f"mean_x{i}"))
    return (rows.join(levels, F.col("town").eqNullSafe(F.col("_town")))
            .select("listing_id", "town", "price", F.exp(fitted).alias("expected_price"),
                    F.exp(F.col("y") - fitted).alias("price_ratio")))


def _mean_changes(points: DataFrame, figure: str) -> DataFrame:
    """How the mean of the regions' latest known figures moves: at, and the mean from then on.

    A region's latest figure at a moment is that of the latest month published by then. Its changes are
    added up over all regions in the order of publication.
    """
    known = points.where(F.col(figure).isNotNull()).groupBy("region", "published_at").agg(
        F.max(F.struct("month", "published_at", "point_id", figure)).alias("point"))
    by_time = Window.partitionBy("region").orderBy("published_at")
    latest = F.max("point").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Exact decimals, since sums of differences would otherwise drift.
    figures = known.select("region", "published_at", latest[figure].cast("decimal(28,10)").alias("now"))
    before = F.lag("now").over(by_time)
    moves = (figures.select("published_at", (F.col("now") - F.coalesce(before, F.lit(0))).alias("change"),
                            F.when(before.isNull(), 1).otherwise(0).alias("first"))
             .groupBy(F.unix_micros("published_at").alias("at"))
             .agg(F.sum("change").alias("change"), F.sum("first").alias("first")))
    totals = ordered.exclusive_prefix_sum(
        ordered.exclusive_prefix_sum(moves, "at", "change", "sum_before"), "at", "first", "n_before")
    mean = ((F.col("sum_before") + F.col("change")).cast("double") / (F.col("n_before") + F.col("first")))
    return totals.select(F.timestamp_micros("at").alias("at"), mean.alias(figure))


def listing_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing beside those on the market in its town at the same time, to see how many undercut it.

    A listing is on the market from its first to its last version; town, price and size are the latest.
    Listings without a price or size above 0 are left out, as rivals too. Rows: listing_id, town,
    price_per_sqft, n_rivals, n_cheaper and price_ratio (own price over the rivals' mean, null without
    rivals).
    """
    latest = F.max_by(F.struct("location", "price", "size_sqft"), "updated_at")
    current = _listings(spark, tables_dir).groupBy("listing_id").agg(
        F.min("updated_at").alias("listed_at"), F.max("updated_at").alias("last_at"), latest.alias("latest"))
    priced = current.where("latest.price > 0 and latest.size_sqft > 0").select(
        "listing_id", normalise("latest.location").alias("town"), "listed_at", "last_at",
        (F.col("latest.price") / F.col("latest.size_sqft")).alias("price_per_sqft"))
    compared = intervals.compare_overlapping(priced, "town", "listed_at", "last_at", "price_per_sqft")
    return compared.select("listing_id", "town", "price_per_sqft", F.col("n_others").alias("n_rivals"),
                           F.col("n_lower").alias("n_cheaper"),
                           (F.col("price_per_sqft") / F.col("mean_others")).alias("price_ratio"))


LISTING_RIVALS_SQL = """
WITH l AS (SELECT listing_id, min(updated_at) AS a, max(updated_at) AS b,
                  arg_max({'town': lower(trim(location)), 'price': price, 'size': size_sqft}, updated_at) AS v
           FROM listings GROUP BY listing_id),
p AS (SELECT listing_id, a, b, v.town AS town, v.price / v.size AS pps FROM l
      WHERE v.price > 0 AND v.size > 0)
SELECT x.listing_id, x.town, x.pps AS price_per_sqft, count(y.listing_id) AS n_rivals,
       count(*) FILTER (y.pps < x.pps) AS n_cheaper, x.pps / avg(y.pps) AS price_ratio
FROM p x LEFT JOIN p y ON x.town = y.town AND x.listing_id <> y.listing_id AND x.a <= y.b AND y.a <= x.b
GROUP BY x.listing_id, x.town, x.pps
"""


def listing_market_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asking price beside the market figures known at that moment.

    One row per listing_id and updated_at: price, and the means over all regions of the latest
    unemployment rate and stock index published by then (null if there was none). Figures published later
    play no part, so prices can be studied without hindsight.
    """
    points = load_table(spark, tables_dir, "market_points")
    rows = relational.drop_copies(_listings(spark, tables_dir).select("listing_id", "updated_at", "price"))
    for figure in ("unemployment_rate", "stock_index_price"):
        rows = ordered.as_of(rows, "updated_at", _mean_changes(points, figure), "at", [figure])
    return rows



# Reference SQL (DuckDB) of the exact jobs above.

_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC) AS rn
  FROM listings) WHERE rn = 1
"""

LISTING_LATEST_VERSION_SQL = _LATEST

LISTING_PRICE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT listing_id, price, updated_at FROM listings),
w AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY updated_at) AS prev,
             first_value(price) OVER (PARTITION BY listing_id ORDER BY updated_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_price,
             last_value(price) OVER (PARTITION BY listing_id ORDER BY updated_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest_price
      FROM v)
SELECT listing_id, count(*) AS n_versions, any_value(first_price) AS first_price,
       any_value(latest_price) AS latest_price,
       count(*) FILTER (WHERE price < prev) AS n_price_cuts,
       any_value(latest_price) - any_value(first_price) AS price_change
FROM w GROUP BY listing_id
"""

LISTING_PRICE_BY_LOCATION_SQL = f"""
SELECT lower(trim(location)) AS location, count(*) AS n_listings, count(price) AS n_priced,
       avg(price) AS avg_price,
       avg(CASE WHEN price IS NOT NULL AND size_sqft > 0 THEN price / size_sqft END) AS avg_price_per_sqft
FROM ({_LATEST}) GROUP BY 1
"""

CORRELATION_MATRIX_SQL = correlation_sql("listings", NUMERIC)

PAIR_DENSITY_SQL = """
WITH b AS (SELECT {bounds} FROM listings),
c AS (SELECT {bins} FROM listings, b)
{pairs}
""".format(
    bounds=", ".join(f"min({c}) AS lo{i}, max({c}) AS hi{i}" for i, c in enumerate(NUMERIC)),
    bins=", ".join(f"{exact_bin_sql(c, f'lo{i}', f'hi{i}', 10)} AS b{i}" for i, c in enumerate(NUMERIC)),
    pairs="\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, b{i} AS bin_a, b{j} AS bin_b, count(*) AS n "
        f"FROM c WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL GROUP BY 3, 4"
        for i, a in enumerate(NUMERIC) for j, b in enumerate(NUMERIC) if j > i))

LISTING_PROFILE_SQL = describe_sql("listings", NUMERIC)

LISTING_MARKET_CONTEXT_SQL = """
WITH moments AS (SELECT DISTINCT updated_at FROM listings),
rates AS (
  SELECT updated_at, CAST(sum(CAST(latest AS DECIMAL(28, 10))) AS DOUBLE) / count(*) AS unemployment_rate FROM (
    SELECT updated_at, region, arg_max(unemployment_rate, (month, published_at, point_id)) AS latest
    FROM moments JOIN market_points ON published_at <= updated_at
    WHERE unemployment_rate IS NOT NULL GROUP BY updated_at, region)
  GROUP BY updated_at),
indexes AS (
  SELECT updated_at, CAST(sum(CAST(latest AS DECIMAL(28, 10))) AS DOUBLE) / count(*) AS stock_index_price FROM (
    SELECT updated_at, region, arg_max(stock_index_price, (month, published_at, point_id)) AS latest
    FROM moments JOIN market_points ON published_at <= updated_at
    WHERE stock_index_price IS NOT NULL GROUP BY updated_at, region)
  GROUP BY updated_at)
SELECT listing_id, updated_at, price, unemployment_rate, stock_index_price
FROM (SELECT DISTINCT listing_id, updated_at, price FROM listings)
LEFT JOIN rates USING (updated_at) LEFT JOIN indexes USING (updated_at)
"""
