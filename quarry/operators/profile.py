"""Table profiles: schema, summary statistics, correlations, histograms and chart data.

Every profile is one aggregation pass (plus one more when bin edges are needed) whose small
result is reshaped with ``inline``; only aggregates leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.binning import equal_width_bin
from quarry.functions.render import plain_text


def _scalar_bounds(df: DataFrame, columns: Sequence[str]) -> list[tuple[Column, Column]]:
    """The min and max of every column as scalar subqueries.

    Spark merges subqueries over the same input into one aggregation that runs once, and the
    values enter the plan as constants, so no join attaches them. Reference each one once
    (see ``_with_bounds``): every reference is planned as its own subquery.
    """
    return [(df.select(F.min(F.col(f"`{c}`"))).scalar(), df.select(F.max(F.col(f"`{c}`"))).scalar())
            for c in columns]


def _with_bounds(df: DataFrame, columns: Sequence[str],
                 bounds: list[tuple[Column, Column]]) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """``df``'s columns with the bounds attached as ``_lo{i}``, ``_hi{i}``, and those columns."""
    extra, attached = [], []
    for i, (lo, hi) in enumerate(bounds):
        extra += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}")]
        attached.append((F.col(f"_lo{i}"), F.col(f"_hi{i}")))
    return df.select(*[F.col(f"`{c}`") for c in columns], *extra), attached


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position, column_name, data_type (Spark short form), null_count."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}")
                      for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_n{i}").cast("bigint").alias("null_count"))
            for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: position, column_name, n, mean, stddev (sample), min_value, max_value."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"),
                 F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                 F.max(x).alias(f"_hi{i}")]
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").cast("bigint").alias("n"), F.col(f"_m{i}").alias("mean"),
                     F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min_value"),
                     F.col(f"_hi{i}").alias("max_value"))
            for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every pair a before b, over rows where both are present.

    ``n`` counts those rows; r is null when n < 2 or either column is constant there.
    All pairs come from one aggregation (upper triangle only).
    """
    aggs, rows = [], []
    k = 0
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
            x = F.when(both, F.col(f"`{a}`").cast("double"))
            y = F.when(both, F.col(f"`{b}`").cast("double"))
            aggs += [F.count_if(both).alias(f"_n{k}"), F.covar_samp(x, y).alias(f"_c{k}"),
                     F.stddev_samp(x).alias(f"_sx{k}"), F.stddev_samp(y).alias(f"_sy{k}"),
                     (F.min(x) < F.max(x)).alias(f"_vx{k}"), (F.min(y) < F.max(y)).alias(f"_vy{k}")]
            r = F.try_divide(F.col(f"_c{k}"), F.col(f"_sx{k}") * F.col(f"_sy{k}"))
            # A constant column has no correlation; test it exactly rather than by a stddev
            # that rounding can leave a hair above zero.
            varies = (F.col(f"_n{k}") >= 2) & F.col(f"_vx{k}") & F.col(f"_vy{k}")
            r = F.when(varies, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(f"_n{k}").cast("bigint").alias("n"), r.alias("r")))
            k += 1
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def column_histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram per column over its non-null values, empty bins included.

    Rows: column_name, bin, bin_lo, bin_hi, n. A column with no values gives no rows.
    """
    scalars = _scalar_bounds(df, columns)
    bounded, bounds = _with_bounds(df, columns, scalars)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               equal_width_bin(F.col(f"`{c}`"), lo, hi, bins).alias("bin"))
                      for c, (lo, hi) in zip(columns, bounds)])
    counts = (bounded.select(F.inline(cells)).where(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    # Every (column, bin) of a column with values: columns x bins rows.
    grid_rows = F.array(*[F.struct(F.lit(c).alias("column_name"), lo.cast("double").alias("lo"),
                                   hi.cast("double").alias("hi"))
                          for c, (lo, hi) in zip(columns, scalars)])
    grid = (df.sparkSession.range(1).select(F.inline(grid_rows)).where(F.col("lo").isNotNull())
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (F.broadcast(grid).join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D bin counts for every pair a before b: col_a, col_b, bin_a, bin_b, n (non-empty cells).

    Each column's bins span its own min..max over all its non-null values.
    """
    bounded, bounds = _with_bounds(df, columns, _scalar_bounds(df, columns))
    binned = bounded.select(*[equal_width_bin(F.col(f"`{c}`"), lo, hi, bins).alias(f"_b{i}")
                              for i, (c, (lo, hi)) in enumerate(zip(columns, bounds))])
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      F.col(f"_b{i}").alias("bin_a"), F.col(f"_b{j}").alias("bin_b"))
             for i, a in enumerate(columns) for j, b in enumerate(columns) if j > i]
    return (binned.select(F.inline(F.array(*pairs)))
            .where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n")))


def scatter_grid(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """A point cloud reduced to cell counts and centroids on a bins x bins grid.

    Rows: x_bin, y_bin, n, x_mean, y_mean for non-empty cells; only rows with both values count.
    """
    points = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).alias("_x"), F.col(y).alias("_y"))
    bounded, ((x_lo, x_hi), (y_lo, y_hi)) = _with_bounds(
        points, ["_x", "_y"], _scalar_bounds(points, ["_x", "_y"]))
    cells = bounded.select(
        "_x", "_y",
        equal_width_bin(F.col("_x"), x_lo, x_hi, bins).alias("x_bin"),
        equal_width_bin(F.col("_y"), y_lo, y_hi, bins).alias("y_bin"))
    return cells.groupBy("x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("x_mean"), F.avg("_y").alias("y_mean"))


def line_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """A measure along an ordered axis: per distinct x, the row count and mean of y (non-null y)."""
    return (df.where(F.col(y).isNotNull()).groupBy(x)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias(f"avg_{y}"))
            .orderBy(x))


def share_of_total(df: DataFrame, group_col: str, count_name: str = "n",
                   share_name: str = "share_pct") -> DataFrame:
    """Each group's row count and percentage of all rows, rounded half away from zero to 0.1.

    The rounding is exact integer arithmetic on tenths of a percent. The total is a scalar
    subquery over the grouped counts, whose shuffle the main query reuses.
    """
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.select(F.sum(count_name)).scalar()
    with_total = counts.withColumn(
        "_num", F.lit(2000) * F.col(count_name) + total).withColumn("_den", F.lit(2) * total)
    return with_total.select(group_col, count_name,
                             (F.expr("_num div _den") / F.lit(10.0)).alias(share_name))


def preview_transposed(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows turned sideways: position, column_name, row_1..row_n as text."""
    order = [F.col(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn("_row", F.row_number().over(Window.orderBy(*order)))
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                               plain_text(F.col(f"`{f.name}`"), f.dataType).alias("_text"))
                      for i, f in enumerate(df.schema.fields)])
    long = numbered.select("_row", F.inline(cells))
    # Every column gets a row even when the table is empty.
    names = df.sparkSession.createDataFrame(
        [(i + 1, f.name) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string")
    wide = (long.groupBy("position", "column_name").pivot("_row", list(range(1, n + 1)))
            .agg(F.first("_text")))
    out = names.join(wide, ["position", "column_name"], "left")
    return out.select("position", "column_name",
                      *[F.col(str(i)).alias(f"row_{i}") for i in range(1, n + 1)]).orderBy("position")


def grouped_stats(df: DataFrame, group_cols: Sequence[str | Column], measures: Sequence[str],
                  measure_name: str = "measurement") -> DataFrame:
    """Per group and measure: n (non-null), mean, stddev (sample), min_value, max_value.

    One aggregation per group computes all measures; ``inline`` then gives one row per measure.
    """
    aggs = []
    for i, m in enumerate(measures):
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"),
                 F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                 F.max(x).alias(f"_hi{i}")]
    grouped = df.groupBy(*group_cols).agg(*aggs)
    keys = [c for c in grouped.columns if not c.startswith("_")]
    rows = [F.struct(F.lit(m).alias(measure_name), F.col(f"_n{i}").cast("bigint").alias("n"),
                     F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("stddev"),
                     F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
            for i, m in enumerate(measures)]
    return grouped.select(*keys, F.inline(F.array(*rows)))
