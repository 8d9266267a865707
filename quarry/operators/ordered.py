"""Order-dependent totals computed without gathering the data into one task.

``exclusive_prefix_sum`` is the building block: rows are cut into slices at approximate
quantiles of the ordering column, each slice is summed (one row per slice), slice offsets are
formed over that tiny table and broadcast back, and each slice then runs its own window.
Work per task is about 1/slices of the rows whatever their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import written


def exclusive_prefix_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                         slices: int = 64) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be numeric, non-null and distinct across rows (aggregate first).
    """
    probs = [i / slices for i in range(1, slices)]
    edges = sorted({e for e in df.approxQuantile(order_col, probs, 0.001) if e is not None})
    if edges:
        slice_expr = sum(F.when(F.col(order_col) >= F.lit(e), 1).otherwise(0) for e in edges)
    else:
        slice_expr = F.lit(0)
    sliced = df.withColumn("_slice", slice_expr.cast("int"))
    totals = sliced.groupBy("_slice").agg(F.sum(value_col).alias("_slice_total"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", F.coalesce(F.sum("_slice_total").over(before), F.lit(0))
                            .alias("_offset"))
    local = Window.partitionBy("_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced.join(F.broadcast(offsets), "_slice")
            .withColumn(out_col, F.col("_offset") + F.coalesce(F.sum(value_col).over(local), F.lit(0)))
            .drop("_slice", "_offset"))


def tie_aware_auc(df: DataFrame, score_col: str, positive: str, slices: int = 64) -> DataFrame:
    """Area under the ROC curve of ``score_col`` for the boolean column ``positive``.

    AUC is the probability that a random positive scores above a random negative, counting ties
    as one half: sum over positives of (negatives below + half the negatives equal), divided by
    n_pos * n_neg. Rows with a null score are ignored. Returns one row: n_pos, n_neg, auc
    (null when either count is 0).
    """
    per_score = (df.where(F.col(score_col).isNotNull())
                 .groupBy(F.col(score_col).cast("double").alias("_score"))
                 .agg(F.count_if(F.col(positive)).alias("_pos"),
                      F.count_if(~F.col(positive)).alias("_neg")))
    ranked = exclusive_prefix_sum(per_score, "_score", "_neg", "_neg_below", slices)
    totals = ranked.agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))).alias("_u"))
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("_u") / (n_pos.cast("double") * n_neg))
    return totals.select(n_pos.alias("n_pos"), n_neg.alias("n_neg"), auc.alias("auc"))


def tie_aware_auc_by(df: DataFrame, group_col: str, score_col: str, positive: str,
                     slices: int = 64) -> DataFrame:
    """``tie_aware_auc`` of each group: ``group_col``, n_pos, n_neg, auc.

    Every group is cut into slices at its own approximate quantiles, so a large group takes many tasks.
    Rows with a null score are ignored. The counts for each score are stored, as three steps read them.
    """
    per_score = written(
        df.where(F.col(score_col).isNotNull())
        .groupBy(group_col, F.col(score_col).cast("double").alias("_score"))
        .agg(F.count_if(F.col(positive)).alias("_pos"), F.count_if(~F.col(positive)).alias("_neg")), "scores")
    edges = per_score.groupBy(group_col).agg(F.percentile_approx(
        "_score", [i / slices for i in range(1, slices)], 1000).alias("_edges"))
    # Edges and offsets are a few rows a group. Left to its estimates, Spark may send the scores instead.
    sliced = per_score.join(F.broadcast(edges), group_col).withColumn(
        "_slice", F.size(F.filter("_edges", lambda e: e <= F.col("_score")))).drop("_edges")
    before = (Window.partitionBy(group_col).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sliced.groupBy(group_col, "_slice").agg(F.sum("_neg").alias("_n")).select(
        group_col, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = (Window.partitionBy(group_col, "_slice").orderBy("_score")
             .rowsBetween(Window.unboundedPreceding, -1))
    below = F.col("_offset") + F.coalesce(F.sum("_neg").over(local), F.lit(0))
    totals = (sliced.join(F.broadcast(offsets), [group_col, "_slice"])
              .withColumn("_below", below).groupBy(group_col)
              .agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                   F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / F.lit(2.0))).alias("_u")))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return totals.select(group_col, "n_pos", "n_neg", auc.alias("auc"))


def as_of(rows: DataFrame, time_col: str, changes: DataFrame, change_time: str, values: list[str],
          span_seconds: int = 86400) -> DataFrame:
    """Add to each row the ``values`` of the latest change at or before its time, null before the first.

    ``changes`` has one row for each time. Both sides are cut into spans of time that are worked on
    separately; the last change of every span is carried over to the spans after it.
    """
    span = lambda c: F.floor(F.unix_micros(c) / F.lit(span_seconds * 1_000_000))
    change = F.struct(F.col(change_time).alias("_at"), *values)
    own = changes.select(span(change_time).alias("_span"), change.alias("_change"))
    steps = own.groupBy("_span").agg(F.max_by("_change", "_change._at").alias("_last"))
    needed = steps.select("_span", "_last").unionByName(
        rows.select(span(time_col).alias("_span")).distinct(), allowMissingColumns=True)
    # One or two rows for each span of time, whatever the size of the tables.
    earlier = Window.orderBy("_span").rangeBetween(Window.unboundedPreceding, -1)
    carried = needed.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).groupBy(
        "_span").agg(F.first("_before").alias("_before"))
    # A change comes before the rows of the same moment.
    latest = F.last("_change", ignorenulls=True).over(
        Window.partitionBy("_span").orderBy("_time", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = (own.withColumns({"_time": F.col("_change._at"), "_kind": F.lit(0)})
            .unionByName(rows.select(F.struct("*").alias("_row"), F.col(time_col).alias("_time"),
                                     span(time_col).alias("_span"), F.lit(1).alias("_kind")),
                         allowMissingColumns=True))
    found = both.withColumn("_change", latest).where("_kind = 1").join(carried, "_span", "left")
    known = F.coalesce("_change", "_before")
    return found.select("_row.*", *[known[v].alias(v) for v in values])
