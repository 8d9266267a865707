"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str, rsd: float = 0.01,
                       name: str = "est") -> DataFrame:
    """HyperLogLog++ distinct count of ``value_col`` per group (relative std. error ``rsd``).

    Sketches are merged map-side, so a hot group costs one small sketch per task.
    """
    return df.groupBy(group_col).agg(F.approx_count_distinct(value_col, rsd).alias(name))


def approx_quantiles(df: DataFrame, value_col: str, probabilities: Sequence[float],
                     accuracy: int = 10000, q_name: str = "q") -> DataFrame:
    """Quantiles of ``value_col`` (a value present in the data; rank error about n/accuracy)."""
    probs = [float(p) for p in probabilities]
    est = df.agg(F.percentile_approx(value_col, probs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", value_col)).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias(q_name), value_col)


def approx_median_by(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     accuracy: int = 10000, name: str = "median") -> DataFrame:
    """Per group: the count of non-null values and an approximate median present among them."""
    return (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols)
            .agg(F.count(value_col).alias("n"),
                 F.percentile_approx(value_col, 0.5, accuracy).alias(name)))


def top_k_by_count(counts: DataFrame, key_col: str, count_col: str, k: int,
                   rank_name: str = "rank") -> DataFrame:
    """The k keys with the largest counts, ranked 1..k (ties by key ascending)."""
    top = counts.orderBy(F.col(count_col).desc(), F.col(key_col).asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    return top.select(F.row_number().over(w).alias(rank_name), key_col, count_col)


def top_k_per_group(counts: DataFrame, group_col: str, key_col: str, count_col: str, k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Per group, the k keys with the largest counts (ties by key ascending).

    ``row_number() <= k`` lets the planner insert a partial group limit before the shuffle, so
    each task sends at most k rows per group however many keys a group holds.
    """
    w = Window.partitionBy(group_col).orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    ranked = counts.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= k).select(group_col, rank_name, key_col, count_col)
