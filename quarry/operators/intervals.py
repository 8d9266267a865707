"""Comparing intervals of time that overlap, without forming the overlapping pairs.

Two intervals overlap if each starts before the other ends. So the ones that an interval meets are all
that start by its end, less those that end before its start: two running totals along time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordered import exclusive_prefix_sum


def compare_overlapping(intervals: DataFrame, key: str, start: str, end: str, value: str,
                        span_seconds: int = 86400) -> DataFrame:
    """Compare each interval's value with those of the intervals of its key that share an instant with it.

    Both ends belong to an interval. ``value`` must not be null or NaN. Adds n_others (how many others
    there are), n_lower (those with a lower value) and mean_others (null without others).

    Lower values are found by rank: of two ranks, the lower has a 0 in the first binary digit in which they
    differ. For every digit, the intervals that agree before it form a block, in which those with a 1
    take totals over those with a 0. Rows grow with the logarithm of the table, not with the pairs. Each
    block is cut into spans of time, so that a key with much of the table takes many tasks.
    """
    ranks = exclusive_prefix_sum(intervals.groupBy(F.col(value).alias("_value")).agg(
        F.count("*").alias("_n")), "_value", "_n", "_rank").select("_value", "_rank")
    numbered = (intervals.select(F.struct("*").alias("_row"), F.col(key).alias("_key"),
                                 F.col(start).alias("_start"), F.col(end).alias("_end"),
                                 F.col(value).alias("_value"))
                .join(ranks, "_value"))
    digits = max(1, intervals.count().bit_length())
    # Digit -1 stands for all intervals of the key, each counted by each.
    levels = numbered.withColumn("_digit", F.explode(F.sequence(F.lit(-1), F.lit(digits - 1))))
    whole = F.col("_digit") == -1
    bit = F.expr("shiftright(_rank, greatest(_digit, 0)) & 1")
    block = F.when(whole, F.lit(0)).otherwise(F.expr("shiftright(_rank, greatest(_digit, 0) + 1)"))
    counted = F.when(whole | (bit == 0), 1).otherwise(0)
    ends = F.explode(F.array(F.struct(F.col("_start").alias("time"), F.lit(0).alias("last")),
                             F.struct(F.col("_end").alias("time"), F.lit(1).alias("last"))))
    events = (levels.select("_row", "_value", whole.alias("_whole"), counted.alias("_counted"),
                            F.struct("_key", "_digit", block.alias("block")).alias("_block"),
                            ends.alias("_at"))
              .withColumn("_span", F.floor(F.unix_micros("_at.time") / F.lit(span_seconds * 1_000_000))))

    totals = {f"_{what}_{last}": F.when(F.col("_at.last") == last, amount).otherwise(F.lit(0))
              for last in (0, 1)
              for what, amount in (("n", F.col("_counted")), ("sum", F.col("_counted") * F.col("_value")))}
    earlier = Window.partitionBy("_block").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = events.groupBy("_block", "_span").agg(*[F.sum(t).alias(c) for c, t in totals.items()])
    before = spans.select("_block", "_span", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                               for c in totals])
    # At one moment, starts come before ends: intervals that only touch overlap.
    within = (Window.partitionBy("_block", "_span").orderBy("_at.time", "_at.last")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (events.withColumns({c: F.sum(t).over(within) for c, t in totals.items()})
               .join(before, ["_block", "_span"]))

    def met(what: str):
        started, ended = (F.col(f"_{what}_{i}") + F.col(f"_{what}_{i}_before") for i in (0, 1))
        return F.when(F.col("_at.last") == 1, started).otherwise(-ended)

    lower = ~F.col("_whole") & (F.col("_counted") == 0)
    found = running.groupBy("_row").agg(
        F.sum(F.when(F.col("_whole"), met("n"))).alias("_met"),
        F.sum(F.when(F.col("_whole"), met("sum"))).alias("_sum"),
        F.coalesce(F.sum(F.when(lower, met("n"))), F.lit(0)).alias("n_lower"))
    others = F.col("_met") - 1
    return found.select("_row.*", others.alias("n_others"), "n_lower",
                        F.when(others > 0, (F.col("_sum") - F.col(f"_row.{value}")) / others)
                        .alias("mean_others"))
