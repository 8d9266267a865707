"""Line and token operators: tokenising, word counts, word groups, field splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (count_csv_fields, split_commas, split_csv_line, split_on_spaces,
                                   strip_double_quotes)


def tokenize(df: DataFrame, text_col: str = "value", id_col: str | None = None) -> DataFrame:
    """One row per token (split at single spaces): ``[id,] position, token``."""
    keep = [F.col(id_col)] if id_col else []
    return df.select(*keep, F.posexplode(split_on_spaces(text_col)).alias("position", "token"))


def tokens(df: DataFrame, text_col: str = "value") -> DataFrame:
    """One row (``word``) per token."""
    return df.select(F.explode(split_on_spaces(text_col)).alias("word"))


def word_count(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Exact count of each distinct token: ``word, n``.

    Plans as scan -> generate -> partial hash aggregate -> one shuffle -> final aggregate, so a
    very frequent word is pre-counted in every task before anything is shuffled.
    """
    return tokens(df, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(df: DataFrame, group_col: str, text_col: str = "value") -> DataFrame:
    """Exact count of each distinct token within each group: ``group, word, n``.

    Counts are pre-aggregated in every task, and the shuffle is keyed by (group, word), so a
    group holding a large share of the lines still spreads over many tasks.
    """
    pairs = df.select(F.col(group_col), F.explode(split_on_spaces(text_col)).alias("word"))
    return pairs.groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_reduce(df: DataFrame, text_col: str = "value") -> DataFrame:
    """The same counts, built as (word, 1) pairs summed per word."""
    pairs = tokens(df, text_col).withColumn("one", F.lit(1))
    return pairs.groupBy("word").agg(F.sum("one").cast("bigint").alias("n"))


def word_groups(df: DataFrame, id_col: str, text_col: str = "value") -> DataFrame:
    """For each word, the ids of the lines holding it (sorted, repeated per occurrence) and n.

    Occurrences are first counted per (word, line) so that repeats within a line travel as one
    row; the list is rebuilt with ``array_repeat`` after the shuffle.
    """
    occurrences = (df.select(F.col(id_col).alias("_id"),
                             F.explode(split_on_spaces(text_col)).alias("word"))
                   .groupBy("word", "_id").agg(F.count(F.lit(1)).alias("_k")))
    grouped = occurrences.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("_id", "_k"))).alias("_runs"),
        F.sum("_k").alias("n"))
    line_ids = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["_id"], r["_k"].cast("int"))))
    return grouped.select("word", line_ids.alias("line_ids"), F.col("n").cast("bigint").alias("n"))


def word_line_ranges(df: DataFrame, id_col: str, text_col: str = "value",
                     span: int = 65536) -> DataFrame:
    """``word_groups`` cut into bounded rows: ``word, range_start, line_ids, n``.

    Line ids are grouped by word and by the range ``[range_start, range_start + span)`` they
    fall in. Each row holds the sorted ids (repeated per occurrence) of one word within one
    range. Concatenating a word's rows in ``range_start`` order gives its ``word_groups`` list,
    and the ``n`` of those rows sum to its count. A row holds at most ``span`` distinct ids, and
    the grouping key includes the range, so even the most frequent word spreads over many
    tasks. Ids must be integers.
    """
    start = F.col("_id") - F.pmod(F.col("_id"), F.lit(span).cast("bigint"))
    occurrences = (df.select(F.col(id_col).cast("bigint").alias("_id"),
                             F.explode(split_on_spaces(text_col)).alias("word"))
                   .groupBy("word", "_id").agg(F.count(F.lit(1)).alias("_k")))
    grouped = occurrences.groupBy("word", start.alias("range_start")).agg(
        F.sort_array(F.collect_list(F.struct("_id", "_k"))).alias("_runs"),
        F.sum("_k").alias("n"))
    line_ids = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["_id"], r["_k"].cast("int"))))
    return grouped.select("word", "range_start", line_ids.alias("line_ids"),
                          F.col("n").cast("bigint").alias("n"))


def strip_and_split_fields(df: DataFrame, text_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """Delete double quotes, then split at every comma: ``id, field_index, field``.

    This is naive on purpose: a quoted comma splits too. ``parse_csv_fields`` is the real parser.
    """
    fields = split_commas(strip_double_quotes(text_col))
    return df.select(F.col(id_col), F.posexplode(fields).alias("field_index", "field"))


def parse_csv_fields(df: DataFrame, fields: int, text_col: str = "value",
                     drop_trailing_cr: bool = True) -> DataFrame:
    """Add ``n_fields``, the line's CSV fields (quoted commas do not split), and ``fields``, their
    values without quotes if there are exactly ``fields`` of them, else null."""
    line = F.col(text_col)
    if drop_trailing_cr:
        line = F.regexp_replace(line, r"\r\z", "")
    return df.withColumns({"n_fields": count_csv_fields(line), "fields": split_csv_line(line, fields)})
