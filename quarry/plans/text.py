"""Jobs over lines of text files (the ``passages`` table: one row per line of a source file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import relational, text
from quarry.plans.report import note, preview
from quarry.sources.tables import load_table
from quarry.sources.text import read_text_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "passages")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each distinct token (split at single spaces, byte-exact) occurs: word, n."""
    return text.word_count(_lines(spark, tables_dir), "value")


def word_count_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of a text file read one row per line: word, n.

    Lines end at LF only, so a carriage return left at the end of a line stays inside the
    line's last token, as it does in the stored lines.
    """
    return text.word_count(read_text_lines(spark, path, line_sep="\n"), "value")


def passage_source_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per source file, tokens as in ``word_count``: source, word, n."""
    return text.word_count_by(_lines(spark, tables_dir), "source", "value")


def word_count_by_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts built from (word, 1) pairs summed per word."""
    return text.word_count_by_reduce(_lines(spark, tables_dir), "value")


def word_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, the sorted line ids of its occurrences and their number: word, line_ids, n."""
    return text.word_groups(_lines(spark, tables_dir), "line_id", "value")


def word_line_ranges(spark: SparkSession, tables_dir: str, span: int = 65536) -> DataFrame:
    """``word_groups`` in bounded rows: per word and line-id range of ``span`` ids, the sorted
    line ids of its occurrences: word, range_start, line_ids, n."""
    return text.word_line_ranges(_lines(spark, tables_dir), "line_id", "value", span)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every line: line_id, position, token."""
    return text.tokenize(_lines(spark, tables_dir), "value", "line_id")


def phrase_filter_map(spark: SparkSession, tables_dir: str, needle: str = "thal") -> DataFrame:
    """Lines containing ``needle`` (case-sensitive), each paired with 1: line_id, value, one.

    Also reports the total line count and the first three lines, and runs a side effect once
    for every line (an accumulator of visited lines, updated once per successful task).
    """
    lines = _lines(spark, tables_dir).select("line_id", "value")
    note("lines", lines.count())
    preview(lines, 3, "first lines")
    visited = spark.sparkContext.accumulator(0)

    def visit(rows):
        visited.add(sum(1 for _ in rows))

    lines.select("line_id").foreachPartition(visit)
    note("lines visited", visited.value)
    matches = relational.filter_contains(lines, "value", needle)
    return relational.pair_with_one(matches, "one")


def passage_key_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k words most characteristic of each source file, to label files by topic.

    A word is a run of letters and combining marks in lower case. Its weight in a file is n ln(N / n_files):
    n occurrences there, n_files of all N files hold it. Rows: source, position, word, n, n_files, weight.
    """
    lines = _lines(spark, tables_dir).select("source", "value")
    words = lines.select("source", F.explode(F.regexp_extract_all(
        "value", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))).alias("word"))
    counts = words.groupBy("source", F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    files = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    total = lines.select("source").distinct().agg(F.count("*")).scalar()
    weight = F.round(F.col("n") * F.ln(total / F.col("n_files")), 9)
    place = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("weight"), "word"))
    return (counts.join(files, "word").withColumn("weight", weight).withColumn("position", place)
            .where(F.col("position") <= k)
            .select("source", "position", "word", "n", "n_files", "weight"))


# Reference SQL (DuckDB) of the jobs above.

WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM passages)
GROUP BY word
"""

PASSAGE_SOURCE_WORD_COUNTS_SQL = """
SELECT source, word, count(*) AS n
FROM (SELECT source, unnest(string_split(value, ' ')) AS word FROM passages)
GROUP BY source, word
"""

WORD_COUNT_BY_REDUCE_SQL = """
SELECT word, CAST(sum(one) AS BIGINT) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word, 1 AS one FROM passages)
GROUP BY word
"""

WORD_GROUPS_SQL = """
SELECT word, list_sort(list(line_id)) AS line_ids, count(*) AS n
FROM (SELECT line_id, unnest(string_split(value, ' ')) AS word FROM passages)
GROUP BY word
"""

WORD_LINE_RANGES_SQL = """
SELECT word, (line_id // 65536) * 65536 AS range_start,
       list_sort(list(line_id)) AS line_ids, count(*) AS n
FROM (SELECT line_id, unnest(string_split(value, ' ')) AS word FROM passages)
GROUP BY 1, 2
"""

TOKENIZE_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT line_id, string_split(value, ' ') AS t FROM passages)
"""

PHRASE_FILTER_MAP_SQL = """
SELECT line_id, value, 1 AS one FROM passages WHERE contains(value, 'thal')
"""

PASSAGE_KEY_WORDS_SQL = r"""
WITH counts AS (
  SELECT source, lower(word) AS word, count(*) AS n
  FROM (SELECT source, unnest(regexp_extract_all(value, '[\p{L}\p{M}]+')) AS word FROM passages)
  GROUP BY 1, 2),
files AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word),
weighed AS (
  SELECT source, word, n, n_files, round(n * ln(
      (SELECT count(*) FROM (SELECT DISTINCT source FROM passages)) / n_files), 9) AS weight
  FROM counts JOIN files USING (word))
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY weight DESC, word) AS INTEGER)
       AS position, word, n, n_files, weight
FROM weighed
QUALIFY position <= 10
"""
