"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Each part of its fingerprint samples one
word, at one level of its weight, with random numbers that follow from the word alone. Two texts agree
in a part with a probability equal to their generalised Jaccard similarity, the sum of the smaller
weights over the sum of the larger ones. The share of equal parts therefore estimates that similarity.

For a word of weight w, let r and c be gamma distributed with shape 2 and b uniform. Then
t = floor(ln w / r + b), and the word with the least a = c exp(-r (t - b + 1)) is sampled. Equal words at
equal levels have equal values a, and others differ, so a part only keeps its least a.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts of a fingerprint; the estimate's standard deviation is at most 1 / (2 sqrt(SAMPLES)).
SAMPLES = 64
_DIGITS = 4
WORD = r"[^\x20\x09-\x0D]+"


def _unit(code: Column, shift: int) -> Column:
    """Sixteen bits of a code as a number between 0 and 1, never either."""
    return (F.shiftrightunsigned(code, shift).bitwiseAND(F.lit(0xFFFF)) + F.lit(0.5)) / F.lit(65536.0)


def _sampled(word: Column, log_weight: Column, part: int) -> Column:
    first, second = F.xxhash64(word, F.lit(2 * part)), F.xxhash64(word, F.lit(2 * part + 1))
    r = -F.ln(_unit(first, 0) * _unit(first, 16))
    c = -F.ln((F.shiftrightunsigned(first, 32) + F.lit(0.5)) / F.lit(4294967296.0) * _unit(second, 0))
    b = F.shiftrightunsigned(second, 32) / F.lit(4294967296.0)
    return c * F.exp(-r * (F.floor(log_weight / r + b) - b + 1))


def fingerprints(texts: DataFrame, key: str, columns: list[str], samples: int = SAMPLES) -> DataFrame:
    """The key and the fingerprint of each text column, under that column's name.

    Keys are unique. Equal texts have equal fingerprints, and so have all texts without words, null
    ones included. Rows that are already distributed by the key are not shuffled.
    """
    which = F.explode(F.array(*[F.struct(F.lit(i).alias("which"), F.col(c).alias("text"))
                                for i, c in enumerate(columns)]))
    # A text without words keeps one row, whose missing word has a code like any other.
    words = (texts.select(F.col(key), which.alias("t"))
             .select(key, "t.which", F.explode_outer(
                 F.regexp_extract_all("t.text", F.lit(WORD), F.lit(0))).alias("word"))
             .select(key, "which", F.xxhash64("word").alias("word")))
    weighted = (words.groupBy(key, "which", "word").agg(F.ln(F.count("*")).alias("log_weight")))
    parts = weighted.groupBy(key, "which").agg(*[
        F.min(_sampled(F.col("word"), F.col("log_weight"), i)).alias(f"a{i}")
        for i in range(samples)])
    code = F.lower(F.concat(*[
        F.right(F.concat(F.lit("0" * _DIGITS), F.hex(F.xxhash64(f"a{i}").bitwiseAND(
            F.lit(16 ** _DIGITS - 1)))), F.lit(_DIGITS)) for i in range(samples)]))
    return (parts.select(key, "which", code.alias("code")).groupBy(key)
            .agg(*[F.max(F.when(F.col("which") == i, F.col("code"))).alias(c)
                   for i, c in enumerate(columns)]))


def likeness(a: Column | str, b: Column | str, samples: int = SAMPLES) -> Column:
    """The share of equal parts of two fingerprints, an estimate of the texts' similarity."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    same = [(F.substring(a, _DIGITS * i + 1, _DIGITS) == F.substring(b, _DIGITS * i + 1, _DIGITS))
            .cast("int") for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))
