"""Text expressions: the exact splitting rules used by the word and line jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_on_spaces(c: Column | str) -> Column:
    """Split at every single space; leading, trailing and doubled spaces give empty tokens.

    An empty string gives one empty token, so a line with s spaces yields s + 1 tokens. Tabs,
    carriage returns, punctuation and case are left inside the tokens.
    """
    return F.split(_col(c), " ", -1)


def strip_double_quotes(c: Column | str) -> Column:
    """Delete every double-quote character."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def split_commas(c: Column | str) -> Column:
    """Split at every comma, keeping empty fields (c commas give c + 1 fields)."""
    return F.split(_col(c), ",", -1)


def count_csv_fields(c: Column | str) -> Column:
    """Fields of one CSV line: one more than its commas outside double quotes."""
    # Quotes cut a line into pieces that lie outside and inside of them in turn.
    outside = F.filter(F.split(_col(c), '"', -1), lambda piece, i: i % 2 == 0)
    commas = F.transform(outside, lambda p: F.length(p) - F.length(F.replace(p, F.lit(","), F.lit(""))))
    return F.aggregate(commas, F.lit(0), lambda total, n: total + n) + 1


def split_csv_line(c: Column | str, fields: int) -> Column:
    """The fields of a CSV line, or null unless it has exactly ``fields`` of them.

    Commas inside double quotes do not split. A field wrapped in double quotes loses them, and a
    doubled quote inside it becomes one.
    """
    names = [f"f{i}" for i in range(fields)]
    parsed = F.from_csv(_col(c), ", ".join(f"{n} string" for n in names), {"escape": '"'})
    return F.when(count_csv_fields(c) == fields,
                  F.transform(F.array(parsed), lambda p: F.array(
                      *[F.coalesce(p[n], F.lit("")) for n in names]))[0])


def normalise(c: Column | str) -> Column:
    """Trim surrounding spaces and lower-case, so ``" YES"`` and ``"yes"`` compare equal."""
    return F.lower(F.trim(_col(c)))
