"""Rendering typed values as display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_decimal(c: Column) -> Column:
    """The shortest decimal form with its exponent written out: 1.08E7 -> 10800000.0."""
    text = c.cast("string")
    number = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, first, rest = (F.regexp_extract(text, number, i) for i in (1, 2, 3))
    power = F.regexp_extract(text, number, 4).try_cast("int")
    rest = F.when(rest == "0", "").otherwise(rest)
    large = F.concat(sign, first, F.rpad(rest, F.greatest(power, F.length(rest)), F.lit("0")))
    point = F.length(sign) + 1 + power
    tail = F.substr(large, point + 1)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    return (F.when(~text.rlike(number), text).when(power < 0, small)
            .otherwise(F.concat(F.left(large, point), F.lit("."),
                                F.when(tail == "", "0").otherwise(tail))))


def plain_text(c: Column, data_type: T.DataType) -> Column:
    """Text form of a value: integers as digits, floating point in plain decimal notation with
    at least one fractional digit, timestamps as ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC, strings
    unchanged; null stays null."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return _plain_decimal(c.cast("double"))
    if isinstance(data_type, T.TimestampType):
        utc = F.to_utc_timestamp(c, F.current_timezone())
        return F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(data_type, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")
