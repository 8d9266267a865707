"""Equal-width binning computed exactly.

``bin = min(floor(bins * (v - lo) / (hi - lo)), bins - 1)``, or 0 when ``lo == hi``. Double arithmetic
gives that bin, unless the value lies so close to an edge that rounding may put it on the wrong side.
Only then is the value compared with the edge in exact decimal arithmetic. The three numbers are taken
at their shortest decimal form and scaled by the same power of ten, so the rule is the same whether
they are tiny or huge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEAR = 1e-6


def _scaled(value: Column, power: Column) -> Column:
    """The value over 10^power, from its text, so that no digit is lost."""
    text = value.cast("string")
    digits, given = F.split_part(text, F.lit("E"), F.lit(1)), F.split_part(text, F.lit("E"), F.lit(2))
    shift = F.when(given == "", 0).otherwise(given.try_cast("int")) - power
    return F.concat(digits, F.lit("E"), shift.cast("string")).try_cast("decimal(34,30)")


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    v, low, high = (c.cast("double") for c in (value, lo, hi))
    # Halves keep the width of the widest range finite.
    place = F.lit(float(bins)) * ((v / 2 - low / 2) / (high / 2 - low / 2))
    edge = F.round(place).cast("int")
    power = F.floor(F.log10(F.greatest(F.abs(low), F.abs(high)))).cast("int")
    exact_v, exact_lo, exact_hi = (_scaled(c, power) for c in (value, lo, hi))
    reached = exact_v * bins >= exact_hi * edge + exact_lo * (F.lit(bins) - edge)
    found = (F.when(F.abs(place - edge) > _NEAR, F.floor(place).cast("int"))
             .when(reached, edge).otherwise(edge - 1))
    return (F.when(value.isNull(), F.lit(None).cast("int")).when(lo == hi, F.lit(0))
            .otherwise(F.greatest(F.lit(0), F.least(found, F.lit(bins - 1)))))
