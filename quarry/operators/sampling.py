"""Reproducible sampling and splitting by key hash.

Membership depends only on (seed, key), so results are identical for any partitioning, any
retry and any input order, and a larger fraction always keeps a superset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import unit_hash


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: str = "42") -> DataFrame:
    """Keep rows whose key hashes below ``fraction``."""
    return df.where(unit_hash(seed, key) < F.lit(float(fraction)))


def split_label(key: str, weights: Sequence[float], names: Sequence[str], seed: str = "42") -> Column:
    """The name of the split a key falls in, comparing u(seed, key) with cumulative weights."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = unit_hash(seed, key)
    expr = None
    upper = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        upper += w / total
        expr = (F.when(u < F.lit(upper), F.lit(name)) if expr is None
                else expr.when(u < F.lit(upper), F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def split_by_key(df: DataFrame, key: str, weights: Sequence[float], seed: str = "42") -> list[DataFrame]:
    """Disjoint, complete splits in the given proportions (like ``randomSplit``, but stable)."""
    names = [str(i) for i in range(len(weights))]
    label = split_label(key, weights, names, seed)
    return [df.where(label == F.lit(n)) for n in names]


def fold_index(key: str, folds: int, seed: str) -> Column:
    """Cross-validation fold of a key: floor(folds * u(seed, key))."""
    return F.floor(F.lit(float(folds)) * unit_hash(seed, key)).cast("int")
