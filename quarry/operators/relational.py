"""Projection, filtering, ordering, deduplication and keyed joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*names)


def columns_of_type(df: DataFrame, type_names: Sequence[str] | None = None,
                    exclude: Sequence[str] = ()) -> list[str]:
    """Names of columns whose type is numeric, or whose short type name is in ``type_names``."""
    out = []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if type_names is None:
            if isinstance(field.dataType, T.NumericType):
                out.append(field.name)
        elif field.dataType.simpleString() in type_names:
            out.append(field.name)
    return out


def select_by_type(df: DataFrame, type_names: Sequence[str] | None = None,
                   exclude: Sequence[str] = ()) -> DataFrame:
    """Keep numeric columns (every ``NumericType``), or those with the listed short type names."""
    return df.select(*columns_of_type(df, type_names, exclude))


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` holds ``needle`` as a case-sensitive substring.

    Expressed as a Column predicate so it stays in generated code and can reach the scan.
    """
    return df.where(F.col(column).contains(F.lit(needle)))


def pair_with_one(df: DataFrame, name: str = "one") -> DataFrame:
    """Append the constant 1 to every row, the value half of a (key, 1) pair."""
    return df.withColumn(name, F.lit(1))


def head_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    An ordered limit plans as a per-partition top-n followed by a merge of at most n rows per
    partition, so it never sorts the whole table.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def drop_copies(df: DataFrame) -> DataFrame:
    """One of each set of identical rows. Hashing whole rows needs no sort, unlike a choice by key."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """For each key, the row that is greatest by ``order`` (compared left to right).

    ``max_by`` chooses a winner map-side first, so only one row per key and partition is shuffled.
    """
    rest = [c for c in df.columns if c not in keys]
    ranking = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), ranking).alias("_w")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*df.columns)


def join_pairs(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False,
               left_value: str | None = None, right_value: str | None = None) -> DataFrame:
    """Inner equi-join returning ``key, left columns, right columns``; repeated keys multiply.

    With ``null_safe`` a null key matches a null key (pair-RDD semantics); otherwise nulls never
    match. The planner chooses the join strategy; adaptive execution splits skewed keys.
    """
    lk, rk = left[key], right[key]
    cond = lk.eqNullSafe(rk) if null_safe else (lk == rk)
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key]
    joined = left.join(right, cond, "inner")
    return joined.select(lk.alias(key), *[left[c] for c in lcols], *[right[c] for c in rcols])
