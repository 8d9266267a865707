"""Fragments for writing the jobs' reference SQL (DuckDB dialect).

The reference SQL states what a job returns, independently of how the job computes it; the
test suite runs it over the same tables and compares.
"""

from __future__ import annotations


def unit_hash_sql(seed: str, key: str) -> str:
    """u(seed, key): first 8 hex digits of md5(seed:key) read as an integer, over 2^32."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT "
            f"/ 4294967296.0)")


def exact_bin_sql(value: str, lo: str, hi: str, bins: int) -> str:
    """min(floor(bins (v - lo) / (hi - lo)), bins - 1) by exact decimal comparisons; 0 if lo = hi."""
    scaled = f"({bins} * (CAST({value} AS DECIMAL(30,12)) - CAST({lo} AS DECIMAL(30,12))))"
    width = f"(CAST({hi} AS DECIMAL(30,12)) - CAST({lo} AS DECIMAL(30,12)))"
    steps = " + ".join(f"CAST({scaled} >= {k} * {width} AS INTEGER)" for k in range(1, bins))
    return f"CAST(CASE WHEN {value} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0 ELSE {steps} END AS INTEGER)"


def describe_sql(table: str, columns: list[str]) -> str:
    """position, column_name, n, mean, stddev, min_value, max_value for each column."""
    parts = [f"SELECT {i + 1} AS position, '{c}' AS column_name, count({c}) AS n, "
             f"avg({c}) AS mean, stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value, "
             f"CAST(max({c}) AS DOUBLE) AS max_value FROM {table}"
             for i, c in enumerate(columns)]
    return "\nUNION ALL\n".join(parts)


def correlation_sql(table: str, columns: list[str]) -> str:
    """col_a, col_b, n, r for every pair a before b, over rows with both present."""
    parts = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, n, CASE WHEN n >= 2 AND va AND vb "
                f"THEN greatest(least(c / (sa * sb), 1.0), -1.0) END AS r FROM ("
                f"SELECT count(*) FILTER (WHERE {both}) AS n, "
                f"covar_samp({a}, {b}) FILTER (WHERE {both}) AS c, "
                f"stddev_samp({a}) FILTER (WHERE {both}) AS sa, "
                f"stddev_samp({b}) FILTER (WHERE {both}) AS sb, "
                f"min({a}) FILTER (WHERE {both}) < max({a}) FILTER (WHERE {both}) AS va, "
                f"min({b}) FILTER (WHERE {both}) < max({b}) FILTER (WHERE {both}) AS vb FROM {table})")
    return "\nUNION ALL\n".join(parts)
