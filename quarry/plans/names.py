"""Joining the two person name lists (``given_names``, ``family_names``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import relational
from quarry.sources.tables import load_table


def name_pair_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (given, family) pair of rows sharing a non-null person_id, names as stored."""
    given = load_table(spark, tables_dir, "given_names")
    family = load_table(spark, tables_dir, "family_names")
    return relational.join_pairs(given, family, "person_id", null_safe=False)


# Reference SQL (DuckDB) of the join.

NAME_PAIR_JOIN_SQL = """
SELECT g.person_id, g.given_name, f.family_name
FROM given_names g JOIN family_names f ON g.person_id = f.person_id
"""
