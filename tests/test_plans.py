"""Physical-plan properties the jobs rely on at scale, read from ``explain("formatted")``."""

import os
import re

import pytest

from quarry.plans import bank, listings, tasks, text
from quarry.streaming import jobs
from quarry.streaming.sources import table_glob


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def test_word_count_stays_in_the_jvm_with_one_shuffle(spark, tables, capsys):
    plan = _plan(text.word_count(spark, tables), capsys)
    assert "Python" not in plan
    assert _exchanges(plan) == 1
    assert "partial_count" in plan


def test_bounds_are_subqueries_not_joins(spark, tables, capsys):
    plan = _plan(bank.balance_histogram_by_deposit(spark, tables), capsys)
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_price_changes_shuffle_once(spark, tables, capsys):
    plan = _plan(listings.listing_price_changes(spark, tables), capsys)
    assert _exchanges(plan) == 1


def test_sessions_merge_locally_before_the_shuffle_by_user(spark, data_root, scratch, capsys):
    source = table_glob(os.path.join(data_root, "sf0.001"), "clickstream")
    query = jobs.start_user_sessions(spark, source, jobs.StreamFolders(os.path.join(scratch, "s")))
    query.awaitTermination()
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("MergingSessions") >= 2
    before_shuffle = plan.split("Exchange hashpartitioning(user_name")[1]
    assert "MergingSessions" in before_shuffle


def test_export_of_an_empty_table_is_empty(spark, data_root, scratch):
    stored = spark.read.parquet(f"{data_root}/sf0.001/task_log.parquet")
    stored.limit(0).write.parquet(f"{scratch}/task_log.parquet")
    got = tasks.partition_export(spark, scratch)
    assert got.columns == stored.columns and got.count() == 0


def test_profiles_release_their_copies(spark, data_root):
    tables = f"{data_root}/sf0.001"
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    bank.bank_profile(spark, tables).count()
    listings.listing_profile(spark, tables).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
