from pyspark.sql import functions as F

from quarry.operators import relational, sampling
from tests.compare import assert_same


def test_join_pairs_multiplies_repeats_and_handles_null_keys(spark):
    left = spark.createDataFrame([("oak", 10), ("elm", 20), ("oak", 30), (None, 40), ("fir", 50)],
                                 "key string, v long")
    right = spark.createDataFrame([("oak", 6), ("elm", 7), (None, 8), ("oak", 9)],
                                  "key string, w long")
    got = relational.join_pairs(left, right, "key").collect()
    assert_same(got, [("oak", 10, 6), ("oak", 10, 9), ("oak", 30, 6), ("oak", 30, 9),
                      ("elm", 20, 7)])
    with_null = relational.join_pairs(left, right, "key", null_safe=True).collect()
    assert (None, 40, 8) in [tuple(r) for r in with_null]


def test_latest_per_key_picks_greatest_version(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "z"), (2, 5, "z")],
                               "k long, ver long, val string")
    got = relational.latest_per_key(df, ["k"], [F.col("ver")]).collect()
    assert_same(got, [(1, 3, "c"), (2, 5, "z")])


def test_filter_contains_is_case_sensitive(spark):
    lines = ["a red barn", "tired", "Red", "", "green door", "red"]
    df = spark.createDataFrame([(w,) for w in lines], "value string")
    got = relational.pair_with_one(relational.filter_contains(df, "value", "red")).collect()
    assert sorted(r["value"] for r in got) == ["a red barn", "red", "tired"]
    assert {r["one"] for r in got} == {1}


def test_head_rows_orders_before_limiting(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7]], "k long").repartition(3)
    assert [r["k"] for r in relational.head_rows(df, 3, ["k"]).collect()] == [1, 3, 5]


def test_key_hash_sample_is_partition_independent_and_nested(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "entry_id")
    a = {r[0] for r in sampling.sample_by_key(df.repartition(1), "entry_id", 0.8).collect()}
    b = {r[0] for r in sampling.sample_by_key(df.repartition(7), "entry_id", 0.8).collect()}
    small = {r[0] for r in sampling.sample_by_key(df, "entry_id", 0.5).collect()}
    assert a == b and small <= a and 1500 < len(a) < 1700


def test_key_hash_splits_are_disjoint_and_complete(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "call_id")
    train, test = sampling.split_by_key(df, "call_id", [0.7, 0.3], "42")
    tr = {r[0] for r in train.collect()}
    te = {r[0] for r in test.collect()}
    assert not (tr & te) and len(tr | te) == 1000


def test_unit_hash_known_value(spark):
    from quarry.functions.hashing import unit_hash
    import hashlib
    row = spark.createDataFrame([(12345,)], "k long").select(unit_hash("42", "k").alias("u")).first()
    want = int(hashlib.md5(b"42:12345").hexdigest()[:8], 16) / 2 ** 32
    assert row["u"] == want


def test_columns_are_chosen_by_type_and_dropped_by_name(spark):
    df = spark.createDataFrame([(1, 2, 3.0, "x")], "id bigint, n int, v double, s string")
    assert relational.select_by_type(df).columns == ["id", "n", "v"]
    assert relational.select_by_type(df, ["int"]).columns == ["n"]
    assert relational.drop_columns(df, ["id", "s"]).columns == ["n", "v"]


def test_copies_are_dropped_without_a_sort(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 0.5)], "k long, s string, v double")
    kept = relational.drop_copies(df)
    assert_same(kept.collect(), [(1, "a", None), (2, "b", 0.5)])
    assert "Sort" not in kept._jdf.queryExecution().executedPlan().toString()
