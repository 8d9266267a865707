import random

from pyspark.sql import functions as F

from quarry.operators.ordered import exclusive_prefix_sum, tie_aware_auc


def brute_auc(rows):
    pos = [s for s, p in rows if p]
    neg = [s for s, p in rows if not p]
    if not pos or not neg:
        return None
    u = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return u / (len(pos) * len(neg))


def test_auc_matches_pairwise_definition_with_ties(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 30)), rnd.random() < 0.3) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, positive boolean").repartition(5)
    got = tie_aware_auc(df, "score", "positive", slices=6).first()
    assert got["n_pos"] == sum(p for _, p in rows)
    assert abs(got["auc"] - brute_auc(rows)) < 1e-12


def test_auc_is_null_without_negatives(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True)], "score double, positive boolean")
    row = tie_aware_auc(df, "score", "positive").first()
    assert (row["n_pos"], row["n_neg"], row["auc"]) == (2, 0, None)


def test_prefix_sum_spans_slices(spark):
    df = spark.createDataFrame([(float(i), i % 3) for i in range(100)], "k double, v long")
    got = {r["k"]: r["below"] for r in exclusive_prefix_sum(df, "k", "v", "below", 7).collect()}
    running = 0
    for i in range(100):
        assert got[float(i)] == running
        running += i % 3
