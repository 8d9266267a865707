"""Overlapping intervals compared with every pair."""

import datetime
import random

from quarry.operators.intervals import compare_overlapping

SCHEMA = "id int, town string, a timestamp, b timestamp, price double"


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(4)
    day = datetime.datetime(2026, 1, 1)
    rows = []
    for i in range(120):
        # Few different moments and prices, so that intervals touch, last one instant and tie.
        start = rng.randrange(12)
        rows.append((i, rng.choice(["x", "x", "y", None]), day + datetime.timedelta(hours=9 * start),
                     day + datetime.timedelta(hours=9 * (start + rng.randrange(4))), float(rng.randrange(9))))
    got = compare_overlapping(spark.createDataFrame(rows, SCHEMA), "town", "a", "b", "price").collect()
    assert len(got) == len(rows)
    for r in got:
        met = [p for i, town, a, b, p in rows
               if i != r["id"] and town == r["town"] and a <= r["b"] and b >= r["a"]]
        assert (r["n_others"], r["n_lower"]) == (len(met), sum(p < r["price"] for p in met))
        assert abs(r["mean_others"] - sum(met) / len(met)) < 1e-9 if met else r["mean_others"] is None


def test_no_intervals(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert compare_overlapping(none, "town", "a", "b", "price").collect() == []
