"""Logistic models fitted together, against plain gradient-based optima and exact AUCs."""

import os

import numpy as np
import pytest

from quarry.models.variants import fit_variants
from quarry.operators.ordered import tie_aware_auc_by


def _slope(x, y, mask, b0, b, l2):
    """The objective's gradient, in terms of features divided by their deviations."""
    sd = x.std(axis=0)
    use = mask & (np.ptp(x, axis=0) > 0)
    z, c = x[:, use] / sd[use], b[use] * sd[use]
    error = 1 / (1 + np.exp(-(b0 + z @ c))) - y
    return np.concatenate([[error.mean()], z.T @ error / len(y) + 2 * l2 * c])


def test_models_reach_their_optima(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(1e4, 30, 500), rng.integers(0, 2, 500), rng.exponential(9, 500),
                         np.full(500, 0.1), rng.integers(0, 2, 500)])
    y = (rng.random(500) < 1 / (1 + np.exp(-(x[:, 0] - 1e4) / 20 - x[:, 1]))).astype(float)
    y[x[:, 4] == 1] = 1.0  # separable by one feature
    rows = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)],
                                 "x array<double>, y double").repartition(4)
    kept = [np.ones(5, bool), np.arange(5) != 4, np.arange(5) == 3, np.zeros(5, bool)]
    b0, b = fit_variants(rows, "x", "y", kept, 0.005)
    for mask, i, c in zip(kept, b0, b):
        assert np.all(c[~mask] == 0) and c[3] == 0
        assert np.abs(_slope(x, y, mask, i, c, 0.005)).max() < 1e-8
    b0, b = fit_variants(rows.limit(0), "x", "y", kept, 0.005)
    assert not b0.any() and not b.any()


def test_auc_by_group_counts_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(g, float(s) / 7, bool(p)) for g, n in (("a", 900), ("b", 40), ("only", 9))
            for s, p in zip(rng.integers(0, 300 if g == "a" else 5, n), rng.random(n) < (g != "only") * 0.4)]
    got = tie_aware_auc_by(spark.createDataFrame([*rows, ("a", None, True)], "g string, s double, p boolean"),
                           "g", "s", "p").collect()
    for g, n_pos, n_neg, auc in got:
        pos = np.array([s for h, s, p in rows if h == g and p])
        neg = np.array([s for h, s, p in rows if h == g and not p])
        assert (n_pos, n_neg) == (len(pos), len(neg))
        assert auc == (pytest.approx(np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg)))
                       if len(pos) else None)
    assert len(got) == 3


def test_auc_by_group_never_sends_the_scores_to_every_task(spark):
    rows = spark.range(300).selectExpr("id % 3 AS g", "hash(id) / 7 AS s", "id % 2 = 0 AS p")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # what is sent must not depend on estimated sizes
    try:
        plan = tie_aware_auc_by(rows, "g", "s", "p")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert plan.count("BuildRight") >= 2 and "SortMergeJoin" not in plan and "BuildLeft" not in plan
