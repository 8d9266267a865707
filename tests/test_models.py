"""Model jobs beat the majority-label baseline on their held-out rows, and their outputs keep
the shape they promise (one row per test row, predictions from the scores)."""

import hashlib
import os

import pytest
from quarry.plans import flowers


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def _accuracy_and_majority(rows, label="label"):
    n = len(rows)
    correct = sum(1 for r in rows if r[label] == r["prediction"])
    counts = {}
    for r in rows:
        counts[r[label]] = counts.get(r[label], 0) + 1
    return correct / n, max(counts.values()) / n


@pytest.mark.parametrize("job", [flowers.flower_decision_tree, flowers.flower_random_forest])
def test_flower_trees_beat_majority(spark, sf001, job):
    rows = job(spark, sf001).collect()
    accuracy, majority = _accuracy_and_majority(rows, "label_index")
    assert accuracy > majority


def test_petals_tell_the_species_apart(spark, sf001):
    shares = {r["feature"]: r["importance"]
              for r in flowers.flower_tree_feature_importance(spark, sf001).collect()}
    assert list(shares) == flowers.MEASURES and sum(shares.values()) == pytest.approx(1)
    assert min(shares.values()) >= 0 and shares["pet_len"] + shares["pet_wid"] > 0.5


def test_flower_classifiers_share_one_split(spark, sf001):
    tree_rows = flowers.flower_decision_tree(spark, sf001).collect()
    _, majority = _accuracy_and_majority(tree_rows, "label_index")
    got = {r["model"]: r for r in flowers.flower_classifiers(spark, sf001).collect()}
    assert set(got) == {"decision_tree", "random_forest", "naive_bayes"}
    for r in got.values():
        assert r["n_test"] == len(tree_rows)
        assert r["accuracy"] > majority
