"""Hyper-parameter selection by cross-validation with reproducible, key-hashed folds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame

from quarry.models.variants import Variant, fit_together, held_out_margins
from quarry.operators.ordered import tie_aware_auc_by


def exact_auc_evaluator(label: str = "label", raw: str = "rawPrediction") -> BinaryClassificationEvaluator:
    """ROC AUC over every distinct score (``numBins=0`` disables down-sampling of the curve)."""
    return BinaryClassificationEvaluator(rawPredictionCol=raw, labelCol=label,
                                         metricName="areaUnderROC", numBins=0)


def _variant(setting: LogisticRegression, width: int, held_out: int = -1) -> Variant:
    strength, share = setting.getRegParam(), setting.getElasticNetParam()
    return Variant(np.ones(width, bool), strength * share, strength * (1 - share) / 2, held_out)


def fit_setting(estimator: LogisticRegression, point: dict, blocks: DataFrame,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Intercept and coefficients, as arrays for one model, of a grid point fitted on all packed rows."""
    return fit_together(blocks, [_variant(estimator.copy(point), width)], ddof=1)


def cross_validate(estimator: LogisticRegression, grid: list, blocks: DataFrame, width: int,
                   folds: int) -> list[float]:
    """Mean ROC AUC of each grid point over the folds, each scored by a model of the other folds.

    ``blocks`` are packed rows (see ``models.variants``) of ``width`` features with folds 0..folds-1. The
    models of all points and folds are fitted together. They minimise what the estimator does, to the end,
    so of its settings only the two penalties count. As with the exact evaluator, a fold without positive rows
    counts as 0 and one without negative rows as 1; an empty fold is an error.
    """
    models = [_variant(estimator.copy(point), width, fold) for point in grid for fold in range(folds)]
    scored = held_out_margins(blocks, models, *fit_together(blocks, models, ddof=1))
    found = {r["model"]: float(r["n_pos"] > 0) if r["auc"] is None else r["auc"]
             for r in tie_aware_auc_by(scored, "model", "margin", "positive").collect()}
    aucs = [found.get(i) for i in range(len(models))]
    if None in aucs:
        raise ValueError(f"fold {aucs.index(None) % folds} is empty")
    return np.reshape(aucs, (len(grid), folds)).mean(axis=1).tolist()


def grid(estimator: Estimator, **values: Sequence) -> list:
    """A full parameter grid, in the order the names and values are given."""
    builder = ParamGridBuilder()
    for name, vals in values.items():
        builder = builder.addGrid(estimator.getParam(name), list(vals))
    return builder.build()
