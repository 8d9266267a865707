"""Elastic-net linear regression.

With one feature the elastic-net optimum has a closed form, so the line is fitted by a single
aggregation. Let sx, sy be population standard deviations, r the correlation, L the
regularisation strength and a the L1 share; then
``slope = soft(r*sy, L*a) / (sx * (1 + L*(1-a)/sy))`` with ``soft(z, t) = sign(z)*max(|z|-t, 0)``
and ``intercept = mean(y) - slope*mean(x)``. Several features use ``pyspark.ml``'s normal-equation
solver, which aggregates the k x k Gram matrix in one distributed pass and then solves
(with OWL-QN for the L1 part) on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def elastic_net_line(df: DataFrame, x: str, y: str, reg_param: float = 0.3,
                     elastic_net_param: float = 0.8) -> DataFrame:
    """One row: slope and intercept of the elastic-net fit of y on x (rows with both present)."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    stats = both.agg(F.avg("_x").alias("mx"), F.avg("_y").alias("my"),
                     F.stddev_pop("_x").alias("sx"), F.stddev_pop("_y").alias("sy"),
                     F.covar_pop("_x", "_y").alias("cxy"))
    sx, sy = F.col("sx"), F.col("sy")
    usable = (sx > 0) & (sy > 0)
    z = F.when(usable, F.col("cxy") / sx)  # r * sy
    t = F.lit(reg_param * elastic_net_param)
    soft = F.signum(z) * F.greatest(F.abs(z) - t, F.lit(0.0))
    slope = F.when(usable, soft / (sx * (F.lit(1.0) + F.lit(reg_param * (1 - elastic_net_param)) / sy))) \
        .otherwise(F.lit(0.0))
    return stats.select(slope.alias("slope"), "mx", "my").select(
        "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"))


def predict_line(df: DataFrame, line: DataFrame, x: str, out: str = "prediction") -> DataFrame:
    """Append ``intercept + slope * x``; the one-row model's terms are scalar subqueries."""
    slope, intercept = line.select("slope").scalar(), line.select("intercept").scalar()
    return df.withColumn(out, intercept + slope * F.col(x).cast("double"))


def fit_elastic_net(train: DataFrame, features: str, label: str, reg_param: float = 0.3,
                    elastic_net_param: float = 0.8, max_iter: int = 100,
                    tol: float = 1e-9) -> LinearRegressionModel:
    """Multi-feature elastic net (normal-equation solver).

    With features and label centred and scaled by their deviations, the penalty is ``reg_param`` divided
    by the label's deviation, as in ``elastic_net_line``.
    """
    return LinearRegression(featuresCol=features, labelCol=label, regParam=reg_param,
                            elasticNetParam=elastic_net_param, standardization=True,
                            solver="normal", maxIter=max_iter, tol=tol).fit(train)


def coefficient_rows(model: LinearRegressionModel, names: Sequence[str]) -> list[tuple[str, float]]:
    return [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
