"""Elastic-net linear regression over dense features."""

from collections.abc import Iterable, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.literals import explode_records
from plumbline.functions.text import finite_or_null
from plumbline.functions.vectors import dot
from plumbline.operators.registry import MAX_MODELS
from plumbline.runtime.limits import collect_at_most

# Default training hyperparameters.
PENALTY = 0.3
L1_RATIO = 0.8
MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# Coordinate descent reads only the covariance matrix, so it is cheap to run to full convergence.
_MAX_SWEEPS = 10_000
_SWEEP_TOLERANCE = 1e-13


def fit_linear(
    examples: DataFrame, penalty: float = PENALTY, l1_share: float = L1_RATIO
) -> LinearRegressionModel:
    """Fit a Spark ML linear regression model to `(label, features)` examples."""
    if examples.isEmpty():
        raise ValueError("there are no labelled examples to train on")
    estimator = LinearRegression(
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return estimator.fit(
        examples.select("label", array_to_vector("features").alias("features"))
    )


def fit_linear_by_group(
    examples: DataFrame,
    n_features: int,
    group_cols: Sequence[str] = (),
    penalty: float = PENALTY,
    l1_share: float = L1_RATIO,
) -> DataFrame:
    """Fit the equivalent of `fit_linear` per group, returning `n_rows`, `weights` and `intercept`.

    Means and covariances are sufficient statistics for the fit. One aggregation computes them for
    all groups, regardless of skew, and each group's small system is then solved independently.
    """
    variables = [*(f"features[{i}]" for i in range(n_features)), "label"]
    pairs = (sorted(pair) for pair in product(variables, repeat=2))
    moments = examples.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        _array_expr(f"avg({name})" for name in variables).alias("means"),
        _array_expr(f"min({name}) < max({name})" for name in variables).alias("varies"),
        _array_expr(f"covar_pop({a}, {b})" for a, b in pairs).alias("covariances"),
    )

    @F.pandas_udf("array<double>")
    def solve(covariances: pd.Series, has_variance: pd.Series) -> pd.Series:
        l1 = penalty * l1_share
        l2 = penalty * (1 - l1_share)
        return pd.Series(
            [
                _solve_elastic_net(*pair, l1, l2)
                for pair in zip(covariances, has_variance)
            ]
        )

    intercept = F.element_at("means", -1) - dot("weights", "means")
    fitted = moments.withColumn("weights", solve("covariances", "varies"))
    return fitted.select(*group_cols, "n_rows", "weights", intercept.alias("intercept"))


def filter_models_by_width(models: DataFrame, n_features: int) -> DataFrame:
    """Filter saved models `(model_id, intercept, weights)` to those with `n_features` weights."""
    return models.where(F.size("weights") == n_features)


def score_linear(examples: DataFrame, models: DataFrame, n_features: int) -> DataFrame:
    """Score the examples with every model that has `n_features` weights.

    Returns one row per example and model, adding `model_id`, `prediction` and `residual`.
    """
    model_rows = collect_at_most(
        filter_models_by_width(models, n_features), MAX_MODELS, "linear models"
    )
    schema = "model_id bigint, intercept double, weights array<double>"
    dot_product_sql = " + ".join(
        f"weights[{i}] * features[{i}]" for i in range(n_features)
    )
    return (
        examples.select(
            "*", explode_records((model.asDict() for model in model_rows), schema)
        )
        .withColumn("prediction", F.expr(f"intercept + ({dot_product_sql})"))
        .withColumn("residual", finite_or_null("label") - F.col("prediction"))
        .drop("intercept", "weights")
    )


def _array_expr(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def _solve_elastic_net(
    covariances: np.ndarray, has_variance: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Run coordinate descent on standardised features. The label is the last variable.

    Minimises MSE/2 + l1 * sum(|b|) + l2/2 * sum(b^2) / sd(label), where b is weight * sd.
    """
    cov_matrix = covariances.astype(float).reshape(len(has_variance), len(has_variance))
    is_nonconstant = has_variance.astype(bool) & (cov_matrix.diagonal() > 0)
    weights = np.zeros(len(has_variance) - 1)
    if not is_nonconstant[-1]:
        return weights
    active = np.flatnonzero(is_nonconstant[:-1])
    feature_std = np.sqrt(cov_matrix.diagonal()[active])
    label_std = np.sqrt(cov_matrix[-1, -1])
    correlations = cov_matrix[np.ix_(active, active)] / np.outer(
        feature_std, feature_std
    )
    label_cov = cov_matrix[active, -1] / feature_std
    scaled_weights = np.zeros(len(active))
    for _ in range(_MAX_SWEEPS):
        previous_weights = scaled_weights.copy()
        for i, row in enumerate(correlations):
            residual_cov = label_cov[i] - row @ scaled_weights + scaled_weights[i]
            scaled_weights[i] = (residual_cov - np.clip(residual_cov, -l1, l1)) / (
                1 + l2 / label_std
            )
        if np.all(
            np.abs(scaled_weights - previous_weights) <= _SWEEP_TOLERANCE * label_std
        ):
            break
    weights[active] = scaled_weights / feature_std
    return weights
