"""Logistic regression for weight vectors that are too large to broadcast.

The weights stay in a table and only scalars are collected to the driver. The optimiser is nonlinear
conjugate gradient (Polak-Ribiere) on centred, standardised features: it stores one search direction
per weight rather than a history, and its line search needs no extra pass over the data.

The sparse feature matrix is partitioned once. Each iteration shuffles and rewrites only the values
that change: a margin per example, and a weight, gradient (`slope`) and direction per feature.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plumbline.functions.probability import sigmoid
from plumbline.operators.rows import add_up, limit_rows
from plumbline.runtime.limits import get_shuffle_partitions, get_max_task_rows
from plumbline.runtime.scratch import IteratedTable, materialize

# The line search evaluates these multiples of the previous step size in a single aggregation.
_LINE_SEARCH_STEPS = [0.0, *(2 ** (i / 2) for i in range(-6, 9))]


@dataclass(frozen=True)
class _FeatureEntries:
    """Sparse feature matrix partitioned `by_example`, with the rare features also `by_feature`.

    Features whose `mean` exceeds `rare_up_to` account for most entries, but there are at most
    `get_max_task_rows` of them. They are broadcast so that the shuffle join has no hot keys.
    """

    by_example: DataFrame
    by_feature: DataFrame
    rare_up_to: float


def fit_weight_table(
    encoded: DataFrame,
    vocabulary: DataFrame,
    penalty: float,
    max_iterations: int,
    tolerance: float,
) -> tuple[float, DataFrame]:
    """Fit on `(label, indices)` examples and return the intercept and an `(idx, weight)` table.

    `vocabulary` provides `n_rows`, the example count, for every `idx`.
    """
    n_rows, positive_rate = encoded.agg(F.count("*"), F.avg("label")).first()
    zeros = (F.lit(0.0).alias(name) for name in ("weight", "direction", "slope"))
    features = vocabulary.select(
        "idx", (F.col("n_rows") / n_rows).alias("mean"), *zeros
    )
    if positive_rate in (0, 1):
        return math.copysign(math.inf, positive_rate - 0.5), features.select(
            "idx", "weight"
        )

    mean, weight, direction, grad = map(F.col, ("mean", "weight", "direction", "slope"))
    variance = mean * (1 - mean) * (n_rows / max(n_rows - 1, 1))
    scaled_grad = F.zeroifnull(F.try_divide(grad, variance))
    # `bias` is the margin at the feature means; the intercept is derived from it at the end.
    bias = math.log(positive_rate / (1 - positive_rate))
    bias_direction = 0.0
    bias_grad = 0.0
    with_ids = materialize(
        encoded.withColumn("example", F.monotonically_increasing_id())
    )
    examples = with_ids.select("example", "label", F.lit(bias).alias("margin"))
    examples_table = IteratedTable()
    features_table = IteratedTable()
    grad_norm_sq = math.inf
    prev_bias_grad = 0.0
    step = 1.0
    # The next direction is a linear combination of the previous direction and the scaled gradient,
    # so its aggregates can be derived from theirs.
    feature_terms = [grad * scaled_grad, F.col("old_slope") * scaled_grad] + [
        factor * component
        for factor in (
            mean,
            variance * weight,
            variance * direction,
            variance * scaled_grad,
        )
        for component in (direction, scaled_grad)
    ]
    trial_errors = [
        _error(_margin_after_step(F.col("unit") * scale)) / n_rows
        for scale in _LINE_SEARCH_STEPS
    ]
    example_terms = [error * F.col("change") for error in trial_errors] + trial_errors
    with _partitioned_entries(with_ids, features) as entries:
        for _ in range(max_iterations):
            errors = examples.select(
                "example", (_error(F.col("margin")) / n_rows).alias("error")
            )
            new_grad = F.col("error") - mean * bias_grad + penalty * variance * weight
            with_grads = _with_error_sums(features, errors, entries).select(
                *features.drop("slope").columns,
                new_grad.alias("slope"),
                grad.alias("old_slope"),
            )
            features, sums = _materialize_with_sums(
                with_grads, features_table, feature_terms
            )
            prev_norm_sq, grad_norm_sq = grad_norm_sq, sums[0] + bias_grad**2
            if math.sqrt(grad_norm_sq) <= tolerance:
                break

            beta = max(
                0.0,
                (grad_norm_sq - sums[1] - bias_grad * prev_bias_grad) / prev_norm_sq,
            )
            bias_direction = beta * bias_direction - bias_grad
            features = features.withColumn("direction", beta * direction - scaled_grad)
            mean_delta, l2_slope, *curvature_terms = (
                np.reshape(sums[2:], (4, 2)) @ [beta, -1]
            ).tolist()
            l2_curvature = np.dot(curvature_terms, [beta, -1])

            trial_steps = np.multiply(_LINE_SEARCH_STEPS, base_step := step or 1.0)
            with_deltas = _with_margin_deltas(
                examples, features, bias_direction - mean_delta, entries
            )
            with_deltas = with_deltas.withColumn("unit", F.lit(base_step))
            examples, sums = _materialize_with_sums(
                with_deltas, examples_table, example_terms
            )
            loss_slopes, bias_grads = np.reshape(sums, (2, -1))
            # The objective is convex, so its directional derivative rises and crosses zero once.
            step = float(
                np.interp(
                    0,
                    loss_slopes + penalty * (l2_slope + trial_steps * l2_curvature),
                    trial_steps,
                )
            )
            prev_bias_grad, bias_grad = bias_grad, float(
                np.interp(step, trial_steps, bias_grads)
            )
            bias += step * bias_direction
            examples = examples.select(
                "example", "label", _margin_after_step(step).alias("margin")
            )
            features = features.drop("old_slope").withColumn(
                "weight", weight + step * direction
            )
    return bias - features.agg(F.sum(weight * mean)).first()[0], features.select(
        "idx", "weight"
    )


@contextmanager
def _partitioned_entries(
    examples: DataFrame, features: DataFrame
) -> Iterator[_FeatureEntries]:
    """Partition and cache the feature entries, unpersisting them on exit.

    They derive from materialized tables, so partitions can be recomputed after executor loss.
    """
    spark = examples.sparkSession
    top_features = limit_rows(features, get_max_task_rows(spark), [F.desc("mean")])
    rare_threshold = top_features.agg(F.min("mean")).first()[0]
    frequent = features.filter(F.col("mean") > rare_threshold).select("idx")
    rare = _explode_indices(examples).join(F.broadcast(frequent), "idx", "anti")
    by_example, by_feature = (
        df.repartition(get_shuffle_partitions(spark), key)
        .sortWithinPartitions(key)
        .persist()
        for df, key in (
            (examples.select("example", "indices"), "example"),
            (rare, "idx"),
        )
    )
    try:
        yield _FeatureEntries(by_example, by_feature, rare_threshold)
    finally:
        by_example.unpersist()
        by_feature.unpersist()


def _with_error_sums(
    features: DataFrame, errors: DataFrame, entries: _FeatureEntries
) -> DataFrame:
    """Add an `error` column, summed over the examples that contain each feature."""
    contributions = _explode_indices(
        entries.by_example.join(errors.hint("merge"), "example"), "error"
    )
    combined = features.unionByName(contributions, allowMissingColumns=True)
    return add_up(combined, ["idx"], combined.drop("idx").columns)


def _with_margin_deltas(
    examples: DataFrame,
    features: DataFrame,
    intercept_delta: float,
    entries: _FeatureEntries,
) -> DataFrame:
    """Add `change`, each example's margin delta for a unit step along the search direction."""
    deltas = features.select("idx", "mean", F.col("direction").alias("change"))
    frequent = F.broadcast(deltas.filter(F.col("mean") > entries.rare_up_to))
    contributions = _explode_indices(entries.by_example).join(frequent, "idx")
    contributions = contributions.unionByName(
        entries.by_feature.join(deltas.hint("merge"), "idx")
    )
    combined = examples.withColumn("change", F.lit(intercept_delta)).unionByName(
        contributions.select("example", "change"), allowMissingColumns=True
    )
    return add_up(combined, ["example"], ["label", "margin", "change"])


def _materialize_with_sums(
    df: DataFrame, table: IteratedTable, terms: list[Column]
) -> tuple[DataFrame, list[float]]:
    """Materialize `df` to `table` and sum each of `terms` in the same pass."""
    observation = Observation()
    names = [f"sum{i}" for i in range(len(terms))]
    sums = (F.sum(term).alias(name) for term, name in zip(terms, names))
    materialized = table.replace(df.observe(observation, *sums))
    metrics = observation.get
    return materialized, [metrics[name] for name in names]


def _explode_indices(
    examples: DataFrame, passthrough_col: str = "example"
) -> DataFrame:
    return examples.select(passthrough_col, F.explode("indices").alias("idx"))


def _margin_after_step(step: float | Column) -> Column:
    return F.col("margin") + step * F.col("change")


def _error(margin: Column) -> Column:
    return sigmoid(margin) - F.col("label")
