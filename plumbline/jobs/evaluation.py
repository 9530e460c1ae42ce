"""Holdout evaluation: train on one split of the examples and compute metrics on the other.

Each row is assigned to a split independently, including duplicates, so the test fraction holds even
if one row is repeated throughout the table. Assignments depend only on the rows and the seed.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.literals import create_small_dataframe
from plumbline.functions.probability import log_loss
from plumbline.operators import boosting, features, logistic
from plumbline.operators.numbering import add_duplicate_index
from plumbline.operators.sampling import (
    DEFAULT_SEED,
    assign_splits,
    assign_random_labels,
    separate_splits,
)
from plumbline.operators.scoring import score
from plumbline.runtime.concurrency import map_concurrently
from plumbline.runtime.scratch import materialize
from plumbline.sources.model_folders import save_model

_LOG = logging.getLogger(__name__)

REGRESSION_MODE = "reg"
BOOSTING_TEST_FRACTION = 0.3
LOGISTIC_TEST_FRACTION = 0.4

# Weakly regularized models converge slowly, and losses are only comparable at convergence.
_TUNING_ITERATIONS, _TUNING_TOLERANCE = 500, 1e-9


def evaluate_boosting(
    profiles: DataFrame, mode: str, output_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate the `spend` regressor if `mode` is `reg`, otherwise the `responded` classifier.

    Saves the model to `output_path` and logs ten test labels with their predictions.
    """
    is_regression = mode == REGRESSION_MODE
    add_label = (
        features.labelled_by_spend if is_regression else features.labelled_by_response
    )
    labelled = add_label(features.encode_profiles(profiles))
    examples = materialize(labelled.select("device_id", "features", "label"))
    split_df = _split_train_test(examples, BOOSTING_TEST_FRACTION, seed)
    model, scored = _fit_and_score_boosting(split_df, mode, seed)
    save_model(profiles.sparkSession, model, output_path)
    _log_rows(
        "test predictions",
        scored.dropna(subset="prediction"),
        ["label", "prediction"],
        10,
    )
    if is_regression:
        return scored.agg(
            *_row_counts(profiles),
            F.var_pop("label").alias("label_variance"),
            *_train_test_counts(),
            _test_loss().alias("test_mse"),
            F.lit(model.getNumTrees).alias("n_trees"),
            F.lit(model.toDebugString.partition("\n")[2]).alias("model_text"),
        )
    return scored.agg(
        *_row_counts(profiles),
        _n_positive(),
        *_train_test_counts(),
        F.count_if(F.col("prediction") != F.col("label")).alias("n_wrong"),
        _test_loss().alias("test_error"),
    )


def evaluate_random_labels(
    profiles: DataFrame,
    modes: Sequence[str] = ("clf", REGRESSION_MODE),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate boosting on random binary labels. A better-than-chance loss indicates leakage."""
    encoded = materialize(
        features.encode_profiles(profiles).select("device_id", "features")
    )
    split_df = _split_train_test(encoded, BOOSTING_TEST_FRACTION, seed)
    examples = assign_random_labels(split_df, [*encoded.columns, "copy_no"], seed)
    _log_rows("drawn labels", examples, ["label"], 100)

    def evaluate_mode(mode: str) -> DataFrame:
        _, scored = _fit_and_score_boosting(examples, mode, seed)
        return scored.agg(
            F.lit(mode).alias("run_mode"),
            F.count("*").alias("n_rows"),
            _n_positive(),
            F.count("prediction").alias("n_test"),
            _test_loss().alias("test_loss"),
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(profiles.sparkSession, evaluate_mode, modes),
    )


def evaluate_logistic(
    df: DataFrame, output_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a logistic model, save it to `output_path` and report its holdout accuracy."""
    labelled = features.parse_labelled_tokens(df).select("row_id", "label", "packed")
    train, test = separate_splits(
        _split_train_test(labelled, LOGISTIC_TEST_FRACTION, seed)
    )
    fit = logistic.fit_logistic(logistic.prepare_training(train))
    save_model(df.sparkSession, fit, output_path)
    scored_test = logistic.score_logistic(
        test.select("label", "packed"), logistic.to_logistic_models(fit)
    )
    is_correct = F.col("prediction") == F.col("label")
    return _union_train_test(train, scored_test).agg(
        *_row_counts(df),
        _n_positive(),
        *_train_test_counts(),
        F.count_if(is_correct).alias("n_right"),
        F.avg(is_correct.cast("double")).alias("overall_precision"),
    )


def tune_logistic_penalty(
    df: DataFrame, penalties: Sequence[float], validation_start: date
) -> DataFrame:
    """Compute the validation log loss for each regularization penalty.

    Rows logged on or after `validation_start` form the validation set; the rest are used for
    training. The training set is encoded once, and all models are scored in a single pass.
    """
    examples = features.parse_labelled_tokens(df)
    is_validation = F.coalesce(F.to_date("logged_at") >= validation_start, F.lit(False))
    training = logistic.prepare_training(examples.filter(~is_validation))
    validation = examples.filter(is_validation).select("label", "packed")

    def fit_with_penalty(penalty: float) -> logistic.LogisticFit:
        return logistic.fit_logistic(
            training, penalty, _TUNING_ITERATIONS, _TUNING_TOLERANCE
        )

    fits = map_concurrently(
        df.sparkSession, fit_with_penalty, penalties if training.n_rows else []
    )
    if fits:
        validation = logistic.with_margins(
            validation, logistic.to_logistic_models(*fits)
        )
    loss_exprs = (
        F.avg(log_loss(F.get("margins", i), F.col("label"))) for i in range(len(fits))
    )
    n_valid, *losses = validation.agg(F.count("*"), *loss_exprs).first()
    counts = {
        "n_train": training.n_rows,
        "n_valid": n_valid,
        "n_features": training.n_features,
    }
    records = (
        {"penalty": penalty, **counts, "log_loss": losses[i] if fits else None}
        for i, penalty in enumerate(penalties)
    )
    schema = "penalty double, n_train bigint, n_valid bigint, n_features bigint, log_loss double"
    return create_small_dataframe(df.sparkSession, records, schema)


def _split_train_test(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    indexed_df = add_duplicate_index(df)
    return assign_splits(indexed_df, indexed_df.columns, test_fraction, seed)


def _fit_and_score_boosting(
    examples: DataFrame, mode: str, seed: int
) -> tuple[Model, DataFrame]:
    train, test = separate_splits(examples)
    fit_model = (
        boosting.fit_gbt_regressor
        if mode == REGRESSION_MODE
        else boosting.fit_gbt_classifier
    )
    model = fit_model(train, seed=seed)
    return model, _union_train_test(train, score(model, test))


def _union_train_test(train: DataFrame, scored_test: DataFrame) -> DataFrame:
    """Union the labels of both splits. `prediction` is null for training rows."""
    return scored_test.select("label", "prediction").unionByName(
        train.select("label"), allowMissingColumns=True
    )


def _row_counts(source_df: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        (source_df.count() - F.count("*")).alias("n_rejected"),
    ]


def _train_test_counts() -> list[Column]:
    n_test = F.count("prediction")
    return [(F.count("*") - n_test).alias("n_train"), n_test.alias("n_test")]


def _n_positive() -> Column:
    return F.count_if(F.col("label") == 1).alias("n_positive")


def _test_loss() -> Column:
    """Return the mean squared error, which equals the misclassification rate for 0/1 classes."""
    return F.avg(F.pow(F.col("label") - F.col("prediction"), 2))


def _log_rows(title: str, df: DataFrame, columns: list[str], limit: int) -> None:
    _LOG.info(
        "%s %s: %s",
        title,
        columns,
        [list(row) for row in df.select(columns).take(limit)],
    )
