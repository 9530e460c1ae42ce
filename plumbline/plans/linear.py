"""Queries that train, apply and audit linear models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.literals import nested_literal
from plumbline.jobs import audits
from plumbline.operators import features, linear, metrics, registry
from plumbline.sources.tables import load_table

_WIDTH = len(features.DENSE_FEATURES)


def fit_linear(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit an elastic-net model on all valid examples and return its intercept and weights."""
    examples = features.parse_labelled_dense(
        load_table(spark, data_folder, "dense_rows")
    )
    model = linear.fit_linear_by_group(examples, _WIDTH)
    terms = nested_literal(
        ["intercept", *features.DENSE_FEATURES], "array<string>"
    ).alias("term")
    coefficients = F.array_prepend("weights", F.col("intercept")).alias("weight")
    return model.select(F.inline(F.arrays_zip(terms, coefficients)), "n_rows")


def audit_linear(spark: SparkSession, data_folder: str) -> DataFrame:
    """Retrain the linear model and report its cosine similarity to each saved model."""
    return audits.audit_linear(*_load_rows_and_models(spark, data_folder))


def audit_linear_by_day(spark: SparkSession, data_folder: str) -> DataFrame:
    """Retrain on each day separately to track drift from the saved model."""
    return audits.audit_linear_by_day(*_load_rows_and_models(spark, data_folder))


def score_linear(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return predictions and residuals from the latest saved model with matching dimensions."""
    rows, models = _load_rows_and_models(spark, data_folder)
    latest_model = registry.get_latest_models(
        linear.filter_models_by_width(models, _WIDTH)
    )
    scored = linear.score_linear(
        features.parse_dense_examples(rows), latest_model, _WIDTH
    )
    return scored.select("row_id", "prediction", "residual")


def mean_squared_error(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each saved model's mean squared error and bias in a single pass."""
    scored, ids = _score_with_all_models(spark, data_folder)
    return metrics.fill_missing_models(
        metrics.mean_squared_error(scored, ["model_id"]), ids
    )


def approx_error_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each saved model's p50, p90 and p99 absolute error, as the mean hides the tail."""
    scored, ids = _score_with_all_models(spark, data_folder)
    percentiles = [50, 90, 99]
    return (
        metrics.fill_missing_models(
            metrics.compute_error_quantiles(scored, percentiles, ["model_id"]), ids
        )
        .select(
            "*",
            F.posexplode(nested_literal(percentiles, "array<int>")).alias(
                "place", "pct"
            ),
        )
        .select(
            "model_id", "pct", "n_rows", F.get("abs_errors", "place").alias("abs_error")
        )
    )


def _load_rows_and_models(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, DataFrame]:
    rows = load_table(spark, data_folder, "dense_rows")
    return rows, load_table(spark, data_folder, "saved_linear")


def _score_with_all_models(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, list[int]]:
    rows, models = _load_rows_and_models(spark, data_folder)
    scored = linear.score_linear(features.parse_labelled_dense(rows), models, _WIDTH)
    return scored, registry.get_model_ids(linear.filter_models_by_width(models, _WIDTH))
