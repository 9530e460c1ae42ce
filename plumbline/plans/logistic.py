"""Queries that train, apply and compare logistic regression models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.literals import nested_literal
from plumbline.functions.probability import predicted_class
from plumbline.jobs import audits, evaluation
from plumbline.jobs.device_scores import DeviceScoreTable
from plumbline.operators import comparison, logistic, metrics, registry, sampling
from plumbline.operators.saved_vocabularies import SavedLogistic, indexed_weights
from plumbline.plans import inputs
from plumbline.runtime.concurrency import map_concurrently
from plumbline.runtime.scratch import create_scratch_folder
from plumbline.sources import weight_files
from plumbline.sources.tables import load_table
from plumbline.streaming.inbox import split_by_hash

_LAST_WEEK = date(2017, 3, 6)


def fit_logistic(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit an L2-regularized logistic model on all labelled examples and return its weights."""
    fit = _train(inputs.labelled_examples(spark, data_folder))
    return fit.weights.withColumn("intercept", F.lit(fit.intercept))


def audit_logistic(spark: SparkSession, data_folder: str) -> DataFrame:
    """Retrain the logistic model and report its cosine similarity to the latest saved model."""
    rows = load_table(spark, data_folder, "token_rows")
    saved_models = load_table(spark, data_folder, "saved_logistic")
    lines = inputs.vocabulary_files(
        spark, data_folder, registry.get_latest_model_ids(saved_models, 1)
    )
    latest_model = SavedLogistic(saved_models, lines, newest=1)
    return audits.audit_logistic(
        rows, latest_model, create_scratch_folder(spark, "audit")
    )


def audit_and_replace_logistic(
    spark: SparkSession, data_folder: str, first_run_until: date = _LAST_WEEK
) -> DataFrame:
    """Save a model fit on earlier examples, then audit and replace it with one fit on all data."""
    rows = load_table(spark, data_folder, "token_rows")
    folder = create_scratch_folder(spark, "logistic")
    in_first_run = F.coalesce(F.to_date("logged_at") < first_run_until, F.lit(True))
    audits.audit_and_replace_logistic(rows.filter(in_first_run), folder)
    return audits.audit_and_replace_logistic(rows, folder)


def weight_similarity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the cosine similarity of models trained on two random halves of the examples.

    The models differ only by sampling noise, so this is a baseline for an audit's similarity.
    """
    examples = inputs.labelled_examples(spark, data_folder)
    splits = sampling.train_test_split(examples, ["row_id"], test_share=0.5)
    fit_a, fit_b = map_concurrently(spark, _train, splits)
    return comparison.weight_similarity(
        comparison.align_weights(fit_a.weights, fit_b.weights)
    )


def evaluate_logistic_holdout(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train on 60% of the examples and report accuracy on the holdout set."""
    rows = load_table(spark, data_folder, "token_rows")
    return evaluation.evaluate_logistic(rows, create_scratch_folder(spark, "holdout"))


def tune_logistic_penalty(
    spark: SparkSession, data_folder: str, validate_from: date = _LAST_WEEK
) -> DataFrame:
    """Compare the log loss of four regularization strengths on a time-based validation split."""
    rows = load_table(spark, data_folder, "token_rows")
    return evaluation.tune_logistic_penalty(
        rows, [0.006, 0.06, 0.6, 6.0], validate_from
    )


def score_logistic(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each example's probability and class with the latest saved model."""
    return _score_with_latest_model(
        spark, data_folder, inputs.examples(spark, data_folder), "row_id"
    )


def overall_precision(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each saved model's confusion matrix, accuracy and error rate in one pass."""
    model_ids, margins = _margins_by_model(spark, data_folder)
    scored = margins.withColumn("prediction", predicted_class(F.col("margin")))
    return metrics.fill_missing_models(
        metrics.overall_precision(scored, ["model_id"]), model_ids
    )


def logistic_ranking_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each saved model's AUC, average precision and best decision threshold."""
    model_ids, margins = _margins_by_model(spark, data_folder)
    ranking_metrics = metrics.compute_ranking_metrics(margins, ["model_id"])
    return metrics.fill_missing_models(
        ranking_metrics, model_ids, counts=["n_positive", "n_negative"]
    )


def error_by_profile_segment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the latest saved model's error rate by device profile sex and city level."""
    examples = inputs.labelled_examples(spark, data_folder)
    scored = _score_with_latest_model(
        spark, data_folder, examples, "device_id", "label"
    )
    profiles = load_table(spark, data_folder, "device_profiles")
    return metrics.error_by_profile_segment(scored, profiles)


def upsert_device_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert scores into a table batch by batch and return the latest score for each device."""
    rows = load_table(spark, data_folder, "token_rows")
    models = inputs.saved_logistic(spark, data_folder, newest=1).models()
    table = DeviceScoreTable(spark, create_scratch_folder(spark, "device-scores"))
    for batch in split_by_hash(rows, ["row_id"], count=2):
        table.upsert(batch, models)
    return table.read().drop("logged_at")


def write_weights(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export each saved model's weights to text files and read them back."""
    folder = create_scratch_folder(spark, "weights")
    saved_models = load_table(spark, data_folder, "saved_logistic")
    weight_files.write_weights(indexed_weights(saved_models), folder)
    return weight_files.read_weights(spark, folder)


def align_weights(
    spark: SparkSession, data_folder: str, strict: bool = False
) -> DataFrame:
    """Join the latest saved model's weights to the previous model's on feature name."""
    models = inputs.saved_logistic(spark, data_folder, newest=2).models()
    latest_weights = models.weights_by_age(0).filter(F.lit(len(models.ids) == 2))
    return comparison.align_weights(latest_weights, models.weights_by_age(1), strict)


def compare_saved_models(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute cosine similarity for each ordered pair of saved models over `model_a`'s features."""
    saved_models = load_table(spark, data_folder, "saved_logistic")
    lines = inputs.vocabulary_files(
        spark, data_folder, registry.get_model_ids(saved_models)
    )
    return comparison.compare_models(SavedLogistic(saved_models, lines).models())


def weight_similarity_union(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute cosine similarity for each pair of saved models over the union of their features.

    Features present in only one model lower the similarity.
    """
    return comparison.compare_over_union(
        inputs.saved_logistic(spark, data_folder).models()
    )


def largest_weight_changes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top 100 weight changes between the two latest models by impact on examples."""
    models = inputs.saved_logistic(spark, data_folder, newest=2).models()
    return comparison.largest_weight_changes(
        inputs.examples(spark, data_folder),
        models.weights_by_age(0),
        models.weights_by_age(1),
    )


def prediction_agreement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report class disagreements and probability differences for each pair of saved models."""
    models = inputs.saved_logistic(spark, data_folder).models()
    return comparison.prediction_agreement(inputs.examples(spark, data_folder), models)


def _train(examples: DataFrame) -> logistic.LogisticFit:
    return logistic.fit_logistic(logistic.prepare_training(examples))


def _margins_by_model(
    spark: SparkSession, data_folder: str
) -> tuple[list[int], DataFrame]:
    """Return the saved model IDs and one `margin` row per labelled example and model."""
    models = inputs.saved_logistic(spark, data_folder).models()
    examples = inputs.labelled_examples(spark, data_folder).select("label", "packed")
    model_ids = nested_literal(models.ids, "array<bigint>").alias("model_id")
    model_margins = F.inline(F.arrays_zip(model_ids, F.col("margins").alias("margin")))
    return models.ids, logistic.with_margins(examples, models).select(
        "label", model_margins
    )


def _score_with_latest_model(
    spark: SparkSession, data_folder: str, examples: DataFrame, *keep: str
) -> DataFrame:
    models = inputs.saved_logistic(spark, data_folder, newest=1).models()
    return logistic.score_logistic(examples.select(*keep, "packed"), models)
