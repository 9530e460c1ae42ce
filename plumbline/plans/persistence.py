"""Queries that save, load and apply trained models."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.literals import create_small_dataframe
from plumbline.jobs.model_release import TRAINING_TABLES, release_models
from plumbline.operators import boosting, features, linear, registry, scoring
from plumbline.plans import inputs
from plumbline.runtime.scratch import create_scratch_folder
from plumbline.sources import model_folders
from plumbline.sources.legacy_models import load_model_files
from plumbline.sources.model_tables import read_model_table
from plumbline.sources.tables import load_table


def save_and_load_models(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train, save and reload all five model types, and count the predictions that changed."""
    tables = {name: load_table(spark, data_folder, name) for name in TRAINING_TABLES}
    return release_models(tables, create_scratch_folder(spark, "models"))


def save_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save a linear model, and return the saved models with the new one appended."""
    saved_models = load_table(spark, data_folder, "saved_linear")
    model_id = max(registry.get_latest_model_ids(saved_models, 1), default=-1) + 1
    folder = _train_and_save_linear(spark, data_folder)
    return saved_models.unionByName(
        read_model_table(spark, "linear", {model_id: folder})
    )


def load_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train, save and reload a GBT regressor, then predict spend for each profile."""
    profiles = inputs.profiles(spark, data_folder)
    folder = create_scratch_folder(spark, "regressor")
    trained_model = boosting.fit_gbt_regressor(features.labelled_by_spend(profiles))
    model_folders.save_model(spark, trained_model, folder)
    loaded_model = model_folders.load_model(spark, "gbt_regressor", folder)
    return scoring.score(loaded_model, profiles).select(
        "device_id", "spend", "prediction"
    )


def load_legacy_model_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each archived Spark 1.6 model's parameters, or the reason it failed to load."""
    return load_model_files(load_table(spark, data_folder, "legacy_model_files"))


def score(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score every dense example, labelled or not, with a newly trained and saved linear model."""
    examples = features.parse_dense_examples(
        load_table(spark, data_folder, "dense_rows")
    )
    model = model_folders.load_model(
        spark, "linear", _train_and_save_linear(spark, data_folder)
    )
    return scoring.score(model, examples).select("row_id", "prediction")


def model_weights(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the weights of a newly trained and saved linear model by index and feature name."""
    entries = (
        {"idx": idx, "feature": name}
        for idx, name in enumerate(features.DENSE_FEATURES)
    )
    vocabulary = create_small_dataframe(spark, entries, "idx bigint, feature string")
    model = model_folders.load_model(
        spark, "linear", _train_and_save_linear(spark, data_folder)
    )
    return scoring.get_model_weights(model, vocabulary)


def _train_and_save_linear(spark: SparkSession, data_folder: str) -> str:
    examples = features.parse_labelled_dense(
        load_table(spark, data_folder, "dense_rows")
    )
    folder = create_scratch_folder(spark, "linear")
    model_folders.save_model(spark, linear.fit_linear(examples), folder)
    return folder
