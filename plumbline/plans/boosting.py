"""Queries that train, apply and inspect gradient-boosted trees on device profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.probability import predicted_class
from plumbline.jobs import audits, evaluation
from plumbline.operators import boosting, features, metrics, trees
from plumbline.operators.scoring import score
from plumbline.plans import inputs
from plumbline.runtime.scratch import create_scratch_folder
from plumbline.sources.model_folders import save_model
from plumbline.sources.model_tables import read_model_table
from plumbline.sources.tables import load_table


def audit_gbt(spark: SparkSession, data_folder: str) -> DataFrame:
    """Retrain the GBT classifier and regressor, and compare their outputs with saved models'."""
    profiles = load_table(spark, data_folder, "device_profiles")
    return audits.audit_boosting(
        profiles, load_table(spark, data_folder, "saved_trees")
    )


def evaluate_gbt_classifier(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train the response classifier on 70% of the profiles and report its held-out error."""
    return _evaluate(spark, data_folder, "clf")


def evaluate_gbt_regressor(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train the spend regressor on 70% of the profiles; report its held-out error and its trees."""
    return _evaluate(spark, data_folder, evaluation.REGRESSION_MODE)


def evaluate_gbt_random_labels(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate the classifier and regressor on random labels, as a no-signal baseline."""
    return evaluation.evaluate_random_labels(
        load_table(spark, data_folder, "device_profiles")
    )


def fit_gbt_classifier(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train on all labelled profiles and predict the response of every profile."""
    profiles = inputs.profiles(spark, data_folder).select(
        "device_id", "responded", "features"
    )
    scored = score(
        boosting.fit_gbt_classifier(features.labelled_by_response(profiles)), profiles
    )
    return scored.select(*profiles.columns, "probability", "prediction")


def fit_gbt_regressor(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train on all profiles with a spend and list each tree with the training MSE at that stage."""
    examples = features.labelled_by_spend(inputs.profiles(spark, data_folder))
    folder = create_scratch_folder(spark, "regressor")
    save_model(spark, boosting.fit_gbt_regressor(examples), folder)
    nodes = read_model_table(spark, "gbt_regressor", {0: folder})
    errors = trees.error_by_tree_count(examples, nodes).selectExpr(
        "n_trees - 1L AS tree_no", "n_rows", "loss AS train_mse"
    )
    per_tree = trees.group_nodes_by_tree(nodes).join(errors, "tree_no")
    return per_tree.select("tree_no", "tree_weight", "n_rows", "train_mse", "nodes")


def score_gbt(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each profile's response and spend with the latest saved models."""
    profiles, nodes = _load_profiles_and_nodes(spark, data_folder)
    model_ids = trees.get_latest_ids_by_kind(nodes)
    columns = {
        "margin": model_ids[trees.CLASSIFIER],
        "predicted_spend": model_ids[trees.REGRESSOR],
    }
    scored = trees.with_tree_sums(
        profiles.select("device_id", "features"), nodes, columns
    )
    response = predicted_class(F.col("margin")).alias("predicted_response")
    return scored.select("device_id", "margin", response, "predicted_spend")


def misclassified(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the profiles misclassified by the latest saved classifier."""
    errors = metrics.misclassified(_classify_labelled(spark, data_folder))
    return errors.select(
        "device_id", "features", F.col("label").alias("responded"), "prediction"
    )


def classification_error(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the latest saved classifier's error rate on the labelled profiles."""
    return metrics.classification_error(_classify_labelled(spark, data_folder))


def gbt_error_by_tree_count(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each saved model's error per boosting iteration, for tuning the number of trees."""
    return trees.error_by_tree_count(
        *_load_profiles_and_nodes(spark, data_folder), "responded", "spend"
    )


def describe_trees(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the saved models' splits and leaves, counting the current profiles that reach each."""
    return trees.describe_trees(
        *_load_profiles_and_nodes(spark, data_folder), features.PROFILE_FEATURES
    )


def _evaluate(spark: SparkSession, data_folder: str, mode: str) -> DataFrame:
    profiles = load_table(spark, data_folder, "device_profiles")
    return evaluation.evaluate_boosting(
        profiles, mode, create_scratch_folder(spark, "boosting")
    )


def _load_profiles_and_nodes(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.profiles(spark, data_folder), load_table(
        spark, data_folder, "saved_trees"
    )


def _classify_labelled(spark: SparkSession, data_folder: str) -> DataFrame:
    profiles, nodes = _load_profiles_and_nodes(spark, data_folder)
    examples = features.labelled_by_response(profiles)
    return trees.classify(examples.select("device_id", "features", "label"), nodes)
