"""Queries that train, apply and audit k-means models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import vectors
from plumbline.jobs import audits
from plumbline.operators import comparison, kmeans, registry
from plumbline.operators.features import POINT_FEATURES, array_to_columns
from plumbline.plans import inputs
from plumbline.runtime.scratch import materialize
from plumbline.sources.tables import load_table


def fit_kmeans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit eight clusters and assign each point to its nearest center."""
    points = materialize(inputs.points(spark, data_folder))
    scored = _with_coordinates(
        kmeans.score_kmeans(points, kmeans.fit_centers(points)), "features"
    )
    return array_to_columns(scored, "center", ["center_x", "center_y"]).select(
        "tag", "x", "y", "cluster_no", "center_x", "center_y", "distance"
    )


def model_centers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit eight clusters and list their centers, sizes and costs."""
    clusters = kmeans.cost_by_k(inputs.points(spark, data_folder), [kmeans.N_CLUSTERS])
    return clusters.select("cluster_no", "center", "n_points", "cost")


def kmeans_cost_by_k(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return centers and costs for k = 2, 4, 8 and 16, to validate the choice of k = 8."""
    clusters = kmeans.cost_by_k(inputs.points(spark, data_folder), [2, 4, 8, 16])
    return _with_coordinates(clusters, "center").select(
        "k", "cluster_no", "x", "y", "n_points", "cost", "n_rows"
    )


def audit_kmeans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Retrain k-means and compare the new and saved centers by cluster number."""
    rows = load_table(spark, data_folder, "point_rows")
    return audits.audit_kmeans(rows, load_table(spark, data_folder, "saved_centers"))


def refine_saved_centers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Warm-start from the latest saved centers on current points and report each center's drift."""
    latest_model = registry.get_latest_models(
        load_table(spark, data_folder, "saved_centers")
    )
    points = materialize(inputs.points(spark, data_folder).select("features"))
    refined = kmeans.refine_centers(points, kmeans.saved_centers(latest_model))
    initial_centers = latest_model.select("cluster_no", F.col("center").alias("saved"))
    paired = kmeans.cluster_sizes(points, refined).join(initial_centers, "cluster_no")
    return _with_coordinates(paired, "center").select(
        "cluster_no",
        "x",
        "y",
        "n_points",
        vectors.distance("center", "saved").alias("drift"),
        vectors.cosine("center", "saved").alias("cosine"),
    )


def score_kmeans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each point to its nearest center in the latest saved model."""
    scored = _with_coordinates(_score_with_latest_model(spark, data_folder), "features")
    return scored.select("tag", "x", "y", "cluster_no", "distance")


def vector_cosine(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each point's cosine similarity to its saved center, for comparison with distance."""
    scored = comparison.vector_cosine(
        _score_with_latest_model(spark, data_folder), "features", "center"
    )
    return _with_coordinates(scored, "features").select(
        "x", "y", "cluster_no", "distance", "dot", "norm_a", "norm_b", "cosine"
    )


def pair_centers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Match the latest saved centers to each other model's, by index and by nearest neighbour."""
    models = load_table(spark, data_folder, "saved_centers")
    latest_ids = registry.get_latest_model_ids(models, 1)
    centers = kmeans.saved_centers(registry.filter_by_ids(models, latest_ids))
    return comparison.pair_centers(
        centers, models.filter(~F.col("model_id").isin(latest_ids))
    )


def cluster_agreement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cross-tabulate the previous model's cluster assignments against the latest model's."""
    models = load_table(spark, data_folder, "saved_centers")
    ids = registry.get_latest_model_ids(models, 2)
    new, old = (
        kmeans.saved_centers(registry.filter_by_ids(models, subset))
        for subset in (ids[:1], ids[1:])
    )
    return kmeans.cluster_agreement(inputs.points(spark, data_folder), old, new)


def _score_with_latest_model(spark: SparkSession, data_folder: str) -> DataFrame:
    centers = kmeans.saved_centers(
        registry.get_latest_models(load_table(spark, data_folder, "saved_centers"))
    )
    return kmeans.score_kmeans(inputs.points(spark, data_folder), centers)


def _with_coordinates(rows: DataFrame, column: str) -> DataFrame:
    return array_to_columns(rows, column, POINT_FEATURES)
