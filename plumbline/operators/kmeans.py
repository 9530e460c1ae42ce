"""Euclidean k-means clustering on a `features` array column."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.literals import nested_literal, create_small_dataframe
from plumbline.functions.vectors import total
from plumbline.runtime.concurrency import map_concurrently
from plumbline.runtime.limits import collect_at_most
from plumbline.runtime.scratch import materialize

# Default training hyperparameters.
N_CLUSTERS = 8
N_STARTS = 3
INIT_STEPS = 2
MAX_ITERATIONS = 51
TOLERANCE = 1e-4

MAX_CENTERS = 100_000

_POINTS_PER_PARTITION = 1_000_000

# Up to this many center coordinates in total, distance expressions are unrolled for Spark codegen.
_MAX_CODEGEN_COORDINATES = 128

Centers = dict[int, list[float]]


def fit_kmeans(
    points: DataFrame,
    k: int = N_CLUSTERS,
    seed: int = 1,
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansModel:
    """Fit `k` clusters to unscaled points and return the lowest-cost of several k-means|| runs.

    Initialization depends on partitioning, so points are deduplicated, weighted by count, and
    partitioned and sorted by value. The same points and seed then give the same centers and ids.

    Extreme outliers can exhaust the initialization steps and leave fewer than `k` centers even with
    more than `k` distinct points. Such a run is retried with more initialization steps.
    """
    weighted_points = materialize(
        points.groupBy("features").agg(F.count("*").alias("n_points"))
    )
    partitioned = weighted_points.repartition(
        2 + weighted_points.count() // _POINTS_PER_PARTITION, "features"
    )
    vector = array_to_vector("features")
    vectors = partitioned.sortWithinPartitions("features").withColumn(
        "features", vector
    )

    def fit(run_index: int) -> KMeansModel:
        estimator = KMeans(
            k=k, maxIter=max_iterations, tol=TOLERANCE, weightCol="n_points"
        )
        model = (
            estimator.setSeed(seed * N_STARTS + run_index)
            .setInitSteps(INIT_STEPS)
            .fit(vectors)
        )
        if len(model.clusterCenters()) < k and model.summary.trainingCost > 0:
            return estimator.setInitSteps(2 * k).fit(vectors)
        return model

    models = map_concurrently(points.sparkSession, fit, range(N_STARTS))
    min_cost = min(model.summary.trainingCost for model in models)
    return next(
        model for model in models if math.isclose(model.summary.trainingCost, min_cost)
    )


def model_centers(model: KMeansModel) -> Centers:
    return {
        cluster_id: center.tolist()
        for cluster_id, center in enumerate(model.clusterCenters())
    }


def fit_centers(points: DataFrame, k: int = N_CLUSTERS, seed: int = 1) -> Centers:
    """Fit k-means and return `k` centers, or fewer if there are fewer distinct points."""
    if (first := points.select("features").first()) is None:
        return {}
    if points.filter(
        F.col("features") != nested_literal(first.features, "array<double>")
    ).isEmpty():
        return {0: first.features}
    return model_centers(fit_kmeans(points, k, seed))


def saved_centers(model_df: DataFrame) -> Centers:
    """Collect the centers of a single model stored as `(cluster_no, center)` rows."""
    return dict(
        collect_at_most(model_df.select("cluster_no", "center"), MAX_CENTERS, "centers")
    )


def score_kmeans(points: DataFrame, centers: Centers) -> DataFrame:
    """Assign each point to its nearest cluster, adding `cluster_no`, `center` and `distance`.

    Ties are broken by the lowest `cluster_no`.
    """
    cluster_ids = sorted(centers)
    vectors = [centers[cluster_id] for cluster_id in cluster_ids]
    nearest_index = F.col("_place")
    nearest_cols = {
        "cluster_no": F.get(
            nested_literal(cluster_ids, "array<bigint>"), nearest_index
        ),
        "center": F.get(nested_literal(vectors, "array<array<double>>"), nearest_index),
        "distance": F.sqrt(F.get("_squares", nearest_index)),
    }
    return (
        _with_squared_distances(points, vectors)
        .withColumn(
            "_place",
            F.array_position("_squares", F.array_min("_squares")).cast("int") - 1,
        )
        .select(
            *points.columns, *(expr.alias(name) for name, expr in nearest_cols.items())
        )
    )


def cluster_sizes(points: DataFrame, centers: Centers) -> DataFrame:
    """Return each `center`, its `n_points` and `cost` (sum of squares), and the total `n_rows`."""
    by_cluster = score_kmeans(points, centers).groupBy("cluster_no")
    stats_df = by_cluster.agg(
        F.count("*").alias("n_points"), F.sum(F.pow("distance", 2)).alias("cost")
    )
    stats = {row.cluster_no: row.asDict() for row in stats_df.collect()}
    defaults = {
        "n_points": 0,
        "cost": 0.0,
        "n_rows": sum(row["n_points"] for row in stats.values()),
    }
    records = (
        {
            "cluster_no": cluster_id,
            "center": center,
            **defaults,
            **stats.get(cluster_id, {}),
        }
        for cluster_id, center in centers.items()
    )
    schema = "cluster_no bigint, center array<double>, n_points bigint, cost double, n_rows bigint"
    return create_small_dataframe(points.sparkSession, records, schema)


def cost_by_k(points: DataFrame, k_values: Sequence[int], seed: int = 1) -> DataFrame:
    """Fit one model per `k` and union their `cluster_sizes`. The points are parsed only once."""
    points = materialize(points.select("features"))

    def fit(k: int) -> DataFrame:
        return cluster_sizes(points, fit_centers(points, k, seed)).withColumn(
            "k", F.lit(k)
        )

    return reduce(DataFrame.union, map_concurrently(points.sparkSession, fit, k_values))


def refine_centers(
    points: DataFrame,
    centers: Centers,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> Centers:
    """Warm-start k-means from the given centers, preserving their cluster ids.

    Each iteration runs one aggregation that moves every center to the mean of its points. Empty
    clusters keep their centers. Converges when no center moves by more than `tolerance`.
    """
    if not centers:
        return {}
    n_features = len(next(iter(centers.values())))
    mean = F.array(*(F.avg(F.get("features", i)) for i in range(n_features)))
    for _ in range(max_iterations):
        means = dict(
            score_kmeans(points, centers).groupBy("cluster_no").agg(mean).collect()
        )
        converged = all(
            math.dist(centers[cluster_id], means[cluster_id]) <= tolerance
            for cluster_id in means
        )
        centers = centers | means
        if converged:
            break
    return centers


def cluster_agreement(
    points: DataFrame, old_centers: Centers, new_centers: Centers
) -> DataFrame:
    """Return the count and fraction of each old cluster's points assigned to each new cluster."""
    fraction = F.col("n_points") / F.sum("n_points").over(Window.partitionBy("old_no"))
    old_assignments = score_kmeans(points, old_centers).select(
        "features", F.col("cluster_no").alias("old_no")
    )
    return (
        score_kmeans(old_assignments, new_centers)
        .filter(F.lit(bool(old_centers and new_centers)))
        .groupBy("old_no", F.col("cluster_no").alias("new_no"))
        .agg(F.count("*").alias("n_points"))
        .withColumn("share_of_old", fraction)
    )


def _with_squared_distances(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Add a `_squares` array column with the squared distance to each center."""
    if not 0 < sum(map(len, centers)) <= _MAX_CODEGEN_COORDINATES:
        squared_distances = F.transform(
            nested_literal(centers, "array<array<double>>"),
            lambda center: total(
                F.zip_with("features", center, lambda x, y: (x - y) ** 2)
            ),
        )
        return points.withColumn("_squares", squared_distances)
    feature_cols = {
        f"_x{i}": F.zeroifnull(F.get("features", i)) for i in range(len(centers[0]))
    }
    distance_exprs = (
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(feature_cols, center)
        )
        for center in centers
    )
    return points.withColumns(feature_cols).withColumn(
        "_squares", F.expr(f"array({', '.join(distance_exprs)})")
    )
