"""Model audits: retrain a model on current data and compare it with a saved model.

Invalid input rows are skipped and counted, or fail the job if `strict` is set.
"""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import vectors
from plumbline.functions.literals import nested_literal, create_small_dataframe
from plumbline.functions.probability import sigmoid
from plumbline.operators import (
    boosting,
    features,
    kmeans,
    linear,
    logistic,
    registry,
    trees,
)
from plumbline.operators.comparison import (
    align_weights,
    vector_cosine,
    weight_similarity,
)
from plumbline.operators.saved_vocabularies import SavedLogistic
from plumbline.operators.scoring import score
from plumbline.runtime.concurrency import map_concurrently, run_concurrently
from plumbline.runtime.scratch import materialize
from plumbline.sources.model_folders import has_saved_model, load_model, save_model
from plumbline.sources.vocabulary_files import write_vocabulary
from plumbline.sources.weight_files import write_weights

_LOG = logging.getLogger(__name__)

_NORM_COLUMN_RENAMES = {"norm_a": "norm_new", "norm_b": "norm_saved"}
_N_DENSE_FEATURES = len(features.DENSE_FEATURES)
_BOOSTING_COLUMNS = ["features", "responded", "spend"]
_BOOSTING_REPORT_SCHEMA = (
    "model_id bigint, kind string, n_rows bigint, "
    "rmse_saved double, rmse_new double, rms_gap double"
)


def audit_logistic(
    rows: DataFrame, saved: SavedLogistic, output_dir: str, strict: bool = False
) -> DataFrame:
    """Retrain the logistic model and compare it by feature name with the single model in `saved`.

    A feature missing from the saved model gets a saved weight of 0, or raises an error if `strict`
    is set. Writes the new model, its vocabulary file, and text files of the new, saved and aligned
    weights to `output_dir`, which may be the saved model's own directory.
    """
    saved_models = saved.models()
    if len(saved_models.ids) != 1:
        raise ValueError(
            f"an audit takes one saved logistic model, not {len(saved_models.ids)}"
        )
    training = logistic.prepare_training(features.parse_labelled_tokens(rows, strict))
    new_model = logistic.fit_logistic(training)
    aligned, saved_weights = run_concurrently(
        rows.sparkSession,
        lambda: materialize(
            align_weights(new_model.weights, saved_models.weights, strict)
        ),
        lambda: materialize(saved.weights()),
    )
    run_concurrently(
        rows.sparkSession,
        lambda: save_model(rows.sparkSession, new_model, output_dir),
        lambda: write_vocabulary(training.vocabulary, output_dir),
        lambda: write_weights(
            _weight_vectors(aligned, saved_weights), output_dir, by="vector"
        ),
    )
    metadata_cols = _count_literals(
        model_id=saved_models.ids[0],
        n_rows=training.n_rows,
        n_rejected=rows.count() - training.n_rows,
    )
    return (
        weight_similarity(aligned)
        .select(*metadata_cols, "*")
        .withColumnsRenamed(_NORM_COLUMN_RENAMES)
    )


def audit_and_replace_logistic(
    rows: DataFrame, model_dir: str, strict: bool = False
) -> DataFrame:
    """Retrain the logistic model and save it to `model_dir`, overwriting any existing model.

    Returns one row per stored `feature` with an `is_new` flag, the previous `weight_saved`, the
    retrained `weight_new`, and the `cosine` similarity of the two models over these features.
    """
    spark = rows.sparkSession
    training = logistic.prepare_training(features.parse_labelled_tokens(rows, strict))
    _LOG.info("logistic audit: %d rows rejected", rows.count() - training.n_rows)
    new_model = logistic.fit_logistic(training)
    saved_weights = new_model.weights.limit(0)
    if has_saved_model(spark, model_dir):
        saved_weights = materialize(load_model(spark, "logistic", model_dir).weights)
    save_model(spark, new_model, model_dir)
    aligned = materialize(
        align_weights(load_model(spark, "logistic", model_dir).weights, saved_weights)
    )
    return aligned.select(
        "feature",
        F.isnull("idx_b").alias("is_new"),
        F.col("weight_b").alias("weight_saved"),
        F.col("weight_a").alias("weight_new"),
        F.lit(weight_similarity(aligned).first().cosine).cast("double").alias("cosine"),
    )


def audit_linear(
    rows: DataFrame,
    saved: DataFrame,
    width: int = _N_DENSE_FEATURES,
    strict: bool = False,
) -> DataFrame:
    """Retrain the linear model and compare its weights by position with every saved model."""
    new_model = linear.fit_linear_by_group(
        features.parse_labelled_dense(rows, width, strict), width
    ).first()
    report = saved.select(
        "model_id",
        *_count_literals(
            n_rows=new_model.n_rows, n_rejected=rows.count() - new_model.n_rows
        ),
        *(
            F.lit(weight).alias(f"w{i}")
            for i, weight in enumerate(new_model.weights, 1)
        ),
        F.col("weights").alias("weights_saved"),
    )
    similarity_df = vector_cosine(
        report, nested_literal(new_model.weights, "array<double>"), "weights_saved"
    )
    return similarity_df.withColumnsRenamed(_NORM_COLUMN_RENAMES)


def audit_linear_by_day(
    rows: DataFrame,
    saved: DataFrame,
    width: int = _N_DENSE_FEATURES,
    strict: bool = False,
) -> DataFrame:
    """Fit a model per `logged_at` date and compare it with the latest saved one of equal width."""
    latest_weights = (
        linear.filter_models_by_width(saved, width)
        .agg(F.max_by("weights", "model_id"))
        .first()[0]
    )
    dated_df = rows.dropna(subset="logged_at").withColumn(
        "log_date", F.to_date("logged_at")
    )
    daily_models = linear.fit_linear_by_group(
        features.parse_labelled_dense(dated_df, width, strict), width, ["log_date"]
    )
    return daily_models.select(
        "log_date",
        "n_rows",
        vectors.norm("weights").alias("norm_new"),
        vectors.cosine(
            "weights", nested_literal(latest_weights or [], "array<double>")
        ).alias("cosine"),
    )


def audit_kmeans(
    rows: DataFrame,
    saved: DataFrame,
    k: int = kmeans.N_CLUSTERS,
    by: str = "index",
    strict: bool = False,
) -> DataFrame:
    """Retrain k-means and compare its centers with those of the latest saved model.

    `by` selects how centers are matched: `index` or `nearest`.
    """
    match_centers = CENTER_PAIRINGS[by]
    points = materialize(features.parse_points(rows, strict=strict).select("features"))
    _LOG.info("k-means audit: %d rows rejected", rows.count() - points.count())
    new_centers = kmeans.cluster_sizes(points, kmeans.fit_centers(points, k))
    matched_df = vector_cosine(
        match_centers(new_centers, registry.get_latest_models(saved)), "center", "saved"
    )
    matched_df = features.array_to_columns(matched_df, "center", ["x", "y"])
    matched_df = features.array_to_columns(matched_df, "saved", ["saved_x", "saved_y"])
    return matched_df.withColumnsRenamed(_NORM_COLUMN_RENAMES).select(
        *("cluster_no", "x", "y", "n_points", "n_rows", "saved_x", "saved_y"),
        *("dot", "norm_new", "norm_saved", "cosine"),
        vectors.distance("center", "saved").alias("distance"),
    )


def audit_boosting(
    profiles: DataFrame, nodes: DataFrame, strict: bool = False
) -> DataFrame:
    """Compare each saved gradient-boosted model with a retrained model of the same kind.

    Trees cannot be aligned like weights, so the models are compared by their predictions
    (probabilities for classifiers) on the new model's training data. Returns each model's RMSE as
    `rmse_saved` and `rmse_new`, and the RMS difference between their predictions as `rms_gap`.
    The metrics are null if there are no examples.
    """
    valid_df = materialize(
        features.encode_profiles(profiles, strict).select(_BOOSTING_COLUMNS)
    )
    _LOG.info("boosting audit: %d rows rejected", profiles.count() - valid_df.count())
    compare = partial(_compare_predictions, valid_df, nodes)
    kinds = trees.CLASSIFIER, trees.REGRESSOR
    return reduce(
        DataFrame.union, map_concurrently(profiles.sparkSession, compare, kinds)
    )


def _compare_predictions(profiles: DataFrame, nodes: DataFrame, kind: str) -> DataFrame:
    """Compare saved and retrained predictions for one model kind.

    Profiles are pre-aggregated so each distinct feature vector is scored only once.
    """
    is_classifier = kind == trees.CLASSIFIER
    with_label = (
        features.labelled_by_response if is_classifier else features.labelled_by_spend
    )
    examples = with_label(profiles)
    model_ids = registry.get_model_ids(nodes.filter(F.col("kind") == kind))
    if not model_ids or examples.isEmpty():
        records = (
            {"model_id": model_id, "kind": kind, "n_rows": 0} for model_id in model_ids
        )
        return create_small_dataframe(
            profiles.sparkSession, records, _BOOSTING_REPORT_SCHEMA
        )
    model = (
        boosting.fit_gbt_classifier if is_classifier else boosting.fit_gbt_regressor
    )(examples)
    label_stats = examples.groupBy("features").agg(
        F.count("*").alias("n"),
        F.avg("label").alias("mean"),
        F.var_pop("label").alias("variance"),
    )
    new_pred = F.col("probability" if is_classifier else "prediction").alias("new")
    sum_cols = {f"sum_{i}": model_id for i, model_id in enumerate(model_ids)}
    scored = trees.with_tree_sums(
        score(model, label_stats).select(*label_stats.columns, new_pred),
        nodes,
        sum_cols,
    )
    sums_by_model = F.map_from_arrays(
        nested_literal(model_ids, "array<bigint>"), F.array(*sum_cols)
    )
    saved_pred = sigmoid(2 * F.col("tree_sum")) if is_classifier else F.col("tree_sum")

    def weighted_rms(squared_error: Column) -> Column:
        return F.sqrt(F.sum(F.col("n") * squared_error) / F.sum("n"))

    return (
        scored.select("*", F.explode(sums_by_model).alias("model_id", "tree_sum"))
        .groupBy("model_id", F.lit(kind).alias("kind"))
        .agg(
            F.sum("n").alias("n_rows"),
            weighted_rms(F.col("variance") + (F.col("mean") - saved_pred) ** 2).alias(
                "rmse_saved"
            ),
            weighted_rms(F.col("variance") + (F.col("mean") - F.col("new")) ** 2).alias(
                "rmse_new"
            ),
            weighted_rms((F.col("new") - saved_pred) ** 2).alias("rms_gap"),
        )
    )


def _weight_vectors(aligned: DataFrame, saved: DataFrame) -> DataFrame:
    return (
        aligned.select(F.lit("new"), "idx_a", "weight_a")
        .union(saved.select(F.lit("saved"), "idx", "weight"))
        .union(aligned.select(F.lit("aligned"), "idx_a", F.zeroifnull("weight_b")))
        .toDF("vector", "idx", "weight")
    )


def _match_centers_by_index(new: DataFrame, old: DataFrame) -> DataFrame:
    return new.join(
        old.select("cluster_no", F.col("center").alias("saved")), "cluster_no", "left"
    )


def _match_nearest_centers(new: DataFrame, old: DataFrame) -> DataFrame:
    points = new.select(F.struct("*").alias("new"), F.col("center").alias("features"))
    nearest = kmeans.score_kmeans(points, kmeans.saved_centers(old))
    return nearest.select("new.*", F.col("center").alias("saved"))


CENTER_PAIRINGS = {"index": _match_centers_by_index, "nearest": _match_nearest_centers}


def _count_literals(**values: int) -> list[Column]:
    return [F.lit(value).cast("bigint").alias(name) for name, value in values.items()]
