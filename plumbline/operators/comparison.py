"""Compare models by parameter similarity and prediction agreement."""

from collections.abc import Callable, Iterable
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import vectors
from plumbline.functions.literals import explode_records, create_small_dataframe
from plumbline.functions.probability import predicted_class, sigmoid
from plumbline.operators.feature_lookup import feature_counts
from plumbline.operators.kmeans import Centers
from plumbline.operators.logistic import LogisticModels, with_margins
from plumbline.operators.rows import limit_rows

_PAIR = ["model_a", "model_b"]
_PAIR_SCHEMA = "model_a bigint, model_b bigint, place_a int, place_b int"


def vector_cosine(df: DataFrame, a: Column | str, b: Column | str) -> DataFrame:
    """Add `dot`, `norm_a`, `norm_b`, `norm_product` and `cosine` for two array columns."""
    metrics = {
        "dot": vectors.dot(a, b),
        "norm_a": vectors.norm(a),
        "norm_b": vectors.norm(b),
    }
    return _with_cosine(df.withColumns(metrics))


def align_weights(a: DataFrame, b: DataFrame, strict: bool = False) -> DataFrame:
    """Left-join B's index and weight onto A's features; both are null where B has no match.

    If `strict`, raise `ValueError` when a feature of A is missing from B.
    """

    def add_suffix(weights: DataFrame, suffix: str) -> DataFrame:
        renamed = (F.col(name).alias(f"{name}_{suffix}") for name in ("idx", "weight"))
        return weights.select("feature", *renamed)

    aligned = add_suffix(a, "a").join(add_suffix(b, "b"), "feature", "left")
    if strict and (missing := aligned.filter(F.isnull("idx_b")).take(5)):
        examples = ", ".join(repr(row.feature) for row in missing)
        raise ValueError(
            f"the second model lacks features of the first, such as {examples}"
        )
    return aligned


def weight_similarity(aligned: DataFrame) -> DataFrame:
    """Return one row with the cosine similarity and its components. Missing weights count as 0."""
    return _with_cosine(aligned.agg(*_similarity_over_a()))


def compare_models(models: LogisticModels) -> DataFrame:
    """Compute `weight_similarity` and `n_dropped` (features only in B) per ordered model pair."""
    n_dropped = F.count_if(F.isnull("weight_a")).alias("n_dropped")
    n_features, n_missing, *cosine_terms = _similarity_over_a()
    metrics = [n_features, n_missing, n_dropped, *cosine_terms]
    return _with_cosine(
        _aggregate_model_pairs(models, _pairs(models, permutations), metrics)
    )


def compare_over_union(models: LogisticModels) -> DataFrame:
    """Compute each model pair's cosine similarity and distance over the union of its features."""
    a = F.zeroifnull("weight_a")
    b = F.zeroifnull("weight_b")
    metrics = [
        F.count("*").alias("n_union"),
        F.count(F.col("weight_a") * F.col("weight_b")).alias("n_shared"),
        F.sqrt(F.sum(F.pow(a - b, 2))).alias("distance"),
        *_cosine_parts(a, b),
    ]
    metrics_df = _with_cosine(
        _aggregate_model_pairs(models, _pairs(models, combinations), metrics)
    )
    return metrics_df.select(*_PAIR, "n_union", "n_shared", "cosine", "distance")


def largest_weight_changes(
    examples: DataFrame, new: DataFrame, old: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` features ranked by absolute weight change times example count."""
    impact = F.col("n_rows") * F.abs(F.col("weight_new") - F.col("weight_old"))
    changes = (
        feature_counts(examples)
        .join(
            new.select("feature", F.col("weight").alias("weight_new")),
            "feature",
            "left",
        )
        .join(
            old.select("feature", F.col("weight").alias("weight_old")),
            "feature",
            "left",
        )
        .fillna(0.0, ["weight_new", "weight_old"])
        .withColumn("impact", impact)
        .filter(F.col("impact") > 0)
    )
    return limit_rows(changes, top_n, [F.desc("impact"), "feature"]).select(
        "feature",
        F.col("row_no").cast("int").alias("rank_no"),
        "n_rows",
        "weight_new",
        "weight_old",
        "impact",
    )


def prediction_agreement(examples: DataFrame, models: LogisticModels) -> DataFrame:
    """Measure how often and by how much the predictions of each model pair differ."""
    pairs = _pairs(models, combinations)
    a = F.get("margins", "place_a")
    b = F.get("margins", "place_b")
    metrics_df = (
        with_margins(examples.select("packed"), models)
        .select("margins", explode_records(pairs, _PAIR_SCHEMA))
        .withColumn("gap", F.abs(sigmoid(a) - sigmoid(b)))
        .groupBy(*_PAIR)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(predicted_class(a) != predicted_class(b)).alias("n_disagree"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
    return _include_all_pairs(metrics_df, pairs).fillna(0, ["n_rows", "n_disagree"])


def pair_centers(centers: Centers, other_centers: DataFrame) -> DataFrame:
    """Match each center to one in every other model, by `index` and by `nearest` distance.

    Cluster numbers are arbitrary, so only `nearest` is meaningful for independently fitted models.
    """
    records = (
        {"cluster_no": cluster_no, "own": center}
        for cluster_no, center in centers.items()
    )
    candidates = other_centers.select(
        F.col("model_id").alias("other_model"),
        F.col("cluster_no").alias("other_no"),
        "center",
    ).select("*", explode_records(records, "cluster_no bigint, own array<double>"))
    match_struct = F.struct(
        vectors.distance("own", "center").alias("distance"),
        "other_no",
        vectors.dot("own", "center").alias("dot"),
        vectors.cosine("own", "center").alias("cosine"),
    )
    group_key = ["other_model", "cluster_no"]
    return (
        candidates.groupBy(*group_key)
        .agg(
            F.min(F.when(F.col("other_no") == F.col("cluster_no"), match_struct)).alias(
                "index"
            ),
            F.min(match_struct).alias("nearest"),
        )
        .unpivot(group_key, ["index", "nearest"], "pairing", "partner")
        .dropna(subset="partner")
        .select("*", "partner.*")
        .select(
            "other_model",
            "pairing",
            "cluster_no",
            "other_no",
            "dot",
            "cosine",
            "distance",
        )
    )


def _with_cosine(df: DataFrame) -> DataFrame:
    product = F.col("norm_a") * F.col("norm_b")
    return df.withColumns(
        {"norm_product": product, "cosine": F.try_divide("dot", product)}
    )


def _cosine_parts(a: Column, b: Column) -> list[Column]:
    return [
        F.zeroifnull(F.sum(a * b)).alias("dot"),
        F.sqrt(F.zeroifnull(F.sum(a * a))).alias("norm_a"),
        F.sqrt(F.zeroifnull(F.sum(b * b))).alias("norm_b"),
    ]


def _similarity_over_a() -> list[Column]:
    a, b = F.col("weight_a"), F.col("weight_b")
    return [
        F.count(a).alias("n_features"),
        F.count_if(b.isNull()).alias("n_missing"),
        *_cosine_parts(a, F.when(a.isNotNull(), b)),
    ]


def _pairs(models: LogisticModels, pair_fn: Callable) -> list[dict[str, int]]:
    """Return the ids and indices of the model pairs from `combinations` or `permutations`."""
    return [
        {"model_a": a, "model_b": b, "place_a": index_a, "place_b": index_b}
        for (index_a, a), (index_b, b) in pair_fn(enumerate(models.ids), 2)
    ]


def _aggregate_model_pairs(
    models: LogisticModels, pairs: list[dict], metrics: Iterable[Column]
) -> DataFrame:
    """Aggregate `weight_a` and `weight_b` over the features of each pair.

    A single shuffle, shared by all pairs, collects each feature's weights (at most one per model).
    """
    weights_by_model = F.map_from_entries(
        F.collect_list(F.struct("model_id", "weight"))
    )
    metrics_df = (
        models.weights.groupBy("feature")
        .agg(weights_by_model.alias("by_model"))
        .select("by_model", explode_records(pairs, _PAIR_SCHEMA))
        .withColumn("weight_a", F.try_element_at("by_model", "model_a"))
        .withColumn("weight_b", F.try_element_at("by_model", "model_b"))
        .dropna(how="all", subset=["weight_a", "weight_b"])
        .groupBy(*_PAIR)
        .agg(*metrics)
    )
    return _include_all_pairs(metrics_df, pairs).fillna(0)


def _include_all_pairs(metrics_df: DataFrame, pairs: list[dict]) -> DataFrame:
    all_pairs = create_small_dataframe(
        metrics_df.sparkSession, pairs, _PAIR_SCHEMA
    ).select(*_PAIR)
    return all_pairs.join(metrics_df, _PAIR, "left")
