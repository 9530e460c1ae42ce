"""Training and scoring for binary logistic regression over named features."""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.literals import nested_literal
from plumbline.functions.probability import predicted_class, sigmoid
from plumbline.functions.vectors import total
from plumbline.operators.batch_scoring import (
    Columns,
    Scorer,
    matrix_to_lists,
    result_schema,
    score_with_broadcast,
)
from plumbline.operators.feature_lookup import (
    BatchFeatureNames,
    FeatureIndex,
    select_frequent_features,
    resolve_unknown_features,
)
from plumbline.operators.scoring import get_model_weights, join_weights_to_vocabulary
from plumbline.operators.vocabulary import build_vocabulary, multi_hot
from plumbline.operators.wide_logistic import fit_weight_table
from plumbline.runtime.limits import (
    get_max_broadcast_bytes,
    can_broadcast,
    get_shuffle_partitions,
)
from plumbline.runtime.scratch import materialize

# Default training hyperparameters. The L2 penalty applies to standardised weights.
PENALTY = 0.6
MAX_ITERATIONS = 101
TOLERANCE = 1e-6

# The largest object Spark ML transfers is a summary with four doubles per feature.
_BYTES_PER_FEATURE = 32
_TREE_AGGREGATE_FAN_IN = 6


@dataclass(frozen=True)
class LogisticModels:
    """A collection of logistic models, each with its own vocabulary.

    `weights` has the columns `model_id`, `feature`, `idx` and `weight`.
    """

    intercepts: dict[int, float]
    weights: DataFrame

    @property
    def ids(self) -> list[int]:
        """The model ids, oldest first. Margin arrays use the same order."""
        return sorted(self.intercepts)

    def weights_by_age(self, age: int) -> DataFrame:
        """Return a model's weights by `age` (0 is the latest, 1 the previous); empty if missing."""
        selected_ids = self.ids[::-1][age : age + 1]
        return self.weights.filter(F.col("model_id").isin(selected_ids)).drop(
            "model_id"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training examples that can be reused across fits.

    Each example has a `label` and either a `features` vector or, if there are too many weights for
    Spark ML to broadcast, an array of 64-bit `indices`.
    """

    examples: DataFrame
    vocabulary: DataFrame
    n_rows: int
    n_features: int


@dataclass(frozen=True)
class LogisticFit:
    """A trained model of any dimensionality. `weights` is `(feature, idx, n_rows, weight)`."""

    intercept: float
    weights: DataFrame


def prepare_training(examples: DataFrame) -> TrainingSet:
    """Build a vocabulary from labelled examples and multi-hot encode them."""
    vocabulary = build_vocabulary(examples)
    n_features = vocabulary.count()
    encoded = multi_hot(examples.select("label", "packed"), vocabulary).drop(
        "n_unknown"
    )
    exceeds_broadcast_limit = _BYTES_PER_FEATURE * n_features > get_max_broadcast_bytes(
        examples.sparkSession
    )
    training_df = (
        materialize(encoded)
        if exceeds_broadcast_limit
        else to_sparse_vectors(encoded, n_features)
    )
    return TrainingSet(training_df, vocabulary, training_df.count(), n_features)


def to_sparse_vectors(
    encoded: DataFrame, n_features: int, output_col: str = "features"
) -> DataFrame:
    """Replace `indices` with a sparse Spark ML vector that is 1 at those indices.

    Rows are written in the `VectorUDT` Parquet layout and read back as vectors. This avoids a
    row-wise Python UDF and re-encoding on each pass of the estimator.
    """
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(max(n_features, 1)).cast("int").alias("size"),
        F.col("indices").cast("array<int>").alias("indices"),
        F.array_repeat(F.lit(1.0), F.size("indices")).alias("values"),
    )
    schema = encoded.drop("indices").schema.toNullable().add(output_col, VectorUDT())
    return materialize(
        encoded.withColumn(output_col, sparse_vector).drop("indices"), schema
    )


def fit_logistic(
    training_set: TrainingSet,
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> LogisticFit:
    """Minimise mean log-loss + `penalty`/2 * sum((weight * sd)^2), with an unpenalised intercept.

    Spark ML broadcasts the weights on every iteration, so it is used only when they fit within the
    broadcast limit. Larger models keep their weights in a DataFrame. Both paths return the same
    optimum in the same format. An empty training set produces an empty model.
    """
    examples = training_set.examples
    vocabulary = training_set.vocabulary
    if not training_set.n_rows:
        return LogisticFit(0.0, vocabulary.withColumn("weight", F.lit(0.0)))
    if "indices" in examples.columns:
        hyperparameters = penalty, max_iterations, tolerance
        intercept, weights = fit_weight_table(examples, vocabulary, *hyperparameters)
        return LogisticFit(intercept, join_weights_to_vocabulary(weights, vocabulary))
    # Each partition sends a dense gradient per iteration, so coalesce and use tree aggregation.
    n_partitions = get_shuffle_partitions(examples.sparkSession)
    model = LogisticRegression(
        family="binomial",
        regParam=penalty,
        maxIter=max_iterations,
        tol=tolerance,
        aggregationDepth=max(
            2, math.ceil(math.log(n_partitions, _TREE_AGGREGATE_FAN_IN))
        ),
    ).fit(examples.coalesce(n_partitions))
    return LogisticFit(model.intercept, get_model_weights(model, vocabulary))


def to_logistic_models(*fits: LogisticFit) -> LogisticModels:
    """Combine trained models for scoring, assigning sequential model ids from 0."""
    weight_dfs = (
        fit.weights.withColumn("model_id", F.lit(model_id).cast("bigint")).drop(
            "n_rows"
        )
        for model_id, fit in enumerate(fits)
    )
    intercepts = {model_id: fit.intercept for model_id, fit in enumerate(fits)}
    return LogisticModels(intercepts, reduce(DataFrame.unionByName, weight_dfs))


def with_margins(examples: DataFrame, models: LogisticModels) -> DataFrame:
    """Replace `packed` with `margins`, one per model, in a single pass over the examples.

    A margin is the intercept plus the weights at the distinct indices of the known features.
    """
    weights = materialize(models.weights.select("model_id", "feature", "idx", "weight"))
    scorer_factory = partial(
        _make_scorer, {model_id: models.intercepts[model_id] for model_id in models.ids}
    )

    def score(broadcast_weights: DataFrame, output_ddl: str) -> DataFrame:
        schema = result_schema(examples.drop("packed"), output_ddl)
        return score_with_broadcast(examples, broadcast_weights, scorer_factory, schema)

    def add_matched_weights(margin: Column, model_id: Column) -> Column:
        return margin + total(
            F.filter("_hits", lambda entry: entry.model_id == model_id).weight
        )

    if can_broadcast(weights):
        return score(weights, "margins array<double>")
    frequent_weights = select_frequent_features(_drop_shared_indices(weights), examples)
    return resolve_unknown_features(
        score(frequent_weights, "margins array<double>, unknown array<string>"),
        weights,
        [
            F.sort_array(F.collect_set(F.struct("model_id", "idx", "weight"))).alias(
                "_hits"
            )
        ],
        {
            "margins": F.zip_with(
                "margins",
                nested_literal(models.ids, "array<bigint>"),
                add_matched_weights,
            )
        },
    )


def score_logistic(examples: DataFrame, models: LogisticModels) -> DataFrame:
    """Replace `packed` with the latest model's `probability` and `prediction`."""
    if not models.ids:
        raise ValueError("there is no logistic model to score with")
    margin = F.element_at("margins", -1)
    scores = {"probability": sigmoid(margin), "prediction": predicted_class(margin)}
    return with_margins(examples, models).withColumns(scores).drop("margins")


def _drop_shared_indices(weights: DataFrame) -> DataFrame:
    """Drop features that share an index; looking them up separately would double-count it."""
    shared_indices = (
        weights.groupBy("model_id", "idx").count().filter(F.col("count") > 1)
    )
    return weights.join(
        weights.join(shared_indices, ["model_id", "idx"], "semi"), "feature", "anti"
    )


def _make_scorer(intercepts: dict[int, float], weights: pa.Table) -> Scorer:
    models = []
    for model_id, intercept in intercepts.items():
        model_weights = weights.filter(pc.equal(weights["model_id"], model_id))
        # Remap to contiguous indices, since the table may be a small subset of a large model.
        _, first_rows, dense_indices = np.unique(
            model_weights["idx"].to_numpy(), return_index=True, return_inverse=True
        )
        feature_index = FeatureIndex(
            pa.table({"feature": model_weights["feature"], "idx": dense_indices})
        )
        models.append(
            (intercept, feature_index, model_weights["weight"].to_numpy()[first_rows])
        )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        feature_names = BatchFeatureNames(batch["packed"])
        margins = np.empty((batch.num_rows, len(models)))
        is_unknown = np.ones(len(feature_names.codes), dtype=bool)
        for i, (intercept, feature_index, dense_weights) in enumerate(models):
            lookup_indices = feature_index.look_up(feature_names)
            row_indices, dense_indices = feature_names.pairs(
                lookup_indices, lookup_indices >= 0
            )
            margins[:, i] = intercept + np.bincount(
                row_indices, dense_weights[dense_indices], batch.num_rows
            )
            is_unknown &= lookup_indices < 0
        return {
            "margins": matrix_to_lists(margins),
            "unknown": feature_names.lists_of(is_unknown),
        }

    return score_batch
