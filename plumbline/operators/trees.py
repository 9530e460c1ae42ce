"""Scoring and inspection of boosted tree models stored as a table of nodes.

A row starts at node 0 of a tree and goes left if the split feature is at most the threshold. Its
*tree sum* is the sum, over a model's trees, of `tree_weight` times the `node_value` of its leaf.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.probability import predicted_class
from plumbline.functions.text import finite_or_null
from plumbline.operators.batch_scoring import (
    Columns,
    Scorer,
    ScorerFactory,
    result_schema,
    iter_row_blocks,
    score_in_tiles,
    score_with_broadcast,
    to_matrix,
)
from plumbline.operators.joins import lookup_join
from plumbline.operators.registry import filter_by_ids
from plumbline.operators.rows import add_up
from plumbline.runtime.limits import can_broadcast
from plumbline.runtime.scratch import materialize

CLASSIFIER = "classifier"
REGRESSOR = "regressor"

_TREE = ["model_id", "tree_no"]
_NODE = [*_TREE, "node_no"]


def get_latest_ids_by_kind(nodes: DataFrame) -> dict[str, int | None]:
    """Return the model ids of the latest classifier and the latest regressor."""
    latest_id_exprs = (
        F.max(F.when(F.col("kind") == kind, F.col("model_id"))).alias(kind)
        for kind in (CLASSIFIER, REGRESSOR)
    )
    return nodes.agg(*latest_id_exprs).first().asDict()


def with_tree_sums(
    df: DataFrame, nodes: DataFrame, models: Mapping[str, int | None]
) -> DataFrame:
    """Add tree sums of `features`. `models` maps each new column to a model id, or None for null."""
    available_models = {
        name: model_id for name, model_id in models.items() if model_id is not None
    }
    df = df.withColumns(
        {
            name: F.lit(None).cast("double")
            for name in models
            if name not in available_models
        }
    )
    if not available_models:
        return df
    nodes = filter_by_ids(nodes, list(available_models.values()))
    factory = partial(_make_tree_sum_scorer, available_models)
    sums_ddl = ", ".join(f"{name} double" for name in available_models)
    if can_broadcast(nodes):
        return score_with_broadcast(df, nodes, factory, result_schema(df, sums_ddl))
    distinct_features = materialize(df.select("features").distinct())
    partial_sums = score_in_tiles(
        distinct_features,
        nodes,
        factory,
        result_schema(distinct_features, sums_ddl),
        ["features"],
        _TREE,
    )
    return lookup_join(
        df,
        materialize(add_up(partial_sums, ["features"], list(available_models))),
        ["features"],
    )


def classify(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the latest classifier's tree sum as `margin`, and its 0/1 `prediction`."""
    scored = with_tree_sums(
        df, nodes, {"margin": get_latest_ids_by_kind(nodes)[CLASSIFIER]}
    )
    return scored.withColumn("prediction", predicted_class(F.col("margin")))


def error_by_tree_count(
    df: DataFrame,
    nodes: DataFrame,
    class_label: str = "label",
    value_label: str = "label",
) -> DataFrame:
    """Return each model's `loss` after its first `n_trees`, with the labelled row count `n_rows`.

    The loss is the misclassification rate for classifiers and the mean squared error for
    regressors. Rows are pre-aggregated so that each distinct feature vector is scored once.
    """
    target = finite_or_null(value_label)
    label_stats = df.groupBy("features").agg(
        F.count_if(F.col(class_label) == 0).alias("n_negative"),
        F.count_if(F.col(class_label) == 1).alias("n_positive"),
        F.count(target).alias("n_values"),
        F.zeroifnull(F.avg(target)).alias("mean"),
        F.zeroifnull(F.var_pop(target)).alias("variance"),
    )
    output_ddl = "model_id bigint, tree_no bigint, n_rows bigint, total_loss double"
    partial_losses = _compute_partial_aggregates(
        label_stats, nodes, _make_staged_loss_scorer, output_ddl, ["model_id"]
    )
    return (
        nodes.where(F.col("node_no") == 0)
        .join(add_up(partial_losses, _TREE, ["n_rows", "total_loss"]), _TREE, "left")
        .select(
            "model_id",
            (F.col("tree_no") + 1).cast("int").alias("n_trees"),
            "kind",
            F.zeroifnull("n_rows").alias("n_rows"),
            F.try_divide("total_loss", "n_rows").alias("loss"),
        )
    )


def describe_trees(
    df: DataFrame, nodes: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return every split and leaf with its depth and the number of rows in `df` that reach it."""
    feature_counts = df.groupBy("features").agg(F.count("*").alias("n_rows"))
    key_ddl = "model_id bigint, tree_no bigint, node_no bigint"
    visits = _compute_partial_aggregates(
        feature_counts,
        nodes,
        _make_node_visit_counter,
        f"{key_ddl}, n_rows bigint",
        _TREE,
    )
    with_depths = nodes.groupBy(*_TREE).applyInArrow(
        _add_depths, result_schema(nodes, "node_depth int")
    )
    names = F.array(*map(F.lit, feature_names))
    return with_depths.join(add_up(visits, _NODE, ["n_rows"]), _NODE, "left").select(
        *_NODE,
        "node_depth",
        F.get(names, "feature_no").alias("feature_name"),
        _null_if_leaf("threshold").alias("threshold"),
        F.when(F.col("feature_no") < 0, F.col("node_value")).alias("leaf_value"),
        F.zeroifnull("n_rows").alias("n_rows"),
    )


def group_nodes_by_tree(nodes: DataFrame) -> DataFrame:
    """Return one row per tree, with its `nodes` in an array sorted by their contiguous `node_no`."""
    node = F.struct(
        _null_if_leaf("feature_no").alias("feature_no"),
        _null_if_leaf("threshold").alias("threshold"),
        _null_if_leaf("left_no").cast("int").alias("left_no"),
        _null_if_leaf("right_no").cast("int").alias("right_no"),
        "node_value",
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("node_no", node.alias("node"))))
    return nodes.groupBy(*_TREE, "tree_weight").agg(sorted_nodes["node"].alias("nodes"))


def _null_if_leaf(column: str) -> Column:
    return F.when(F.col("feature_no") >= 0, F.col(column))


def _compute_partial_aggregates(
    df: DataFrame,
    nodes: DataFrame,
    factory: ScorerFactory,
    output_ddl: str,
    model_key: list[str],
) -> DataFrame:
    """Return partial aggregates to be summed. Nodes sharing a `model_key` are scored together."""
    schema = result_schema(None, output_ddl)
    if can_broadcast(nodes):
        return score_with_broadcast(df, nodes, factory, schema)
    return score_in_tiles(
        materialize(df), nodes, factory, schema, ["features"], model_key
    )


class _Forest:
    """Complete trees stored as parallel arrays for vectorized traversal by a block of rows."""

    def __init__(self, nodes: pa.Table):
        self.nodes = nodes.to_pandas().sort_values(_NODE, ignore_index=True)
        self.roots = self.nodes[self.nodes.node_no == 0]
        self._feature = self.nodes.feature_no.to_numpy()
        self._threshold = self.nodes.threshold.to_numpy()
        self._left, self._right = self._children("left_no"), self._children("right_no")
        self._contribution = (self.nodes.tree_weight * self.nodes.node_value).to_numpy()

    def descend(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's node index in each tree, level by level. Rows at a leaf stay there."""
        node_indices = np.tile(self.roots.index.to_numpy(), (len(features), 1))
        yield node_indices
        while ((split_features := self._feature[node_indices]) >= 0).any():
            goes_left = (
                np.take_along_axis(features, split_features, axis=1)
                <= self._threshold[node_indices]
            )
            node_indices = np.where(
                goes_left, self._left[node_indices], self._right[node_indices]
            )
            yield node_indices

    def running_sums(self, features: np.ndarray) -> np.ndarray:
        """Return each row's cumulative tree sum after each tree, resetting for each model."""
        *_, leaves = self.descend(features)
        model_starts = np.flatnonzero(np.diff(self.roots.model_id.to_numpy())) + 1
        by_model = np.hsplit(self._contribution[leaves], model_starts)
        return np.hstack([contributions.cumsum(axis=1) for contributions in by_model])

    def _children(self, child_col: str) -> np.ndarray:
        child_keys = pd.MultiIndex.from_frame(self.nodes[[*_TREE, child_col]])
        children = pd.MultiIndex.from_frame(self.nodes[_NODE]).get_indexer(child_keys)
        return np.where(self._feature < 0, self.nodes.index, children)


def _make_tree_sum_scorer(models: Mapping[str, int], nodes: pa.Table) -> Scorer:
    forest = _Forest(nodes)
    last_tree_index = {model_id: i for i, model_id in enumerate(forest.roots.model_id)}

    def score(batch: pa.RecordBatch) -> Columns:
        distinct_features, inverse_indices = _distinct_rows(
            to_matrix(batch["features"])
        )
        sums = {name: np.zeros(len(distinct_features)) for name in models}
        for block in iter_row_blocks(len(distinct_features), len(forest.roots)):
            running_sums = forest.running_sums(distinct_features[block])
            for name, model_id in models.items():
                if model_id in last_tree_index:
                    sums[name][block] = running_sums[:, last_tree_index[model_id]]
        return {name: values[inverse_indices] for name, values in sums.items()}

    return score


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the inverse indices that reconstruct the input."""
    pdf = pd.DataFrame(matrix)
    inverse_indices = (
        pdf.groupby(list(pdf.columns), sort=False, dropna=False).ngroup().to_numpy()
    )
    distinct = np.empty((inverse_indices.max() + 1, matrix.shape[1]))
    distinct[inverse_indices] = matrix
    return distinct, inverse_indices


def _make_staged_loss_scorer(nodes: pa.Table) -> Scorer:
    forest = _Forest(nodes)
    is_classifier = (forest.roots.kind == CLASSIFIER).to_numpy()

    def score(batch: pa.RecordBatch) -> Columns:
        features = to_matrix(batch["features"])
        label_stats = batch.drop_columns("features").to_pandas()
        n_misclassified = squared_error = 0.0
        for block in iter_row_blocks(len(label_stats), len(forest.roots)):
            sums = forest.running_sums(features[block])
            block_stats = label_stats[block]
            n_misclassified += block_stats.n_negative @ (
                sums > 0
            ) + block_stats.n_positive @ (sums <= 0)
            squared_error += (
                block_stats.n_values @ (block_stats[["mean"]].to_numpy() - sums) ** 2
            )
        squared_error += label_stats.n_values @ label_stats.variance
        n_classified = label_stats.n_negative.sum() + label_stats.n_positive.sum()
        return {
            **{key: forest.roots[key].to_numpy() for key in _TREE},
            "n_rows": np.where(is_classifier, n_classified, label_stats.n_values.sum()),
            "total_loss": np.where(is_classifier, n_misclassified, squared_error),
        }

    return score


def _make_node_visit_counter(nodes: pa.Table) -> Scorer:
    forest = _Forest(nodes)

    def score(batch: pa.RecordBatch) -> Columns:
        features = to_matrix(batch["features"])
        row_counts = batch["n_rows"].to_numpy()
        visits = np.zeros(len(forest.nodes), dtype=np.int64)
        for block in iter_row_blocks(len(features), len(forest.roots)):
            previous_indices = -1
            for node_indices in forest.descend(features[block]):
                np.add.at(
                    visits,
                    node_indices.ravel(),
                    (
                        row_counts[block, None] * (node_indices != previous_indices)
                    ).ravel(),
                )
                previous_indices = node_indices
        return {
            **{key: forest.nodes[key].to_numpy() for key in _NODE},
            "n_rows": visits,
        }

    return score


def _add_depths(tree: pa.Table) -> pa.Table:
    nodes = {node["node_no"]: node for node in tree.to_pylist()}
    depths, stack = {}, [(0, 0)]
    while stack:
        node_no, depth = stack.pop()
        depths[node_no] = depth
        if (node := nodes[node_no])["feature_no"] >= 0:
            stack += [(node["left_no"], depth + 1), (node["right_no"], depth + 1)]
    return tree.append_column(
        "node_depth", pa.array(map(depths.get, nodes), pa.int32())
    )
