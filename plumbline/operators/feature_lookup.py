"""Look up each example's feature names in a table keyed by `feature`.

If the table can be broadcast, the lookup runs map-side and the examples are not shuffled. For a
larger table, only the rows for the most frequent features are broadcast. The remaining features
are joined, and only the examples that contain them are shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.text import parse_feature_names
from plumbline.operators.batch_scoring import flatten_string_lists, to_lists
from plumbline.operators.joins import salted_join
from plumbline.operators.rows import limit_rows
from plumbline.runtime.limits import can_broadcast, get_max_task_rows
from plumbline.runtime.scratch import materialize

# Fraction of examples sampled to estimate feature frequencies. The estimate only determines
# whether a feature is broadcast or joined; it never affects the result.
_PILOT_SHARE = 0.02


def explode_features(examples: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per example and `feature`, retaining `keep_cols`."""
    return examples.select(
        *keep_cols, F.explode(parse_feature_names("packed")).alias("feature")
    )


def feature_counts(examples: DataFrame) -> DataFrame:
    """Count the examples that contain each feature, returning `(feature, n_rows)`."""
    return (
        explode_features(examples).groupBy("feature").agg(F.count("*").alias("n_rows"))
    )


def select_frequent_features(table: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the rows of `table` for the most frequent features, within the broadcast limit."""
    counts = feature_counts(examples.sample(_PILOT_SHARE, seed=0))
    top_n = get_max_task_rows(table.sparkSession)
    ranks = limit_rows(counts, top_n, [F.desc("n_rows"), "feature"]).select(
        "feature", "row_no"
    )
    ranked = materialize(table.join(ranks, "feature"))
    while not can_broadcast(
        subset := ranked.where(F.col("row_no") <= top_n).select(table.columns)
    ):
        top_n //= 4
    return subset


def resolve_unknown_features(
    df: DataFrame,
    table: DataFrame,
    agg_exprs: Sequence[Column],
    updates: Mapping[str, Column],
) -> DataFrame:
    """Complete partial results whose `unknown` array lists features missing from the broadcast.

    `agg_exprs` aggregates each example's matches in `table`, and `updates` merges the aggregates
    into the example's columns. Examples are first materialized with a surrogate key, which
    distinguishes duplicate rows and is stable across task retries.
    """
    keyed = materialize(df.withColumn("_example", F.monotonically_increasing_id()))
    misses = keyed.select("_example", F.explode("unknown").alias("feature"))
    aggregated = (
        salted_join(misses, table, ["feature"], "left")
        .groupBy("_example")
        .agg(*agg_exprs)
    )
    is_complete = F.size("unknown") == 0
    columns = df.drop("unknown").columns
    resolved = (
        keyed.where(~is_complete)
        .join(aggregated, "_example")
        .withColumns(dict(updates))
    )
    return keyed.where(is_complete).select(columns).union(resolved.select(columns))


class BatchFeatureNames:
    """The comma-separated tokens of a batch of `packed` strings, including empty and duplicates."""

    def __init__(self, packed: pa.StringArray):
        self.rows, tokens = flatten_string_lists(pc.split_pattern(packed, ","))
        self.codes = tokens.indices.to_numpy()
        self.distinct = tokens.dictionary
        self._n_rows = len(packed)

    def lists_of(self, mask: np.ndarray) -> pa.ListArray:
        """Return each row's distinct non-empty names among the tokens selected by `mask`."""
        is_non_empty = self.codes != self.distinct.index("").as_py()
        rows, codes = self.pairs(self.codes, mask & is_non_empty)
        return to_lists(rows, self.distinct.take(codes), self._n_rows)

    def pairs(
        self, values: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row, value) pairs for the tokens selected by `mask`."""
        width = int(values.max(initial=0)) + 1
        flat_indices = np.sort(self.rows[mask] * width + values[mask])
        return np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) != 0], width)


class FeatureIndex:
    """An in-memory mapping from feature name to vocabulary index, for use within a task."""

    def __init__(self, vocabulary: pa.Table):
        self._names = pd.Index(vocabulary["feature"].to_pandas())
        # `get_indexer` returns -1 for unknown names, which selects this trailing sentinel.
        self._indices = np.append(vocabulary["idx"].to_numpy(), -1)

    def look_up(self, names: BatchFeatureNames) -> np.ndarray:
        """Return the vocabulary index of each token, or -1 if it is unknown."""
        return self._indices[self._names.get_indexer(names.distinct.to_pandas())][
            names.codes
        ]
