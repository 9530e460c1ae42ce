"""Build vocabularies that map feature names to indices, and multi-hot encode examples with them.

Examples store comma-separated feature names in `packed`. A vocabulary is a table
`(feature, idx)`. It grows with the data and is never assumed to be small.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.text import parse_feature_names
from plumbline.operators.batch_scoring import (
    Columns,
    Scorer,
    result_schema,
    score_with_broadcast,
    to_lists,
)
from plumbline.operators.feature_lookup import (
    BatchFeatureNames,
    FeatureIndex,
    feature_counts,
    explode_features,
    select_frequent_features,
    resolve_unknown_features,
)
from plumbline.operators.joins import salted_join
from plumbline.operators.numbering import add_row_number
from plumbline.runtime.limits import can_broadcast
from plumbline.runtime.scratch import materialize

# 2^14 registers give the HyperLogLog (HLL) sketches a standard error of 0.8%.
_SKETCH_BITS = 14

_ENCODED_SCHEMA = "indices array<bigint>, n_unknown bigint"


def build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return `(feature, idx, n_rows)`, indexed in code point order with no frequency cutoff."""
    indexed = add_row_number(feature_counts(examples), ["feature"], "idx")
    return indexed.select("feature", "idx", "n_rows")


def index_new_features(
    candidates: DataFrame, vocabulary: DataFrame, start_idx: int, order: list[str]
) -> DataFrame:
    """Assign indices from `start_idx` to the distinct `candidates` missing from `vocabulary`."""
    new_features = candidates.join(vocabulary.select("feature"), "feature", "anti")
    return add_row_number(new_features, order, "idx", start=start_idx)


def missing_features(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return out-of-vocabulary features with their row count, device count and first-seen date."""
    entries = explode_features(examples, "device_id", "logged_at")
    known = vocabulary.select("feature")
    if can_broadcast(known):
        unknown = entries.join(F.broadcast(known), "feature", "anti")
    else:
        rare = entries.join(
            F.broadcast(select_frequent_features(known, examples)), "feature", "anti"
        )
        unknown = salted_join(rare, known, ["feature"], "anti")
    return unknown.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("device_id").alias("n_devices"),
        F.to_date(F.min("logged_at")).alias("first_date"),
    )


def dataset_counts(df: DataFrame) -> DataFrame:
    """Return one row of exact row, feature and entry counts for `packed`, from a single scan."""
    per_feature = (
        _entries(df)
        .groupBy("feature")
        .agg(
            F.count_if("opens_row").alias("n_rows"),
            F.count("feature").alias("n_entries"),
            F.max(F.col("place") + 1).alias("max_entries"),
        )
    )
    totals = {
        "n_rows": F.sum("n_rows"),
        "n_empty": F.sum(F.when(F.isnull("feature"), F.col("n_rows"))),
        "n_features": F.count("feature"),
        "n_entries": F.sum("n_entries"),
        "max_entries": F.max("max_entries").cast("bigint"),
    }
    return per_feature.agg(
        *(F.zeroifnull(total).alias(name) for name, total in totals.items())
    )


def approx_vocabulary_size(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct features per day of `logged_at`, and overall (`all`).

    The table is scanned once; the overall estimate merges the daily HLL sketches.
    """
    daily_sketches = materialize(
        _entries(df, F.to_date("logged_at").alias("day"))
        .groupBy("day")
        .agg(
            F.count_if("opens_row").alias("n_rows"),
            F.hll_sketch_agg("feature", _SKETCH_BITS).alias("sketch"),
        )
    )
    by_day = daily_sketches.dropna(subset="day").select(
        F.col("day").cast("string").alias("period_name"),
        "n_rows",
        _estimate_cardinality(F.col("sketch")).alias("n_features"),
    )
    overall = daily_sketches.agg(
        F.lit("all").alias("period_name"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        _estimate_cardinality(F.hll_union_agg("sketch")).alias("n_features"),
    )
    return by_day.unionByName(overall)


def multi_hot(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace `packed` with sorted, distinct `indices` and out-of-vocabulary count `n_unknown`."""
    vocabulary = vocabulary.select("feature", "idx")

    def encode(lookup: DataFrame, columns_ddl: str) -> DataFrame:
        schema = result_schema(examples.drop("packed"), columns_ddl)
        return score_with_broadcast(examples, lookup, _make_encoder, schema)

    if can_broadcast(vocabulary):
        return encode(vocabulary, _ENCODED_SCHEMA)
    partial = encode(
        select_frequent_features(vocabulary, examples),
        f"{_ENCODED_SCHEMA}, unknown array<string>",
    )
    updates = {
        "indices": F.sort_array(F.array_union("indices", "_more")),
        "n_unknown": F.col("n_unknown") - F.size("_more"),
    }
    return resolve_unknown_features(
        partial, vocabulary, [F.collect_list("idx").alias("_more")], updates
    )


def _make_encoder(vocabulary: pa.Table) -> Scorer:
    index = FeatureIndex(vocabulary)

    def encode(batch: pa.RecordBatch) -> Columns:
        names = BatchFeatureNames(batch["packed"])
        indices = index.look_up(names)
        unknown = names.lists_of(indices < 0)
        return {
            "indices": to_lists(*names.pairs(indices, indices >= 0), batch.num_rows),
            "n_unknown": unknown.value_lengths(),
            "unknown": unknown,
        }

    return encode


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The self-union forces a register-only estimate, which is independent of row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _entries(df: DataFrame, *columns: Column) -> DataFrame:
    """Explode `packed` into one entry per feature, or a null entry for rows without features.

    `opens_row` is true for exactly one entry per input row.
    """
    features = F.posexplode_outer(parse_feature_names("packed")).alias(
        "place", "feature"
    )
    return df.select(*columns, features).withColumn(
        "opens_row", F.zeroifnull("place") == 0
    )
