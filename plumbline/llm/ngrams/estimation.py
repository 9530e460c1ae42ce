"""Estimate discounted counts and exactly normalised backoff weights from n-gram counts.

A history's backoff weight depends on three sums over its observed n-grams: the raw counts
(`total`), the discounted counts (`kept`), and the discounted counts of the same words at the next
lower order (`lower`). The weight

    backoff = (1 - kept / total) / (1 - lower / total of the parent history)

assigns exactly the remaining probability mass to all other words. An interpolated model applies
the lower order to every word, so its `lower` is 0.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    Batches,
    Results,
    concat_parts,
    lean_steps,
    map_partitions,
)
from plumbline.llm.ngrams.counting import (
    continuation_counts,
    count_ngrams,
    aggregate_spectra,
)
from plumbline.llm.ngrams.packs import iter_rows, pack_doubles
from plumbline.llm.ngrams.shards import CountShard, ShardLayout, sequence_keys
from plumbline.llm.ngrams.smoothing import (
    SPECTRUM_SIZE,
    Smoothing,
    estimate_unseen_words,
)
from plumbline.llm.ngrams.vocabulary import (
    FIRST_FINGERPRINT,
    Vocabulary,
    count_spectrum,
    count_words,
)
from plumbline.operators.joins import lookup_join
from plumbline.runtime.limits import get_shuffle_partitions
from plumbline.runtime.scratch import materialize, materialize_and_clean_up

# Keep shards small enough for lookups to fit in the CPU cache, and numerous enough to
# parallelise scoring of a corpus much larger than the training data.
_MAX_SHARD_TOKENS = 1 << 19
_MIN_SHARDS = 256

_SUM_TYPES = {
    "key": "bigint",
    "parent": "bigint",
    "depth": "bigint",
    "is_split": "boolean",
    "total": "double",
    "kept": "double",
    "lower": "double",
}


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model backed by materialized tables.

    `counts` and `weights` have one row per shard. `unigrams` holds the frequent-word probabilities
    indexed by rank, followed by the unseen-word probability. `loose` holds the cross-shard entries
    by `key`: either a rare word's probability (`value`), or a history's backoff weight (`value`)
    and `total`. If only one shard can ever look up an entry, `home` is that shard's ID.
    """

    vocabulary: Vocabulary
    layout: ShardLayout
    interpolated: bool
    counts: DataFrame
    weights: DataFrame
    unigrams: Broadcast
    loose: DataFrame


def fit_ngram_model(texts: DataFrame, order: int, smoothing: Smoothing) -> NgramModel:
    """Fit an n-gram model of `order` >= 2 on all `texts` (non-null `doc_id` and `text`)."""
    if order < 2:
        raise ValueError("an n-gram model needs an order of at least 2")
    spark = texts.sparkSession
    with lean_steps(spark):
        vocabulary = count_words(texts)
        n_tokens = vocabulary.n_tokens
        n_shards = max(
            _MIN_SHARDS, get_shuffle_partitions(spark), n_tokens // _MAX_SHARD_TOKENS
        )
        layout = ShardLayout(
            vocabulary.codes, order, n_shards, 1 + n_tokens // n_shards
        )
        counts = count_ngrams(texts, layout, by_context=smoothing.interpolated)
        word_counts = (
            continuation_counts(counts) if smoothing.interpolated else vocabulary.counts
        )
        unigrams, rare_word_probs = _unigram_probabilities(word_counts, smoothing)
        discounts = [
            np.array(smoothing.discounts(n)) for n in aggregate_spectra(counts, order)
        ]
        lower_order = None if smoothing.interpolated else unigrams
        weights = _compute_shard_weights(counts, layout, discounts, lower_order)
        histories = materialize_and_clean_up(
            lambda: _compute_cross_shard_weights(weights, rare_word_probs, order)
        )
    cross_shard_entries = histories.unionByName(
        rare_word_probs, allowMissingColumns=True
    )
    return NgramModel(
        vocabulary,
        layout,
        smoothing.interpolated,
        counts,
        weights,
        unigrams,
        cross_shard_entries,
    )


def _unigram_probabilities(
    word_counts: DataFrame, smoothing: Smoothing
) -> tuple[Broadcast, DataFrame]:
    """Compute smoothed unigram probabilities.

    Returns a rank-indexed broadcast array for frequent and unseen words, and a DataFrame of `key`
    and `value` for rare words.
    """
    spectrum = count_spectrum(word_counts)
    n = [spectrum.get(count, 0) for count in range(SPECTRUM_SIZE)]
    discounts = smoothing.discounts(n)
    last_index = len(discounts) - 1
    reserved_mass = math.fsum(
        discounts[min(count, last_index)] * n_words
        for count, n_words in spectrum.items()
    )
    total = sum(count * n_words for count, n_words in spectrum.items())
    if not reserved_mass:
        reserved_mass, total = 1, total + 1
    mass_per_word = reserved_mass / (
        estimate_unseen_words(n)
        + (sum(spectrum.values()) if smoothing.interpolated else 0)
    )
    discounted = F.col("count") - F.lit(discounts)[F.least("count", F.lit(last_index))]
    probability = (
        discounted + mass_per_word if smoothing.interpolated else discounted
    ) / total
    word_probs = word_counts.select(
        F.col("word").alias("key"), probability.alias("value")
    )
    frequent_probs = (
        word_probs.filter(F.col("key") < FIRST_FINGERPRINT)
        .toArrow()
        .sort_by("key")["value"]
    )
    probs_by_rank = word_counts.sparkSession.sparkContext.broadcast(
        np.append(frequent_probs, mass_per_word / total)
    )
    return probs_by_rank, word_probs.filter(F.col("key") >= FIRST_FINGERPRINT)


def _compute_shard_weights(
    counts: DataFrame,
    layout: ShardLayout,
    discounts: list[np.ndarray],
    unigrams: Broadcast | None,
) -> DataFrame:
    """Materialize each shard's discounted counts, totals and backoff weights, ordered by level.

    A backoff weight cannot be computed locally if its history is split across shards or depends on
    rare-word probabilities. Such weights are stored as NaN, with the shard's partial aggregates in
    `sums` and the rare next words in `rare`.
    """

    def compute_weights(shard: CountShard) -> dict:
        columns = []
        partial_sums = []
        rare_bigrams = [np.empty(0, np.int64)] * 2
        for depth, level in enumerate(shard.levels):
            words, history_indices = shard.history_words(depth), level.owners
            discounted = level.counts - discounts[depth].take(level.counts, mode="clip")
            total = np.bincount(history_indices, level.counts)
            discounted_sum = np.bincount(history_indices, discounted)
            is_split = layout.is_split(words[0])
            is_cross_shard, lower_order_sum, parent_total = (
                is_split.copy(),
                np.zeros(len(total)),
                1.0,
            )
            if unigrams and depth:
                lower_order_discounted, lower_order_totals, _ = columns[-3:]
                lower_order_sum = np.bincount(
                    history_indices, lower_order_discounted[shard.suffixes(depth)]
                )
                parent_total = lower_order_totals[level.parents]
            elif unigrams:
                next_words = shard.followers(0)
                is_rare = next_words >= FIRST_FINGERPRINT
                lower_order_sum = np.bincount(
                    history_indices,
                    unigrams.value.take(next_words, mode="clip") * ~is_rare,
                )
                is_cross_shard[history_indices[is_rare]] = True
                rare_bigrams = [
                    sequence_keys([words[0][history_indices[is_rare]]]),
                    next_words[is_rare],
                ]
            # If no count was discounted, add 1 to the total to reserve mass for unseen words.
            adjusted_total = total + (discounted_sum == total)
            backoff = _backoff_weight(
                discounted_sum, adjusted_total, lower_order_sum, parent_total
            )
            columns += [
                discounted,
                adjusted_total,
                np.where(is_cross_shard, np.nan, backoff),
            ]
            cross_shard_words = [column[is_cross_shard] for column in words]
            keys = sequence_keys(cross_shard_words), sequence_keys(
                cross_shard_words[:-1] or cross_shard_words
            )
            values = (
                np.full(len(total), depth),
                is_split,
                total,
                discounted_sum,
                lower_order_sum,
            )
            partial_sums.append([*keys, *(column[is_cross_shard] for column in values)])
        return {
            "packed": [pack_doubles(*columns)],
            "sums": _to_single_struct_list(
                concat_parts(partial_sums), list(_SUM_TYPES)
            ),
            "rare": _to_single_struct_list(rare_bigrams, ["history", "key"]),
        }

    def compute_partition_weights(batches: Batches) -> Results:
        for row in iter_rows(batches):
            yield {
                "shard": [row["shard"]],
                **compute_weights(CountShard.unpack(row["packed"])),
            }

    sum_fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _SUM_TYPES.items()
    )
    schema = (
        f"shard int, packed array<binary>, sums array<struct<{sum_fields}>>, "
        "rare array<struct<history: bigint, key: bigint>>"
    )
    return materialize(
        map_partitions(
            counts.select("shard", "packed"), compute_partition_weights, schema
        )
    )


def _compute_cross_shard_weights(
    weights: DataFrame, rare_word_probs: DataFrame, order: int
) -> DataFrame:
    """Merge per-shard partial sums into backoff weights: `key`, `home`, `total` and `value`."""
    rare_contributions = (
        weights.select(F.inline("rare"))
        .join(rare_word_probs, "key")
        .select(F.col("history").alias("key"), F.col("value").alias("lower"))
    )
    sums = materialize(
        weights.select("shard", F.inline("sums"))
        .withColumn("home", F.when(~F.col("is_split"), F.col("shard")))
        .unionByName(rare_contributions, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            *(F.max(name).alias(name) for name in ("parent", "depth", "home")),
            *(F.sum(name).alias(name) for name in ("total", "kept", "lower")),
        )
        .withColumn(
            "total", F.col("total") + (F.col("kept") == F.col("total")).cast("double")
        )
    )
    parent_totals = sums.filter(f"home IS NULL AND depth < {order - 2}").select(
        F.col("key").alias("parent"), F.col("total").alias("parent_total")
    )
    higher_order_sums = lookup_join(sums.filter("depth > 0"), parent_totals, ["parent"])
    histories = (
        sums.filter("depth = 0")
        .withColumn("parent_total", F.lit(1.0))
        .unionByName(higher_order_sums)
    )
    backoff = _backoff_weight(*map(F.col, ("kept", "total", "lower", "parent_total")))
    return histories.select("key", "home", "total", backoff.alias("value"))


def _backoff_weight(discounted_sum, total, lower_order_sum, parent_total):
    """Compute the backoff weight from NumPy arrays or Spark columns."""
    return (1 - discounted_sum / total) / (1 - lower_order_sum / parent_total)


def _to_single_struct_list(columns: list[np.ndarray], names: list[str]) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(columns, names)
    return pa.ListArray.from_arrays([0, len(structs)], structs)
