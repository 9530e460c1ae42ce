"""Score documents by joining their n-grams with the shards of a model."""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    Batches,
    Results,
    iter_group_slices,
    coalesce_parts,
    lean_steps,
    map_groups,
    map_partitions,
)
from plumbline.llm.ngrams.estimation import NgramModel
from plumbline.llm.ngrams.packs import (
    map_shards,
    pack,
    pack_doubles,
    unpack,
    unpack_doubles,
)
from plumbline.llm.ngrams.shards import (
    CountShard,
    ShardLayout,
    Windows,
    find_key_indices,
    sequence_keys,
)
from plumbline.llm.ngrams.vocabulary import FIRST_FINGERPRINT, unpack_token_blocks
from plumbline.operators.joins import lookup_join
from plumbline.runtime.limits import get_shuffle_partitions
from plumbline.runtime.scratch import materialize, materialize_and_clean_up

_MAX_COPY_TOKENS = 1 << 24
_LOOKUP_TOKENS = 1 << 17


class _RowKind(IntEnum):
    """The payload type of a packed row, numbered in the order a task receives them."""

    COUNTS = 0
    WEIGHTS = 1
    LOOSE = 2
    WINDOWS = 3


def log_probabilities(model: NgramModel, blocks: DataFrame, n_waves: int) -> DataFrame:
    """Return `doc_id` and log10 probability `score` for documents encoded with the model.

    Each token is shuffled, with its history, to the shard that holds its n-gram. To handle skew, a
    shard that receives more than twice the average load is replicated and its tokens are divided
    among the replicas. Shards are processed in `n_waves` passes to reduce peak shuffle storage.
    """

    def score() -> DataFrame:
        replica_counts, cross_shard_entries = _plan_shard_replication(model, blocks)
        tables = {
            _RowKind.COUNTS: model.counts,
            _RowKind.WEIGHTS: model.weights,
            _RowKind.LOOSE: cross_shard_entries,
        }
        shards = reduce(
            DataFrame.union, (_tag_with_kind(df, kind) for kind, df in tables.items())
        )
        wave_scores = [
            _score_wave(model, shards, replica_counts, blocks, wave, n_waves)
            for wave in range(n_waves)
        ]
        return _sum_scores_by_document(reduce(DataFrame.union, wave_scores))

    with lean_steps(blocks.sparkSession):
        return materialize_and_clean_up(score)


@dataclass
class _ShardModel:
    """The model state needed to compute token probabilities for one shard."""

    layout: ShardLayout
    interpolated: bool
    unigrams: Broadcast
    counts: CountShard
    weights: list[np.ndarray]
    loose: list[np.ndarray]

    def probabilities(self, windows: Windows) -> np.ndarray:
        return self._back_off(windows, self.counts.locate(windows))

    def _back_off(
        self, windows: Windows, level_indices: list[tuple[np.ndarray, ...]]
    ) -> np.ndarray:
        """Compute each token's probability given its history by recursing on the lower order."""
        word, *history = windows
        if not history:
            return self._unigram_probabilities(word)
        lower_order_probs = self._back_off(windows[:-1], level_indices[:-1])
        history_indices, ngram_indices = level_indices[-1]
        discounted, totals, backoffs = self.weights[
            3 * (len(history) - 1) : 3 * len(history)
        ]
        total = _take_or_default(totals, history_indices, 1)
        backoff = _take_or_default(backoffs, history_indices, 1)
        cross_shard_indices = np.flatnonzero(
            self.layout.is_split(history[0]) | np.isnan(backoff)
        )
        keys = sequence_keys([words[cross_shard_indices] for words in history])
        total[cross_shard_indices], backoff[cross_shard_indices] = self._look_up(
            keys, 1
        )
        ngram_probs = _take_or_default(discounted, ngram_indices, 0) / total
        backoff_probs = backoff * lower_order_probs
        return (
            ngram_probs + backoff_probs
            if self.interpolated
            else np.where(ngram_indices >= 0, ngram_probs, backoff_probs)
        )

    def _unigram_probabilities(self, words: np.ndarray) -> np.ndarray:
        probs_by_rank = self.unigrams.value
        probs = probs_by_rank.take(words, mode="clip")
        rare_indices = np.flatnonzero(words >= FIRST_FINGERPRINT)
        _, probs[rare_indices] = self._look_up(words[rare_indices], probs_by_rank[-1])
        return probs

    def _look_up(
        self, query_keys: np.ndarray, default: float
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, totals, values = self.loose
        indices = find_key_indices(keys.view(np.int64), query_keys)
        return _take_or_default(totals, indices, 1), _take_or_default(
            values, indices, default
        )


def _plan_shard_replication(
    model: NgramModel, blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each shard's replica count (`copies`) and the cross-shard entries it needs."""
    layout = model.layout

    def list_shard_requests(batches: Batches) -> Results:
        for tokens in unpack_token_blocks(batches):
            word, *history = windows = layout.windows(tokens.codes)
            is_rare, is_split = word >= FIRST_FINGERPRINT, layout.is_split(history[0])
            requests = []
            for shard, rows in layout.by_shard(windows):
                split_history = [words[rows[is_split[rows]]] for words in history]
                keys = [
                    sequence_keys(split_history[:n_words])
                    for n_words in range(1, layout.order)
                ]
                keys.append(word[rows[is_rare[rows]]])
                requests.append((shard, len(rows), pd.unique(np.concatenate(keys))))
            yield dict(zip(("shard", "n_tokens", "keys"), zip(*requests)))

    def pack_entries(block: pa.RecordBatch) -> Results:
        shards, *columns = (column.to_numpy() for column in block.columns)
        for rows in iter_group_slices(shards):
            key_order = rows.start + np.argsort(columns[0][rows])
            packed = pack_doubles(*(column[key_order] for column in columns))
            yield {"shard": shards[rows][:1], "packed": [packed]}

    schema = "shard int, n_tokens bigint, keys array<bigint>"
    requests = materialize(map_partitions(blocks, list_shard_requests, schema))
    n_tasks = max(layout.n_shards, get_shuffle_partitions(blocks.sparkSession))
    n_tokens = requests.agg(F.sum("n_tokens")).first()[0] or 0
    tokens_per_replica = min(_MAX_COPY_TOKENS, 2 * (1 + n_tokens // n_tasks))
    replica_counts = requests.groupBy("shard").agg(
        F.ceil(F.sum("n_tokens") / tokens_per_replica).alias("copies")
    )
    requested_keys = (
        requests.select("shard", F.explode("keys").alias("key"))
        .repartition("key")
        .distinct()
    )
    columns = ["key", F.coalesce("total", F.lit(1.0)).alias("total"), "value"]
    entries = requested_keys.join(model.loose.where("home IS NULL"), "key").select(
        "shard", *columns
    )
    entries = entries.union(
        model.loose.where("home IS NOT NULL").select("home", *columns)
    )
    cross_shard_entries = map_groups(
        entries, "shard", pack_entries, "shard int, packed array<binary>"
    )
    return materialize(replica_counts), materialize(cross_shard_entries)


def _score_wave(
    model: NgramModel,
    shards: DataFrame,
    replica_counts: DataFrame,
    blocks: DataFrame,
    wave: int,
    n_waves: int,
) -> DataFrame:
    """Materialize each document's partial score from the shards in one wave."""
    layout = model.layout
    interpolated = model.interpolated
    unigrams = model.unigrams

    def pack_windows(batches: Batches) -> Results:
        for tokens in unpack_token_blocks(batches):
            columns = [
                *layout.windows(tokens.codes),
                np.repeat(tokens.doc_ids, tokens.sizes),
            ]
            packs = {
                shard: pack(*(column[rows] for column in columns))
                for shard, rows in layout.by_shard(columns)
                if shard % n_waves == wave
            }
            block_ids = [tokens.doc_ids[0]] * len(packs)
            yield {
                "shard": list(packs),
                "packed": list(packs.values()),
                "block": block_ids,
            }

    def score_shard(_: int, rows: Iterator[dict]) -> Results:
        empty = np.empty(0, np.int64)
        counts = CountShard.of([empty] * layout.order, empty)
        weights = [np.empty(0)] * 3 * layout.order
        cross_shard_entries = [np.empty(0)] * 3
        for kind, group in groupby(rows, itemgetter("kind")):
            packs = map(itemgetter("packed"), group)
            if kind == _RowKind.COUNTS:
                counts = CountShard.unpack(next(packs))
            elif kind == _RowKind.WEIGHTS:
                weights = unpack_doubles(next(packs))
            elif kind == _RowKind.LOOSE:
                cross_shard_entries = unpack_doubles(next(packs))
            else:
                shard_model = _ShardModel(
                    layout, interpolated, unigrams, counts, weights, cross_shard_entries
                )
                for *windows, doc_ids in coalesce_parts(
                    map(unpack, packs), _LOOKUP_TOKENS
                ):
                    doc_starts = np.flatnonzero(
                        np.append(True, doc_ids[1:] != doc_ids[:-1])
                    )
                    scores = np.add.reduceat(
                        np.log10(shard_model.probabilities(windows)), doc_starts
                    )
                    yield {"doc_id": doc_ids[doc_starts], "score": scores}

    packed_windows = map_partitions(
        blocks, pack_windows, "shard int, packed array<binary>, block bigint"
    )
    rows = packed_windows.withColumn("kind", F.lit(_RowKind.WINDOWS.value)).unionByName(
        shards.where(F.col("shard") % n_waves == wave), allowMissingColumns=True
    )
    all_replicas = F.sequence(F.lit(0), F.col("copies") - 1)
    assigned_replica = F.array(F.pmod(F.xxhash64("block"), "copies"))
    replica_id = F.explode(
        F.when(F.col("block").isNull(), all_replicas).otherwise(assigned_replica)
    )
    salted_rows = lookup_join(rows, replica_counts, ["shard"]).withColumn(
        "copy", replica_id
    )
    partition_key = F.expr(f"shard div {n_waves}") + F.col("copy") * (
        layout.n_shards // n_waves + 1
    )
    scores = map_shards(
        salted_rows, score_shard, "doc_id bigint, score double", partition_key, ["kind"]
    )
    return materialize(_sum_scores_by_document(scores))


def _tag_with_kind(df: DataFrame, kind: _RowKind) -> DataFrame:
    return df.select("shard", "packed", F.lit(kind.value).alias("kind"))


def _sum_scores_by_document(scores: DataFrame) -> DataFrame:
    return scores.groupBy("doc_id").agg(F.sum("score").alias("score"))


def _take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float
) -> np.ndarray:
    """Return `values` at `indices`, using `default` where the index is -1."""
    return np.where(
        indices >= 0, values[indices] if len(values) else 0.0, float(default)
    )
