"""Compute sharded n-gram counts for a corpus."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    Batches,
    Results,
    coalesce_parts,
    concat_parts,
    map_partitions,
)
from plumbline.llm.ngrams.packs import iter_rows, map_shards, pack, unpack
from plumbline.llm.ngrams.shards import CountShard, ShardLayout, Windows, sequence_keys
from plumbline.llm.ngrams.smoothing import SPECTRUM_SIZE
from plumbline.runtime.scratch import materialize

_MERGE_ROWS = 1 << 21


def count_ngrams(texts: DataFrame, layout: ShardLayout, by_context: bool) -> DataFrame:
    """Materialize one row per `shard` with its `packed` counts and their per-level `spectrum`.

    With `by_context`, lower orders use continuation counts (distinct preceding words), except at
    the start of a text, where there are none. Counts are aggregated per block before the shuffle.
    """

    def count_blocks(batches: Batches) -> Results:
        for tokens in layout.codes.token_blocks(batches):
            windows = layout.windows(tokens.codes)
            packed_by_shard = {
                shard: pack(
                    *_sum_window_counts([words[rows] for words in windows], None)
                )
                for shard, rows in layout.by_shard(windows)
            }
            yield {
                "shard": list(packed_by_shard),
                "packed": list(packed_by_shard.values()),
            }

    def merge_counts(shard_id: int, rows: Iterator[dict]) -> Results:
        parts = coalesce_parts((unpack(row["packed"]) for row in rows), _MERGE_ROWS)
        *windows, counts = next(parts)
        for part in parts:
            *windows, counts = concat_parts([_sum_window_counts(windows, counts), part])
        shard = CountShard.of(windows, counts)
        if by_context:
            for depth, level in enumerate(shard.levels[:-1]):
                has_context = (shard.history_words(depth)[-1] != layout.codes.boundary)[
                    level.owners
                ]
                np.copyto(
                    level.counts,
                    np.bincount(shard.suffixes(depth + 1)),
                    where=has_context,
                )
        spectra = [
            np.bincount(counts[counts < SPECTRUM_SIZE], minlength=SPECTRUM_SIZE)
            for _, _, counts in shard.levels
        ]
        yield {
            "shard": [shard_id],
            "packed": [shard.pack()],
            "spectrum": [np.concatenate(spectra)],
        }

    schema = "shard int, packed array<binary>"
    partial_counts = map_partitions(texts, count_blocks, schema)
    return materialize(
        map_shards(partial_counts, merge_counts, f"{schema}, spectrum array<bigint>")
    )


def aggregate_spectra(counts: DataFrame, order: int) -> list[list[int]]:
    """Return each level's count-of-counts below `SPECTRUM_SIZE`, summed over all shards."""
    totals = dict(
        counts.select(F.posexplode("spectrum")).groupBy("pos").sum("col").collect()
    )
    return [
        [totals.get(depth * SPECTRUM_SIZE + count, 0) for count in range(SPECTRUM_SIZE)]
        for depth in range(order - 1)
    ]


def continuation_counts(counts: DataFrame) -> DataFrame:
    """Return each `word` code with the `count` of distinct words that precede it."""

    def count_followers(batches: Batches) -> Results:
        followers = (
            [CountShard.unpack(row["packed"]).followers(0)]
            for row in iter_rows(batches)
        )
        for (words,) in coalesce_parts(followers, _MERGE_ROWS):
            yield dict(zip(("word", "count"), np.unique(words, return_counts=True)))

    partial_counts = map_partitions(
        counts.select("packed"), count_followers, "word bigint, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _sum_window_counts(windows: Windows, counts: np.ndarray | None) -> list[np.ndarray]:
    """Return the columns of the distinct windows, followed by their summed counts."""
    group_ids, unique_keys = pd.factorize(sequence_keys(windows))
    indices = np.empty(len(unique_keys), np.int64)
    indices[group_ids] = np.arange(len(group_ids))
    return [
        *(words[indices] for words in windows),
        np.bincount(group_ids, counts).astype(np.int64),
    ]
