"""NumPy routines for scoring a batch of articles against a set of topics within a task."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from plumbline.operators.batch_scoring import flatten_string_lists
from plumbline.operators.topics.buckets import assign_buckets, get_probe_buckets

# Parallel arrays of article indices and topic indices.
Pairs = tuple[np.ndarray, np.ndarray]

# Well above the float32 rounding error of a cosine similarity.
_PREFILTER_TOLERANCE = 1e-3
# Sized so that a block of the similarity matrix fits in the CPU cache.
_BLOCK_ROWS, _BLOCK_TOPICS = 512, 1_024


def compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Return L2 norms, replacing zero with NaN so that dividing by it fails any threshold check."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.where(norms > 0, norms, np.nan)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return float32 unit vectors, leaving zero vectors unchanged."""
    return np.nan_to_num(vectors / compute_norms(vectors)[:, None]).astype(np.float32)


def prefilter_pairs(
    vectors: np.ndarray, topic_directions: np.ndarray, threshold: float
) -> Iterator[Pairs]:
    """Yield all pairs above the threshold, plus some just below it, in blocks of bounded size."""
    min_cosines = compute_min_cosines(compute_norms(vectors), threshold)
    return find_similar_pairs(normalize_vectors(vectors), topic_directions, min_cosines)


def compute_min_cosines(norms: np.ndarray, threshold: float) -> np.ndarray:
    """Convert the score threshold to a cosine cutoff for each norm, minus a small tolerance."""
    min_cosines = np.nan_to_num(threshold / norms, nan=threshold) - _PREFILTER_TOLERANCE
    return min_cosines.clip(-2, 2).astype(np.float32)


def find_similar_pairs(
    unit_vectors: np.ndarray, topic_directions: np.ndarray, min_cosines: np.ndarray
) -> Iterator[Pairs]:
    """Yield pairs whose cosine similarity exceeds their row's cutoff, in blocks of bounded size."""
    for topic_offset in range(0, max(len(topic_directions), 1), _BLOCK_TOPICS):
        topic_block = topic_directions[topic_offset : topic_offset + _BLOCK_TOPICS]
        for row_offset in range(0, len(unit_vectors), _BLOCK_ROWS):
            block = slice(row_offset, row_offset + _BLOCK_ROWS)
            is_similar = unit_vectors[block] @ topic_block.T > min_cosines[block, None]
            rows, topics = np.divmod(np.flatnonzero(is_similar), len(topic_block))
            yield rows + row_offset, topics + topic_offset


class TopicVectorIndex:
    """Vector index that finds an article's matching topics by probing only candidate buckets.

    A nonzero `miss_rate` also skips buckets that are unlikely to contain a match.
    """

    def __init__(self, sums: np.ndarray, bits: int = 0, miss_rate: float = 0.0):
        self._sums = sums
        self._norms = compute_norms(sums)
        self._directions = normalize_vectors(sums)
        self._bits, self._miss_rate = bits, miss_rate
        self._by_bucket = (
            _group_by_bucket(np.arange(len(sums)), assign_buckets(sums, bits))
            if bits
            else {}
        )

    def passing(
        self, vectors: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of (article indices, topic indices, scores) above the threshold."""
        for bucket_rows, bucket_topics in self.neighbourhoods(vectors, threshold):
            for rows, topics in prefilter_pairs(
                vectors[bucket_rows], self._directions[bucket_topics], threshold
            ):
                rows = bucket_rows[rows]
                topics = bucket_topics[topics]
                dot_products = np.einsum("ij,ij->i", vectors[rows], self._sums[topics])
                is_match = (scores := dot_products / self._norms[topics]) > threshold
                yield rows[is_match], topics[is_match], scores[is_match]

    def neighbourhoods(self, vectors: np.ndarray, threshold: float) -> Iterator[Pairs]:
        """Yield the article indices and topic indices to score against each other, per bucket."""
        if self._bits:
            probes = get_probe_buckets(
                vectors, self._bits, threshold / compute_norms(vectors), self._miss_rate
            )
            for bucket, rows in _group_by_bucket(*probes).items():
                if bucket in self._by_bucket:
                    yield rows, self._by_bucket[bucket]
        elif len(self._sums):
            yield np.arange(len(vectors)), np.arange(len(self._sums))


class TopicWordIndex:
    """Inverted index from words to topics, stored as sorted keys `word code * n_topics + topic`."""

    def __init__(self, words: pa.ChunkedArray):
        topics, flat_words = flatten_string_lists(words.combine_chunks())
        self._n_topics = len(words)
        self._names = pd.Index(flat_words.dictionary.to_pandas())
        self._keys = np.sort(
            flat_words.indices.to_numpy().astype(np.int64) * self._n_topics + topics
        )

    def encode(self, words: pa.ListArray) -> Pairs:
        """Return (article indices, word codes) in article order, dropping unindexed words."""
        rows, flat_words = flatten_string_lists(words)
        codes = self._names.get_indexer(flat_words.dictionary.to_pandas())[
            flat_words.indices.to_numpy()
        ]
        return rows[codes >= 0], codes[codes >= 0]

    def shared(
        self, encoded: Pairs, rows: np.ndarray, topics: np.ndarray
    ) -> np.ndarray:
        """Count the shared words for each given (article, topic) pair."""
        word_rows, codes = encoded
        pair_indices, word_indices = _expand_ranges(
            np.searchsorted(word_rows, rows), np.searchsorted(word_rows, rows + 1)
        )
        lookup_keys = codes[word_indices] * self._n_topics + topics[pair_indices]
        found = (
            self._keys.take(np.searchsorted(self._keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.bincount(pair_indices[found], minlength=len(rows))

    def shared_with_all(self, encoded: Pairs, block: slice) -> np.ndarray:
        """Return a matrix of shared word counts between a block of articles and every topic."""
        word_slice = slice(*np.searchsorted(encoded[0], [block.start, block.stop]))
        word_rows = encoded[0][word_slice] - block.start
        start_keys = encoded[1][word_slice] * self._n_topics
        bounds = np.searchsorted(self._keys, [start_keys, start_keys + self._n_topics])
        word_indices, key_indices = _expand_ranges(*bounds)
        flat_indices = (word_rows * self._n_topics - start_keys)[
            word_indices
        ] + self._keys[key_indices]
        shape = (block.stop - block.start, self._n_topics)
        return np.bincount(flat_indices, minlength=math.prod(shape)).reshape(shape)


def argmin_per_row(rows: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Return the index of each row's first pair when sorted ascending by the `order` arrays."""
    sorted_indices = np.lexsort((*reversed(order), rows))
    return sorted_indices[np.diff(rows[sorted_indices], prepend=-1) != 0]


def _expand_ranges(starts: np.ndarray, stops: np.ndarray) -> Pairs:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - sizes.cumsum())[range_indices],
    )


def _group_by_bucket(indices: np.ndarray, buckets: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    return dict(zip(bucket_ids.tolist(), np.split(indices[order], starts[1:])))
