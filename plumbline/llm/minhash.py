"""Shingle sets, b-bit MinHash signatures and multi-index hashing.

A signature has one b-bit symbol per hash function (Li and Koenig, 2010). Signatures are compared by
Hamming distance: the number of symbols in which they differ.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from plumbline.llm.words import extend_hashes, mix64, word_hashes
from plumbline.operators.batch_scoring import iter_row_blocks

N_SYMBOLS = 120
SYMBOL_BITS = 8

_MULTIPLIERS = mix64(np.arange(N_SYMBOLS)).astype(np.uint32)[:, None] | 1


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing (Norouzi et al., 2012): any two signatures within `radius` share a key.

    A signature is split into enough chunks that, by the pigeonhole principle, one has at most
    `chunk_errors` mismatches. Each way of omitting that many symbols from a chunk produces a key.
    """

    radius: int
    chunk_errors: int = 1

    @property
    def masks(self) -> list[tuple[int, ...]]:
        chunks = np.array_split(
            range(N_SYMBOLS), self.radius // (self.chunk_errors + 1) + 1
        )
        return [
            mask
            for chunk in chunks
            for mask in combinations(chunk, max(0, len(chunk) - self.chunk_errors))
        ]

    def keys(self, signatures: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the keys of all signatures, one array per mask."""
        symbols = signatures.T.astype(np.uint64, order="C")
        for mask_index, mask in enumerate(self.masks):
            keys = np.full(len(signatures), mask_index + 1)
            for position in mask:
                keys = extend_hashes(keys, symbols[position])
            yield keys.view(np.int64)


def distance_limit(similarity: float, deviations: float) -> int:
    """Return the mean signature distance at `similarity` plus `deviations` standard deviations."""
    p_diff = (1 - similarity) * (1 - 0.5**SYMBOL_BITS)
    return int(
        N_SYMBOLS * p_diff + deviations * math.sqrt(N_SYMBOLS * p_diff * (1 - p_diff))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A short text is one shingle."""
    words, n_words = word_hashes(texts)
    hashes_by_width = [words[:0], words]
    for offset in range(1, shingle_words):
        hashes_by_width.append(extend_hashes(hashes_by_width[-1][:-1], words[offset:]))
    for end, size in zip(np.cumsum(n_words).tolist(), n_words.tolist()):
        width = min(size, shingle_words)
        shingles = np.sort(hashes_by_width[width][end - size : end - width + 1])
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def signature(shingles: np.ndarray) -> np.ndarray:
    values = shingles.astype(np.uint32)
    min_hashes = np.full(N_SYMBOLS, np.iinfo(np.uint32).max, np.uint64)
    for block in iter_row_blocks(len(values), N_SYMBOLS):
        np.minimum(
            min_hashes, (_MULTIPLIERS * values[block]).min(axis=1), out=min_hashes
        )
    return (mix64(min_hashes) >> 64 - SYMBOL_BITS).astype(np.uint8)


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left[:, None] != right).view(np.uint64)).sum(
        axis=2, dtype=np.uint8
    )


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of the shingle sets."""
    sizes = list(map(len, sets))
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    shingle_ids = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for block in iter_row_blocks(np.count_nonzero(counts > 1), len(sets)):
        in_block = (block.start <= shingle_ids) & (shingle_ids < block.stop)
        incidence = np.zeros((len(sets), block.stop - block.start), np.float32)
        incidence[set_ids[in_block], shingle_ids[in_block] - block.start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
