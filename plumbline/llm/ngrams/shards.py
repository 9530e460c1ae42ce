"""Shard assignment for n-grams, and the per-shard count table.

*Windows* are parallel columns of word codes: each token, then its predecessors, most recent first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd

from plumbline.llm.batches import iter_group_slices
from plumbline.llm.ngrams.packs import pack, unpack
from plumbline.llm.ngrams.vocabulary import FIRST_FINGERPRINT, MAX_FREQUENT, WordCodes
from plumbline.llm.words import extend_hashes, mix64
from plumbline.operators.batch_scoring import iter_row_blocks

Windows = Sequence[np.ndarray]

_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1
# Shard-local IDs for rare words start here; the preceding ID marks words missing from the shard.
_FIRST_RARE = MAX_FREQUENT + 2
_TEMPORARY_COLUMNS = 16


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning of all tokens by word rank into equal shards of `shard_tokens` tokens.

    A word is assigned to the shard where its token range starts. A word frequent enough to fill a
    shard is *split* across all shards its range overlaps. Rare words are hash-partitioned across
    the last shards.
    """

    codes: WordCodes
    order: int
    n_shards: int
    shard_tokens: int

    def windows(self, tokens: np.ndarray) -> Windows:
        columns = [tokens, np.roll(tokens, 1)]
        while len(columns) < self.order:
            last_column = columns[-1]
            columns.append(
                np.where(
                    last_column == self.codes.boundary,
                    last_column,
                    np.roll(last_column, 1),
                )
            )
        return columns

    def is_split(self, previous: np.ndarray) -> np.ndarray:
        return self.codes.counts(previous) >= self.shard_tokens

    def by_shard(self, windows: Windows) -> Iterator[tuple[int, np.ndarray]]:
        """Group windows by shard, yielding each non-empty shard's ID and ascending row indices."""
        word, previous = windows[:2]
        shards = np.empty(len(word), np.min_scalar_type(self.n_shards))
        for block in iter_row_blocks(len(word), _TEMPORARY_COLUMNS):
            shards[block] = (
                self._positions(word[block], previous[block]) // self.shard_tokens
            )
        order = np.argsort(shards, kind="stable")
        return (
            (int(shards[order[group.start]]), order[group])
            for group in iter_group_slices(shards[order])
        )

    def _positions(self, word: np.ndarray, previous: np.ndarray) -> np.ndarray:
        positions, n_tokens = self.codes.token_ranges(previous)
        is_rare = previous >= FIRST_FINGERPRINT
        hashed_rows = np.flatnonzero(is_rare | self.is_split(previous))
        hash_keys = np.where(
            is_rare[hashed_rows], previous[hashed_rows], word[hashed_rows]
        )
        positions[hashed_rows] += (
            mix64(hash_keys).view(np.int64) % n_tokens[hashed_rows]
        )
        return positions


class NgramLevel(NamedTuple):
    """The n-grams of one order. Keys are sorted and hold an index (high 32 bits) and a word (low).

    A history key extends the parent history at that index with an earlier word. An n-gram key
    extends the history at that index with the next word.
    """

    histories: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    @property
    def parents(self) -> np.ndarray:
        return self.histories >> _WORD_BITS

    @property
    def owners(self) -> np.ndarray:
        return self.grams >> _WORD_BITS


@dataclass(frozen=True)
class CountShard:
    """The n-gram counts of one shard as a trie, with one level per order starting at bigrams."""

    rare: np.ndarray
    levels: list[NgramLevel]

    @classmethod
    def of(cls, windows: Windows, counts: np.ndarray) -> "CountShard":
        rare_codes = np.concatenate(
            [codes[codes >= FIRST_FINGERPRINT] for codes in windows]
        )
        shard = cls(np.sort(pd.unique(rare_codes)), [])
        word, *history_columns = map(shard._numbers, windows)
        history_indices = 0
        for column in history_columns:
            histories, history_indices = np.unique(
                history_indices << _WORD_BITS | column, return_inverse=True
            )
            ngrams, ngram_indices = np.unique(
                history_indices << _WORD_BITS | word, return_inverse=True
            )
            shard.levels.append(
                NgramLevel(
                    histories,
                    ngrams,
                    np.bincount(ngram_indices, counts).astype(np.int64),
                )
            )
        return shard

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> "CountShard":
        def decode_keys(deltas: np.ndarray, words: np.ndarray) -> np.ndarray:
            words |= np.cumsum(deltas) << _WORD_BITS
            return words

        rare_codes, *columns = unpack(packed)
        parts = (columns[start : start + 5] for start in range(0, len(columns), 5))
        return cls(
            rare_codes,
            [
                NgramLevel(decode_keys(*part[:2]), decode_keys(*part[2:4]), part[4])
                for part in parts
            ],
        )

    def pack(self) -> list[bytes]:
        columns = [self.rare]
        for histories, ngrams, counts in self.levels:
            for keys in (histories, ngrams):
                columns += [np.diff(keys >> _WORD_BITS, prepend=0), keys & _WORD_MASK]
            columns.append(counts)
        return pack(*columns)

    def locate(self, windows: Windows) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each window's history index and n-gram index per level, or -1 if unseen."""
        word, *history_columns = map(self._numbers, windows)
        history_indices, level_indices = 0, []
        for level, column in zip(self.levels, history_columns):
            history_indices = find_key_indices(
                level.histories, history_indices << _WORD_BITS | column
            )
            level_indices.append(
                (
                    history_indices,
                    find_key_indices(level.grams, history_indices << _WORD_BITS | word),
                )
            )
        return level_indices

    def suffixes(self, depth: int) -> np.ndarray:
        """Return the index of each n-gram's suffix (first word dropped) in the previous level."""
        level = self.levels[depth]
        suffix_keys = (
            level.parents[level.owners] << _WORD_BITS | level.grams & _WORD_MASK
        )
        return find_key_indices(self.levels[depth - 1].grams, suffix_keys)

    def followers(self, depth: int) -> np.ndarray:
        """Return the code of the last word of each n-gram in a level."""
        return self._codes(self.levels[depth].grams)

    def history_words(self, depth: int) -> Windows:
        """Return the word codes of each history in a level, most recent word first."""
        level = self.levels[depth]
        parent_words = (
            [words[level.parents] for words in self.history_words(depth - 1)]
            if depth
            else []
        )
        return [*parent_words, self._codes(level.histories)]

    def _numbers(self, codes: np.ndarray) -> np.ndarray:
        local_ids = codes.copy()
        rare_indices = np.flatnonzero(codes >= FIRST_FINGERPRINT)
        local_ids[rare_indices] = _FIRST_RARE + find_key_indices(
            self.rare, codes[rare_indices]
        )
        return local_ids

    def _codes(self, keys: np.ndarray) -> np.ndarray:
        codes = keys & _WORD_MASK
        rare_indices = np.flatnonzero(codes >= _FIRST_RARE)
        codes[rare_indices] = self.rare[codes[rare_indices] - _FIRST_RARE]
        return codes


def find_key_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `keys` (sorted ascending), or -1 if missing."""
    indices = np.full(len(query_keys), -1)
    if len(keys):
        # Searching in sorted order is several times faster than random access.
        order = np.argsort(query_keys)
        insertion_points = np.searchsorted(keys, query_keys := query_keys[order])
        indices[order] = np.where(
            keys.take(insertion_points, mode="clip") == query_keys, insertion_points, -1
        )
    return indices


def sequence_keys(words: Windows) -> np.ndarray:
    """Hash each sequence of word codes to a 64-bit key that is consistent across shards."""
    return reduce(extend_hashes, words[1:], mix64(words[0])).view(np.int64)
