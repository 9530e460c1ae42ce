"""Count the tokens in a corpus and encode texts as integer codes.

A text is tokenized into its words, with A-Z lowercased, followed by one end token. Tokens are
identified by 62-bit fingerprints. A bounded number of the most frequent tokens are encoded by rank,
which is compact and indexes broadcast arrays. A *rare* token is encoded as its fingerprint.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    Batches,
    Results,
    coalesce_parts,
    lean_steps,
    map_partitions,
    iter_text_blocks,
)
from plumbline.llm.ngrams.packs import iter_rows, pack, unpack
from plumbline.llm.words import word_hashes
from plumbline.operators.batch_scoring import to_lists
from plumbline.runtime.limits import get_max_broadcast_bytes
from plumbline.runtime.scratch import materialize

MAX_FREQUENT = 1 << 20
FIRST_FINGERPRINT = END = 1 << 62
RANK_ORDER = [("count", "descending"), ("word", "ascending")]

_BYTES_PER_FREQUENT_WORD = 128
_BLOCK_TOKENS = 1 << 20


class TokenBlock(NamedTuple):
    """The token codes of a block of complete documents, with each document's token count."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class WordCodes:
    """A broadcast lookup table of frequent words and their counts, for use on executors.

    The last element of each rank-indexed array is the default for all other words. If the
    vocabulary has no rare words, unknown words are encoded as that last index, since they need no
    lookup. `boundary` is the end token's code, which also pads the history at the start of a text.
    """

    frequent: Broadcast
    has_rare_words: bool
    boundary: int

    @classmethod
    def of(
        cls, spark: SparkSession, ranked_words: pa.Table, spectrum: dict[int, int]
    ) -> "WordCodes":
        """Broadcast the frequent words, given as fingerprints and counts in `RANK_ORDER`."""
        n_tokens = sum(count * n_words for count, n_words in spectrum.items())
        token_offsets = np.concatenate(
            [[0], np.cumsum(ranked_words["count"]), [n_tokens]]
        )
        frequent = (
            pd.Index(ranked_words["word"].to_numpy()),
            np.append(ranked_words["count"], 0),
            token_offsets,
        )
        has_rare_words = len(ranked_words) < sum(spectrum.values())
        if (boundary := ranked_words["word"].index(END).as_py()) < 0:
            boundary = END if has_rare_words else len(ranked_words)
        return cls(spark.sparkContext.broadcast(frequent), has_rare_words, boundary)

    def encode(self, fingerprints: np.ndarray) -> np.ndarray:
        index, _, _ = self.frequent.value
        ranks = index.get_indexer(fingerprints)
        return np.where(
            ranks >= 0, ranks, fingerprints if self.has_rare_words else len(index)
        )

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each frequent word, and 0 for all other words."""
        _, counts, _ = self.frequent.value
        return counts.take(codes, mode="clip")

    def token_ranges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each word's range in the rank-sorted tokens.

        All rare words share a single range.
        """
        _, _, token_offsets = self.frequent.value
        starts = token_offsets[:-1].take(codes, mode="clip")
        return starts, token_offsets[1:].take(codes, mode="clip") - starts

    def token_blocks(self, batches: Batches) -> Iterator[TokenBlock]:
        def encode_block(block: pa.RecordBatch) -> TokenBlock:
            sizes, fingerprints = tokenize(block["text"])
            return TokenBlock(
                block["doc_id"].to_numpy(), sizes, self.encode(fingerprints)
            )

        return map(
            TokenBlock._make,
            coalesce_parts(map(encode_block, iter_text_blocks(batches)), _BLOCK_TOKENS),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The word counts and codes of a corpus.

    `counts` holds each `word` code and its `count`. `spectrum` maps each count to the number of
    words with that count.
    """

    counts: DataFrame
    spectrum: dict[int, int]
    codes: WordCodes

    @property
    def n_tokens(self) -> int:
        return sum(count * n_words for count, n_words in self.spectrum.items())

    def encode(self, texts: DataFrame) -> DataFrame:
        """Encode and materialize `texts`, one row per document block, for `unpack_token_blocks`."""
        codes = self.codes

        def encode_texts(batches: Batches) -> Results:
            return (
                {"packed": [pack(*tokens)]} for tokens in codes.token_blocks(batches)
            )

        with lean_steps(texts.sparkSession):
            return materialize(
                map_partitions(texts, encode_texts, "packed array<binary>")
            )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each text and a flat array of all token fingerprints."""
    hashes, n_words = word_hashes(texts)
    fingerprints = (hashes >> 2).view(np.int64) | FIRST_FINGERPRINT
    return n_words + 1, np.insert(fingerprints, np.cumsum(n_words), END)


def unpack_token_blocks(batches: Batches) -> Iterator[TokenBlock]:
    return (TokenBlock(*unpack(row["packed"])) for row in iter_rows(batches))


def count_words(texts: DataFrame) -> Vocabulary:
    """Build a vocabulary by counting the tokens in `texts`."""

    def count_tokens(batches: Batches) -> Results:
        blocks = (tokenize(block["text"]) for block in iter_text_blocks(batches))
        for _, fingerprints in coalesce_parts(blocks, 3 * _BLOCK_TOKENS):
            yield dict(
                zip(("word", "count"), np.unique(fingerprints, return_counts=True))
            )

    def encode_words(batches: Batches) -> Results:
        for batch in batches:
            yield {
                "word": codes.encode(batch["word"].to_numpy()),
                "count": batch["count"],
            }

    schema = "word bigint, count bigint"
    partial_counts = map_partitions(texts.select("text"), count_tokens, schema)
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    spectrum = count_spectrum(counts)
    codes = _broadcast_frequent_words(counts, spectrum)
    return Vocabulary(
        materialize(map_partitions(counts, encode_words, schema)), spectrum, codes
    )


def count_spectrum(counts: DataFrame) -> dict[int, int]:
    """Return the number of words per count. N tokens yield at most sqrt(2 N) distinct counts."""
    return dict(counts.groupBy("count").agg(F.count("*")).collect())


def score_with_additive_smoothing(
    vocabulary: Vocabulary, blocks: DataFrame, pseudo_count: float
) -> DataFrame:
    """Score encoded documents with a unigram model, adding `pseudo_count` to every count.

    Returns `doc_id`, `n_tokens`, `n_known` and the log10 probability `base_score`. All
    out-of-vocabulary words are treated as one extra vocabulary entry.
    """
    codes = vocabulary.codes

    def score_frequent_words(batches: Batches) -> Results:
        for doc_ids, sizes, tokens in unpack_token_blocks(batches):
            doc_indices = np.repeat(np.arange(len(sizes)), sizes)
            counts = codes.counts(tokens)
            is_rare = tokens >= FIRST_FINGERPRINT
            yield {
                "doc_id": doc_ids,
                "n_tokens": sizes,
                "n_known": np.bincount(doc_indices, counts > 0).astype(np.int64),
                "gain": np.bincount(doc_indices, np.log10(1 + counts / pseudo_count)),
                "rare": to_lists(doc_indices[is_rare], tokens[is_rare], len(sizes)),
            }

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, gain double, rare array<bigint>"
    with lean_steps(blocks.sparkSession):
        frequent_scores = materialize(
            map_partitions(blocks, score_frequent_words, schema)
        )
    rare_scores = (
        frequent_scores.select("doc_id", F.explode("rare").alias("word"))
        .join(vocabulary.counts, "word")
        .select(
            "doc_id", F.lit(0), F.lit(1), F.log10(1 + F.col("count") / pseudo_count)
        )
    )
    n_words = sum(vocabulary.spectrum.values())
    unknown_log_prob = -math.log10(vocabulary.n_tokens / pseudo_count + n_words + 1)
    return (
        frequent_scores.drop("rare")
        .union(rare_scores)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("gain") + F.sum("n_tokens") * unknown_log_prob).alias("base_score"),
        )
    )


def _broadcast_frequent_words(counts: DataFrame, spectrum: dict[int, int]) -> WordCodes:
    """Broadcast the frequent words, using the lowest count threshold that fits the size limit."""
    spark = counts.sparkSession
    remaining_capacity = min(
        MAX_FREQUENT, get_max_broadcast_bytes(spark) // _BYTES_PER_FREQUENT_WORD
    )
    max_rare_count = 0
    for count in sorted(spectrum, reverse=True):
        remaining_capacity -= spectrum[count]
        if remaining_capacity < 0:
            max_rare_count = count
            break
    frequent_words = counts.where(F.col("count") > max_rare_count).toArrow()
    return WordCodes.of(spark, frequent_words.sort_by(RANK_ORDER), spectrum)
