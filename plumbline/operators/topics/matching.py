"""Match articles against a fixed set of topics.

An article can match a topic without sharing any words, so a keyword join cannot prune the search.
Instead, each batch of articles is multiplied by the topic matrix inside a task, and only pairs that
meet the threshold become rows. Small topic tables are broadcast; large ones are scored in tiles.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.vectors import norm
from plumbline.operators.batch_scoring import (
    Columns,
    Scorer,
    result_schema,
    iter_row_blocks,
    score_in_tiles,
    score_with_broadcast,
    to_matrix,
)
from plumbline.operators.joins import lookup_join
from plumbline.operators.topics import THRESHOLD
from plumbline.operators.topics.buckets import (
    compute_hash_bits,
    bucket_column,
    probe_column,
)
from plumbline.operators.topics.search import (
    TopicVectorIndex,
    TopicWordIndex,
    argmin_per_row,
    compute_norms,
)
from plumbline.runtime.limits import can_broadcast, get_shuffle_partitions
from plumbline.runtime.scratch import materialize


def keyword_overlap(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Return `(line_id, topic_id, n_shared)` for every pair with a word in common.

    Articles are repartitioned by id first, so the far more numerous pairs are aggregated within
    each partition and high-frequency words add no shuffle volume.
    """
    n_partitions = get_shuffle_partitions(articles.sparkSession)
    repartitioned = articles.select("line_id", "words").repartition(
        n_partitions, "line_id"
    )
    article_words = repartitioned.select(
        "line_id", F.explode_outer("words").alias("word")
    )
    topic_words = topics.select("topic_id", F.explode("words").alias("word"))
    return (
        lookup_join(article_words, topic_words, ["word"])
        .groupBy("line_id", "topic_id")
        .agg(F.count("*").cast("int").alias("n_shared"))
    )


def rank_topics(articles: DataFrame, topics: DataFrame, count: int = 5) -> DataFrame:
    """Return each article's top `count` topics by shared words (including zero), then `topic_id`."""
    articles = articles.select("line_id", "words")
    topics = topics.select("topic_id", "words")
    schema = result_schema(
        None, "line_id bigint, rank_no int, topic_id bigint, n_shared int"
    )
    factory = partial(_make_topic_ranker, count)
    if can_broadcast(topics):
        return score_with_broadcast(articles, topics, factory, schema)
    top_per_tile = score_in_tiles(
        articles, topics, factory, schema, ["line_id"], ["topic_id"]
    )
    window = Window.partitionBy("line_id").orderBy(F.desc("n_shared"), "topic_id")
    ranked = top_per_tile.withColumn("rank_no", F.row_number().over(window))
    return ranked.filter(F.col("rank_no") <= count)


def topic_score(
    articles: DataFrame, topics: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `(line_id, topic_id, score, cosine)` for every pair that meets the threshold."""
    articles = articles.select("line_id", "vec")
    topics = topics.select("topic_id", "sum_vec")
    schema = result_schema(
        None, "line_id bigint, topic_id bigint, score double, cosine double"
    )
    factory = partial(_make_pair_scorer, threshold)
    if can_broadcast(topics):
        return score_with_broadcast(articles, topics, factory, schema)
    return score_in_tiles(articles, topics, factory, schema, ["line_id"], ["topic_id"])


def match_topic(
    articles: DataFrame,
    topics: DataFrame,
    keep_cols: Sequence[str] = (),
    threshold: float = THRESHOLD,
    topic_key: Sequence[str] = ("topic_id",),
) -> DataFrame:
    """Return each article's `line_id`, `keep_cols`, best topic's key, `n_shared` and `score`.

    Topic columns are null if no topic meets the threshold. A lower `topic_key` means an older topic.
    """
    matcher = _Matcher(articles, topics, keep_cols, threshold, topic_key)
    return (
        matcher.by_broadcast() if can_broadcast(matcher.topics) else matcher.in_tiles()
    )


def match_topic_approx(
    articles: DataFrame,
    topics: DataFrame,
    keep_cols: Sequence[str] = (),
    threshold: float = THRESHOLD,
    miss_rate: float = 0.05,
    bucket_size: int | None = None,
) -> DataFrame:
    """Approximate `match_topic` by searching only the LSH buckets near each article.

    A topic that barely meets the threshold is missed with probability `miss_rate`, and closer ones
    less often. A vector with a larger norm matches at wider angles, so it probes more buckets. No
    pair is scored twice, and scores are exact, so a returned topic always meets the threshold. The
    default bucket size is about the square root of the topic count. Results are identical whether
    or not the topics are broadcast.
    """
    matcher = _Matcher(articles, topics, keep_cols, threshold, ["topic_id"])
    n_topics = topics.count()
    strategy = (
        matcher.by_broadcast if can_broadcast(matcher.topics) else matcher.in_tiles
    )
    return strategy(
        compute_hash_bits(n_topics, bucket_size or 1 + math.isqrt(n_topics)), miss_rate
    )


class _Matcher:
    """Broadcast and tiled strategies for matching articles to topics, with optional LSH."""

    def __init__(
        self,
        articles: DataFrame,
        topics: DataFrame,
        keep_cols: Sequence[str],
        threshold: float,
        key: Sequence[str],
    ):
        self.topics = topics.select(*key, "words", "sum_vec")
        self._articles = articles.select(
            *dict.fromkeys(["line_id", *keep_cols, "words", "vec"])
        )
        self._kept = ["line_id", *keep_cols]
        self._key = list(key)
        self._threshold = threshold
        self._factory = partial(_make_best_topic_scorer, self._key, threshold)
        self._found = (
            "".join(f"{name} bigint, " for name in key) + "n_shared int, score double"
        )

    def by_broadcast(self, bits: int = 0, miss_rate: float = 0.0) -> DataFrame:
        schema = result_schema(self._articles.select(*self._kept), self._found)
        factory = partial(self._factory, bits, miss_rate)
        return score_with_broadcast(self._articles, self.topics, factory, schema)

    def in_tiles(self, bits: int = 0, miss_rate: float = 0.0) -> DataFrame:
        articles = materialize(self._articles)
        probes = articles.select("line_id", "words", "vec")
        topics = self.topics
        if bits:
            min_cosine = F.try_divide(F.lit(self._threshold), norm("vec"))
            probe_buckets = probe_column("vec", F.lit(bits), min_cosine, miss_rate)
            probes = probes.withColumn("bucket", F.explode(probe_buckets))
            topics = topics.withColumn("bucket", bucket_column("sum_vec", F.lit(bits)))
        join_keys = ["bucket"] if bits else []
        schema = result_schema(articles.select("line_id"), self._found)
        factory = partial(self._factory, 0, 0.0)
        tile_matches = score_in_tiles(
            probes, topics, factory, schema, ["line_id"], self._key, join_keys
        )
        match_struct = F.struct(*self._key, "n_shared", "score")
        best_matches = (
            tile_matches.dropna(subset="score")
            .groupBy("line_id")
            .agg(
                F.min_by(match_struct, F.struct(-F.col("n_shared"), *self._key)).alias(
                    "best"
                )
            )
            .select("line_id", "best.*")
        )
        return articles.select(*self._kept).join(best_matches, "line_id", "left")


def _make_best_topic_scorer(
    key: list[str], threshold: float, bits: int, miss_rate: float, table: pa.Table
) -> Scorer:
    table = table.sort_by([(name, "ascending") for name in key])
    vector_index = TopicVectorIndex(to_matrix(table["sum_vec"]), bits, miss_rate)
    word_index = TopicWordIndex(table["words"])

    def match_batch(batch: pa.RecordBatch) -> Columns:
        vectors = to_matrix(batch["vec"])
        words = word_index.encode(batch["words"])
        best_topic = np.zeros(batch.num_rows, dtype=np.int64)
        best_overlap = np.full(batch.num_rows, -1, dtype=np.int32)
        best_score = np.zeros(batch.num_rows)
        for rows, topics, scores in vector_index.passing(vectors, threshold):
            overlap = word_index.shared(words, rows, topics)
            is_tie = overlap == best_overlap[rows]
            is_better = np.where(
                is_tie, topics < best_topic[rows], overlap > best_overlap[rows]
            )
            best_indices = argmin_per_row(rows, -overlap, topics)
            best_indices = best_indices[is_better[best_indices]]
            updated_rows = rows[best_indices]
            best_topic[updated_rows], best_overlap[updated_rows] = (
                topics[best_indices],
                overlap[best_indices],
            )
            best_score[updated_rows] = scores[best_indices]
        unmatched = best_overlap < 0
        topic_indices = pa.array(best_topic, mask=unmatched)
        return {
            **{name: table[name].combine_chunks().take(topic_indices) for name in key},
            "n_shared": pa.array(best_overlap, mask=unmatched),
            "score": pa.array(best_score, mask=unmatched),
        }

    return match_batch


def _make_pair_scorer(threshold: float, table: pa.Table) -> Scorer:
    vector_index = TopicVectorIndex(to_matrix(table["sum_vec"]))
    topic_ids = table["topic_id"].to_numpy()
    empty_block = (
        np.empty(0, dtype=np.int64),
        np.empty(0, dtype=np.int64),
        np.empty(0),
    )

    def score_pairs(batch: pa.RecordBatch) -> Columns:
        vectors = to_matrix(batch["vec"])
        blocks = vector_index.passing(vectors, threshold)
        rows, topics, scores = map(np.concatenate, zip(empty_block, *blocks))
        return {
            "line_id": batch["line_id"].take(rows),
            "topic_id": topic_ids[topics],
            "score": scores,
            "cosine": scores / compute_norms(vectors)[rows],
        }

    return score_pairs


def _make_topic_ranker(count: int, table: pa.Table) -> Scorer:
    table = table.sort_by("topic_id")
    word_index = TopicWordIndex(table["words"])
    topic_ids = table["topic_id"].to_numpy()
    n_topics, count = len(topic_ids), min(count, len(topic_ids))

    def rank_batch(batch: pa.RecordBatch) -> Columns:
        words = word_index.encode(batch["words"])
        top_keys = np.empty((batch.num_rows, count), dtype=np.int64)
        for block in iter_row_blocks(batch.num_rows if count else 0, n_topics):
            # Encode the sort order in one integer: shared words descending, then topic index.
            sort_keys = np.arange(n_topics) - n_topics * word_index.shared_with_all(
                words, block
            )
            top_keys[block] = np.sort(np.partition(sort_keys, count - 1)[:, :count])
        negated_overlap, topics = np.divmod(top_keys.ravel(), n_topics)
        return {
            "line_id": np.repeat(batch["line_id"].to_numpy(), count),
            "rank_no": np.tile(np.arange(1, count + 1), batch.num_rows),
            "topic_id": topic_ids[topics],
            "n_shared": -negated_overlap,
        }

    return rank_batch
