"""Input and output records of a clustering task, as Arrow batches.

Articles, topics and candidate lists share one table, with `record` as the discriminator column.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.operators.batch_scoring import matrix_to_lists, to_lists, to_matrix
from plumbline.operators.topics.single_pass import (
    Article,
    TopicAssignment,
    Rule,
    SinglePassClusterer,
    Topic,
)

CANDIDATES = "candidates"
MEMBER = "member"
TOPIC = "topic"

# Article columns consumed by clustering. All others are passed through to the member record.
ARTICLE_CONTENT = ("n_articles", "words", "weights", "vec", "candidates")
TOPIC_CONTENT = ("n_articles", "rank", "words", "weights", "sum_vec")
RESULT_COLUMNS = (
    "record string, topic_id bigint, topic_no bigint, score double, topic_size bigint, "
    "n_topics bigint, n_articles bigint, rank int, words array<string>, weights array<double>, "
    "sum_vec array<double>"
)

_TOPIC_FIELDS = ("topic_id", "topic_no", "n_articles", "rank")
_TOPICS_PER_BATCH = 5_000


def place_partition(
    rule: Rule,
    group: Sequence[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Cluster each group in a partition. Rows must be sorted by group, existing topics first."""
    batches = _attach_candidates(batches)
    segments = (
        segment
        for batch in batches
        for segment in _split_on_key_change(batch, [*group, "record"])
    )
    for key, group_segments in groupby(
        segments, lambda segment: get_first_row(segment, group)
    ):
        clusterer = None
        for segment in group_segments:
            vectors = to_matrix(segment["vec"])
            clusterer = clusterer or SinglePassClusterer(
                rule.for_group(key), vectors.shape[1]
            )
            if segment["record"][0].as_py() == TOPIC:
                fields = (segment[name].to_pylist() for name in _TOPIC_FIELDS)
                topics = list(map(Topic, *fields, _iter_keywords(segment)))
                clusterer.restore(
                    topics, vectors, searched="candidates" in segment.schema.names
                )
            else:
                yield _assign_articles(clusterer, segment, vectors, schema)
        yield from _iter_topic_batches(clusterer, key, schema)


def get_first_row(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> dict:
    return {name: batch[name][0].as_py() for name in columns}


def _attach_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge candidate records into the article row that immediately follows them."""
    pending = np.zeros(0, dtype=np.int64)
    for batch in batches:
        if (column_index := batch.schema.get_field_index("candidates")) >= 0:
            keep_mask = pc.not_equal(batch["record"], CANDIDATES)
            candidates = batch["candidates"]
            next_rows = keep_mask.to_numpy(zero_copy_only=False).cumsum()
            parent_indices = next_rows[candidates.value_parent_indices().to_numpy()]
            parent_indices = np.concatenate((np.zeros_like(pending), parent_indices))
            topic_nos = np.concatenate((pending, candidates.flatten().to_numpy()))
            batch = batch.filter(keep_mask)
            pending = topic_nos[parent_indices == len(batch)]
            batch = batch.set_column(
                column_index,
                "candidates",
                to_lists(parent_indices, topic_nos, len(batch)),
            )
        if len(batch):
            yield batch


def _split_on_key_change(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever any of `columns` changes value."""
    codes = [
        batch[name].dictionary_encode("encode").indices.to_numpy() for name in columns
    ]
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist()
    return (batch[start:stop] for start, stop in pairwise([*starts, batch.num_rows]))


def _iter_keywords(batch: pa.RecordBatch) -> Iterator[dict[str, float]]:
    words = batch["words"].flatten().to_numpy(zero_copy_only=False).tolist()
    weights = batch["weights"].flatten().to_numpy().tolist()
    offsets = batch["words"].offsets.to_numpy()
    for start, stop in pairwise((offsets - offsets[0]).tolist()):
        yield dict(zip(words[start:stop], weights[start:stop]))


def _assign_articles(
    clusterer: SinglePassClusterer,
    batch: pa.RecordBatch,
    vectors: np.ndarray,
    schema: pa.Schema,
) -> pa.RecordBatch:
    ids = batch["line_id"].to_pylist()
    sizes = batch["n_articles"].to_pylist()
    candidate_args = (
        [batch["candidates"].to_pylist()] if "candidates" in batch.schema.names else []
    )
    assignments = clusterer.place(
        list(map(Article, ids, sizes, _iter_keywords(batch), *candidate_args)), vectors
    )
    columns = {
        name: batch[name] for name in batch.schema.names if name not in ARTICLE_CONTENT
    }
    columns.update(zip(TopicAssignment._fields, zip(*assignments)))
    return _build_batch(schema, batch.num_rows, columns)


def _iter_topic_batches(
    clusterer: SinglePassClusterer, key: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(clusterer.topics), _TOPICS_PER_BATCH):
        block = slice(start, start + _TOPICS_PER_BATCH)
        topics = clusterer.topics[block]
        words = [topic.heaviest_first() for topic in topics]
        columns = {
            **{
                name: [value] * len(topics)
                for name, value in {**key, "record": TOPIC}.items()
            },
            **{
                name: [getattr(topic, name) for topic in topics]
                for name in _TOPIC_FIELDS
            },
            "words": words,
            "weights": [
                list(map(topic.keywords.get, topic_words))
                for topic, topic_words in zip(topics, words)
            ],
            "sum_vec": matrix_to_lists(clusterer.sums[block]),
        }
        yield _build_batch(schema, len(topics), columns)


def _build_batch(schema: pa.Schema, n_rows: int, columns: dict) -> pa.RecordBatch:
    """Build a batch from `columns`, filling missing schema fields with nulls."""
    arrays = [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
