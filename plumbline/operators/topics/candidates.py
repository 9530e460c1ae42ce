"""Distributed search for the stored topics that may match the articles in a wave."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.operators.batch_scoring import (
    Columns,
    Scorer,
    result_schema,
    score_in_tiles,
    to_lists,
    to_matrix,
)
from plumbline.operators.topics.records import get_first_row
from plumbline.operators.topics.search import (
    find_similar_pairs,
    normalize_vectors,
    compute_min_cosines,
    compute_norms,
)
from plumbline.operators.topics.single_pass import TOO_MANY_CANDIDATES, Rule
from plumbline.runtime.scratch import materialize

# A high-norm vector matches a fraction of all topics, so an uncapped list grows with daily volume.
MAX_CANDIDATES = 32

# Upper bound on the cosine error from rounding two unit vectors to half precision.
_ROUNDING_TOLERANCE = 1e-3


def find_candidates(
    articles: DataFrame,
    topics: DataFrame,
    rule: Rule,
    group: Sequence[str],
    order: Sequence[str],
    tile_rows: int,
) -> DataFrame:
    """Find the topics that meet or nearly meet the threshold, per article and tile.

    `candidates` lists their `topic_no`, or just `TOO_MANY_CANDIDATES` if the list would be too long.
    Either way, each topic's `topic_key` appears in the `passed` column of some row. Vectors are
    normalized and packed in half precision for the shuffle.
    """
    key = list(dict.fromkeys([*group, *order]))
    candidates = score_in_tiles(
        _pack_unit_vectors(articles, key, "vec"),
        _pack_unit_vectors(topics, [*group, "topic_no", "topic_key"], "sum_vec"),
        partial(_make_candidate_scorer, rule, group, key),
        result_schema(
            articles.select(key), "candidates array<bigint>, passed array<bigint>"
        ),
        row_key=order,
        model_key=["topic_no"],
        on=group,
        tile_rows=tile_rows,
    )
    return materialize(candidates)


def _pack_unit_vectors(
    df: DataFrame, keep_cols: list[str], vector_col: str
) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch[vector_col])
            packed = [row.tobytes() for row in normalize_vectors(vectors).astype("<f2")]
            columns = [
                *batch.select(keep_cols).columns,
                compute_norms(vectors),
                pa.array(packed, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*keep_cols, "_length", "_direction"]
            )

    schema = result_schema(df.select(keep_cols), "_length double, _direction binary")
    return df.select(*keep_cols, vector_col).mapInArrow(pack, schema)


def _unpack_unit_vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    packed = b"".join(batch["_direction"].to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, "<f2").reshape(len(batch), -1).astype(np.float32)


def _make_candidate_scorer(
    rule: Rule, group: Sequence[str], key: Sequence[str], topics: pa.Table
) -> Scorer:
    topic_vectors = _unpack_unit_vectors(topics)
    is_reported = np.zeros(len(topics), bool)
    topic_nos = topics["topic_no"].to_numpy()
    topic_keys = topics["topic_key"].to_numpy()
    threshold = rule.for_group(get_first_row(topics, group)).threshold

    def search_batch(batch: pa.RecordBatch) -> Columns:
        min_cosines = (
            compute_min_cosines(batch["_length"].to_numpy(), threshold)
            - _ROUNDING_TOLERANCE
        )
        counts = np.zeros(len(batch), np.int64)
        was_reported = is_reported.copy()
        pairs = []
        for rows, topic_indices in find_similar_pairs(
            _unpack_unit_vectors(batch), topic_vectors, min_cosines
        ):
            is_reported[topic_indices] = True
            np.add.at(counts, rows, 1)
            within_limit = counts[rows] <= MAX_CANDIDATES
            pairs.append((rows[within_limit], topic_nos[topic_indices[within_limit]]))
        overflow_rows = np.flatnonzero(counts > MAX_CANDIDATES)
        matched_rows = np.flatnonzero(counts)
        rows, candidates = map(
            np.concatenate,
            zip(
                *pairs,
                (overflow_rows, np.full(len(overflow_rows), TOO_MANY_CANDIDATES))
            ),
        )
        keep_indices = np.flatnonzero(
            (counts[rows] <= MAX_CANDIDATES) | (candidates == TOO_MANY_CANDIDATES)
        )
        keep_indices = keep_indices[np.argsort(rows[keep_indices], kind="stable")]
        parent_indices = np.searchsorted(matched_rows, rows[keep_indices])
        newly_reported = is_reported & ~was_reported
        return {
            **{name: batch[name].take(matched_rows) for name in key},
            "candidates": to_lists(
                parent_indices, candidates[keep_indices], len(matched_rows)
            ),
            "passed": to_lists(
                np.zeros(newly_reported.sum()),
                topic_keys[newly_reported],
                len(matched_rows),
            ),
        }

    return search_batch
