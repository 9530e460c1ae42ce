"""Exact top-k search by inner product, pruned with a table of distances to pivots.

By the triangle inequality, the distance from a query q to a vector x is at least the maximum of
|d(q, p) - d(x, p)| over all pivots p. Since 2 q.x = |q|^2 + |x|^2 - d(q, x)^2, this gives an upper
bound on the score. Candidates are scored in descending order of their bounds until no remaining
candidate can enter the top k (Mico, Oncina and Vidal, 1994).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    Batches,
    Results,
    iter_group_slices,
    map_groups,
    map_partitions,
)
from plumbline.llm.documents import deduplicate_by_key
from plumbline.operators.batch_scoring import matrix_to_lists
from plumbline.runtime.scratch import materialize

# Inner products of vectors up to this squared norm fit in int64.
_MAX_SQUARED_NORM = 2.0**62
# Bounds are widened by this fraction of the squared distances, well above their rounding error.
_SLACK = 1e-9
_FIRST_STEP = 64

# One (query id, top vector ids, top scores) tuple per query.
_Matches = Iterator[tuple[int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PivotIndex:
    """A table of vectors and their `distances` to the `pivots`. The first pivot is the origin."""

    pivots: np.ndarray
    table: DataFrame


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` to an integer `vector` of floor(scale * x), keyed by `vec_id`.

    Drops rows with a null id, a null vector, or a null or non-finite component. Duplicate ids keep
    the greatest embedding. If a vector's norm is large enough to risk int64 overflow, `vector` is
    empty and `oversized` holds the raw embedding, to which `scale` must still be applied.
    """
    embedding = F.col("embedding").cast("array<double>")
    scaled = F.transform(embedding, lambda x: x * scale)
    fits_int64 = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) <= _MAX_SQUARED_NORM
    )
    vector = F.when(fits_int64, F.transform(scaled, lambda x: F.floor(x))).otherwise(
        F.array()
    )
    oversized = F.when(~fits_int64, embedding)
    deduplicated = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    return deduplicated.filter(
        F.forall(embedding, lambda x: F.abs(x) < math.inf)
    ).select(
        F.col("vec_id").cast("bigint"),
        vector.alias("vector"),
        oversized.alias("oversized"),
        F.lit(scale).cast("bigint").alias("scale"),
    )


def build_pivot_index(
    vectors: DataFrame, n_pivots: int = 32, sample_rows: int = 2048
) -> PivotIndex:
    """Index all `vectors`, choosing pivots by farthest-first traversal of up to `sample_rows` rows.

    The choice of pivots affects only pruning efficiency, never the search results.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    points = _to_padded_matrix(sample["vector"].combine_chunks()).astype(float)
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return PivotIndex(
        np.array(pivots), materialize(_with_pivot_distances(vectors, np.array(pivots)))
    )


def top_inner_products(
    index: PivotIndex, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query, excluding the vector with the query's id.

    Queries and index are split into blocks of about `block_rows` rows, and every pair of blocks (a
    tile) is searched. Blocks are hash-partitioned by id, so duplicate vectors do not cause skew.
    Shorter vectors are zero-padded.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller `vec_id`.
    Scores are exact. A score that overflows int64 raises an error only if it is in the result.
    """
    query_table = materialize(_with_pivot_distances(queries, index.pivots))
    n_query_blocks = 1 + query_table.count() // block_rows
    n_index_blocks = 1 + index.table.count() // block_rows

    def assign_tiles(
        df: DataFrame, n_blocks: int, n_other_blocks: int, is_query: bool
    ) -> DataFrame:
        block_id = F.pmod(F.hash("vec_id"), F.lit(n_blocks))
        other_block_id = F.col("other")
        tile = (
            F.xxhash64(block_id, other_block_id)
            if is_query
            else F.xxhash64(other_block_id, block_id)
        )
        replicated = df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return replicated.select(
            *df.columns, tile.alias("tile"), F.lit(is_query).alias("is_query")
        )

    def search_tiles(block: pa.RecordBatch) -> Results:
        for tile_slice in iter_group_slices(block["tile"].to_numpy()):
            yield _search_tile(block[tile_slice], k)

    tiles = assign_tiles(query_table, n_query_blocks, n_index_blocks, True).union(
        assign_tiles(index.table, n_index_blocks, n_query_blocks, False)
    )
    schema = "query_id bigint, vec_id bigint, score bigint, overflow int"
    candidates = map_groups(tiles, "tile", search_tiles, schema)
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("overflow"), F.desc("score"), "vec_id"
    )
    top_k = candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    error_message = F.format_string(
        "the score of %d with %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def score_bounds(query_distances: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return upper bounds on a query's scores. `distances` has shape (n_pivots, n_vectors)."""
    distance_bounds = np.abs(distances - query_distances[:, None]).max(axis=0)
    squared_norm_sums = query_distances[0] ** 2 + distances[0] ** 2
    return (squared_norm_sums - distance_bounds**2) / 2 + _SLACK * (
        squared_norm_sums + query_distances.max() ** 2
    )


def top_k_with_pruning(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top `k` vectors, and the number of vectors scored."""
    order = np.argsort(-bounds)
    best_ids = best_scores = np.empty(0, np.int64)
    n_scored = 0
    while n_scored < len(order) and (
        len(best_ids) < k or bounds.item(order[n_scored]) >= best_scores[-1]
    ):
        batch_indices = order[n_scored : 2 * n_scored + _FIRST_STEP]
        scores = vectors[batch_indices] @ query
        is_candidate = scores >= best_scores[-1] if len(best_ids) == k else slice(None)
        best_ids = np.append(best_ids, ids[batch_indices][is_candidate])
        best_scores = np.append(best_scores, scores[is_candidate])
        top_indices = np.lexsort((best_ids, -best_scores))[:k]
        best_ids = best_ids[top_indices]
        best_scores = best_scores[top_indices]
        n_scored += len(batch_indices)
    return best_ids, best_scores, n_scored


def _search_tile(tile: pa.RecordBatch, k: int) -> dict[str, list]:
    """Search one tile. Scores above or below the int64 range are null, with `overflow` 1 or -1."""
    results = {"query_id": [], "vec_id": [], "score": []}
    matches = chain(
        _search_int64_pairs(tile, k + 1), _search_oversized_pairs(tile, k + 1)
    )
    for query_id, best_ids, scores in matches:
        non_self_indices = np.flatnonzero(best_ids != query_id)[:k]
        results["query_id"] += [query_id] * len(non_self_indices)
        results["vec_id"] += best_ids[non_self_indices].tolist()
        results["score"] += scores[non_self_indices].tolist()
    overflows = [(score >= 2**63) - (score < -(2**63)) for score in results["score"]]
    scores = [
        None if overflow else score
        for score, overflow in zip(results["score"], overflows)
    ]
    return results | {"score": scores, "overflow": overflows}


def _search_int64_pairs(tile: pa.RecordBatch, k: int) -> _Matches:
    """Search the pairs in which neither vector is oversized, using int64 arithmetic."""
    tile = tile.filter(tile["oversized"].is_null())
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    columns = (
        tile["vec_id"].to_numpy(),
        _to_padded_matrix(tile["vector"]),
        _to_padded_matrix(tile["distances"]),
    )
    ids, vectors, distances = (column[~is_query] for column in columns)
    distances_by_pivot = np.ascontiguousarray(distances.T)
    for query_id, query, query_distances in zip(
        *(column[is_query] for column in columns)
    ):
        bounds = score_bounds(query_distances, distances_by_pivot)
        yield query_id, *top_k_with_pruning(query, vectors, ids, bounds, k)[:2]


def _search_oversized_pairs(tile: pa.RecordBatch, k: int) -> _Matches:
    """Search the pairs that include an oversized vector, using arbitrary-precision integers."""
    is_oversized = tile["oversized"].is_valid().to_numpy(zero_copy_only=False)
    if not is_oversized.any():
        return
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    rows = map(
        _to_python_ints,
        *(tile[name].to_pylist() for name in ("vector", "oversized", "scale")),
    )
    exact_vectors = np.array(list(zip_longest(*rows, fillvalue=0)), object).T
    float_vectors = np.where(
        np.abs(exact_vectors) < 2**1023, exact_vectors, math.inf
    ).astype(float)
    columns = tile["vec_id"].to_numpy(), exact_vectors, float_vectors
    for query_mask, candidate_mask in (
        (is_oversized, ~is_query),
        (~is_oversized, ~is_query & is_oversized),
    ):
        ids, vectors, points = (column[candidate_mask] for column in columns)
        for query_id, query, query_point in zip(
            *(column[is_query & query_mask] for column in columns)
        ):
            bounds = _float_score_bounds(query_point, points)
            yield query_id, *top_k_with_pruning(query, vectors, ids, bounds, k)[:2]


def _to_python_ints(
    vector: list[int], oversized: list[float] | None, scale: int
) -> list[int]:
    if oversized is None:
        return vector
    return [math.floor(Fraction(x) * scale) for x in oversized]


def _float_score_bounds(query: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return upper bounds on a query's scores using float64 products, or infinity on overflow."""
    with np.errstate(over="ignore", invalid="ignore"):
        bounds = points @ query + _SLACK * (np.abs(points) @ np.abs(query))
    return np.where(np.isfinite(bounds), bounds, math.inf)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(batches: Batches) -> Results:
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
            padded_pivots = np.pad(
                pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1]))
            )
            distances = np.stack(
                [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots], 1
            )
            yield {name: batch[name] for name in passthrough_columns} | {
                "distances": matrix_to_lists(distances)
            }

    passthrough_columns = ["vec_id", "vector", "oversized", "scale"]
    schema = (
        "vec_id bigint, vector array<bigint>, oversized array<double>, scale bigint, "
        "distances array<double>"
    )
    return map_partitions(
        vectors.select(passthrough_columns), compute_distances, schema
    )


def _to_padded_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
