import math

import numpy as np
import pytest

from plumbline.llm.pivot_search import (
    top_k_with_pruning,
    build_pivot_index,
    quantize,
    score_bounds,
    top_inner_products,
)
from tests.support.compare import assert_same_rows


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
        2
    )
    return df.selectExpr(
        "*", "'extra' AS vector", "'extra' AS score", "'extra' AS rank"
    )


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        scored = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, n + 1, neighbor_id, -neg_score)
            for n, (neg_score, neighbor_id) in enumerate(scored[:k])
        )


@pytest.mark.parametrize("n_vectors, block_rows", [(600, 8192), (600, 100), (0, 4)])
def test_search_matches_brute_force(spark, n_vectors, block_rows):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n_vectors, 3)) * rng.uniform(0.1, 3, (n_vectors, 1))
    points[::3] = [1, 2, -1]
    valid_rows = [
        *enumerate(points.tolist()),
        (-5, [0.0]),
        (-10, []),
        (-15, [9.0]),
        (-1, [1.0] * 7),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    rows = [
        *valid_rows,
        valid_rows[-1],
        (None, [5.0]),
        *((5 * n, v) for n, v in enumerate(invalid_vectors, 200)),
    ]
    vectors = quantize(embeddings(spark, rows))
    index = build_pivot_index(vectors, sample_rows=50)
    actual = top_inner_products(index, vectors.filter("vec_id % 5 = 0"), 5, block_rows)
    assert_same_rows(actual, list(brute_force_top_k(valid_rows, 5)))


def run_top_k_search(spark, rows, k, block_rows=8192):
    vectors = quantize(embeddings(spark, rows))
    return top_inner_products(
        build_pivot_index(vectors), vectors.filter("vec_id % 5 = 0"), k, block_rows
    )


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_large_magnitude_vectors_work_as_queries_and_candidates(spark, block_rows):
    regular_vectors = np.random.default_rng(2).normal(size=(200, 3)).tolist()
    large_magnitude_rows = [
        (500, [1e7]),
        (501, [0.5, -1e7]),
        (505, [0.0, 0.1, 1e12 + 0.5]),
        (502, [-1e7]),
    ]
    rows = [*enumerate(regular_vectors), *large_magnitude_rows]
    actual = run_top_k_search(spark, rows, 5, block_rows).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_top_k(rows, 5))


@pytest.mark.parametrize("huge", [1e30, 1.7e308])
def test_large_terms_cancel_exactly_and_overflow_outside_top_k_is_ignored(spark, huge):
    low_score_rows = [(5 * n + 4, [-huge]) for n in range(100)]
    rows = [
        (0, [huge, huge, 1.0]),
        (1, [huge, -huge, 3.0]),
        (2, [0.0, 0.0, -2.0]),
        *low_score_rows,
    ]
    actual = run_top_k_search(spark, rows, 2).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, 3 * 256**2), (0, 2, 2, -2 * 256**2)]


@pytest.mark.parametrize("huge, k", [(1e30, 1), (-1e30, 2)])
def test_raises_when_top_k_score_overflows_int64(spark, huge, k):
    with pytest.raises(Exception, match="the score of 0 with 2 does not fit 64 bits"):
        run_top_k_search(spark, [(0, [1.0]), (1, [2.0]), (2, [huge])], k).collect()


def test_score_bounds_are_valid_and_prune_most_candidates():
    rng = np.random.default_rng(1)
    centers = rng.integers(-200, 200, (20, 16))
    vectors = np.repeat(centers, 200, axis=0) + rng.integers(-9, 9, (4000, 16))
    pivots = np.vstack([np.zeros(16), centers])
    distances = np.linalg.norm(pivots[:, None] - vectors, axis=2)
    bounds = score_bounds(distances[:, 0], distances)
    scores = vectors @ vectors[0]
    ids, _, n_scored = top_k_with_pruning(
        vectors[0], vectors, np.arange(4000), bounds, 5
    )
    assert (bounds >= scores).all() and n_scored < 500
    assert ids.tolist() == np.argsort(-scores, kind="stable")[:5].tolist()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = quantize(embeddings(spark, rows))
    assert top_inner_products(build_pivot_index(vectors), vectors, 5).count() == 0
