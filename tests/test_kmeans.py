"""Test k-means results against a reference implementation of Lloyd's algorithm."""

import math
from functools import cache
from operator import attrgetter

import numpy as np
import pytest

from plumbline.jobs import audits
from plumbline.operators import kmeans
from plumbline.plans import inputs
from plumbline.plans import kmeans as queries
from tests.support import brute_force
from tests.support.brute_force import (
    cosine,
    group_by_key,
    kmeans_cost,
    run_lloyd,
    squared_distances,
)
from tests.support.compare import assert_same_rows, collect_column


@cache
def points_of(data):
    parsed = (
        brute_force.parse_leading_numbers(row.packed, 2)
        for row in data.rows("point_rows")
    )
    return np.array(list(filter(None, parsed)))


@cache
def best_cost(data, k):
    return brute_force.best_kmeans_cost(points_of(data), k)


def get_latest_centers(data):
    models = group_by_key(data.rows("saved_centers"), attrgetter("model_id"))
    return [
        row.center for row in sorted(models[max(models)], key=attrgetter("cluster_no"))
    ]


def sizes(data, centers):
    assignments = squared_distances(points_of(data), centers).argmin(axis=1)
    return np.bincount(assignments, minlength=len(centers)).tolist()


def assert_good_fit(data, centers, k):
    points = points_of(data)
    cost = kmeans_cost(points, centers)
    assert len(centers) == k and cost <= 2 * best_cost(data, k)
    assert kmeans_cost(points, run_lloyd(points, centers, iterations=1)) > 0.99 * cost


def test_assigns_each_point_to_nearest_center(spark, data):
    rows = queries.fit_kmeans(spark, data.path).collect()
    centers = sorted({(row.cluster_no, row.center_x, row.center_y) for row in rows})
    assert [cluster_no for cluster_no, *_ in centers] == list(range(8))
    assert_good_fit(data, [center for _, *center in centers], 8)
    assert sorted([row.x, row.y] for row in rows) == sorted(points_of(data).tolist())
    for row in rows:
        min_dist = min(math.dist((row.x, row.y), center) for _, *center in centers)
        assigned_dist = math.dist((row.x, row.y), (row.center_x, row.center_y))
        assert math.isclose(row.distance, min_dist) and math.isclose(
            row.distance, assigned_dist
        )


def test_costs_by_cluster_count(spark, data):
    rows = queries.kmeans_cost_by_k(spark, data.path).orderBy("cluster_no").collect()
    clusters_by_k = group_by_key(rows, attrgetter("k"))
    assert sorted(clusters_by_k) == [2, 4, 8, 16]
    for k, clusters in clusters_by_k.items():
        centers = [(row.x, row.y) for row in clusters]
        assert_good_fit(data, centers, k)
        assert [row.n_points for row in clusters] == sizes(data, centers)
        assert sum(row.cost for row in clusters) == pytest.approx(
            kmeans_cost(points_of(data), centers)
        )
        assert {row.n_rows for row in clusters} == {len(points_of(data))}


def test_centers_and_cluster_ids_are_independent_of_partitioning(spark, given):
    points_df = inputs.points(spark, given("sf0.001").path)
    first, *others = (
        kmeans.fit_centers(points_df.repartition(n)).items() for n in (2, 3, 7)
    )
    for other in others:
        assert_same_rows(other, first)


def test_model_centers_returns_fitted_centers(spark, odd):
    assert_good_fit(
        odd, collect_column(queries.model_centers(spark, odd.path), "center"), 8
    )


def test_audit_compares_fitted_and_saved_centers(spark, data):
    rows = queries.audit_kmeans(spark, data.path).orderBy("cluster_no").collect()
    centers = [(row.x, row.y) for row in rows]
    saved_centers = get_latest_centers(data)
    expected = []
    assert_good_fit(data, centers, 8)
    for cluster_no, (new, size) in enumerate(zip(centers, sizes(data, centers))):
        metrics = (None, None, None, math.hypot(*new), None, None, None)
        if cluster_no < len(saved_centers):
            old = saved_centers[cluster_no]
            norms = math.hypot(*new), math.hypot(*old)
            metrics = (
                *old,
                np.dot(new, old),
                *norms,
                cosine(new, old),
                math.dist(new, old),
            )
        expected.append((cluster_no, *new, size, len(points_of(data)), *metrics))
    assert_same_rows(rows, expected)


def test_refined_centers_match_reference(spark, data):
    saved_centers = get_latest_centers(data)
    refined = run_lloyd(points_of(data), saved_centers)
    expected = [
        (cluster_no, *new, size, math.dist(new, old), cosine(new, old))
        for cluster_no, (new, old, size) in enumerate(
            zip(refined, saved_centers, sizes(data, refined))
        )
    ]
    assert_same_rows(queries.refine_saved_centers(spark, data.path), expected)


def test_empty_input_skips_fit_and_preserves_saved_centers(spark, empty):
    assert queries.audit_kmeans(spark, empty.path).isEmpty()
    assert queries.fit_kmeans(spark, empty.path).isEmpty()
    refined_df = queries.refine_saved_centers(spark, empty.path).select(
        "n_points", "drift"
    )
    assert_same_rows(refined_df, [(0, 0.0)] * len(get_latest_centers(empty)))


def test_center_count_is_capped_by_distinct_points(spark):
    points_df = spark.createDataFrame(
        [([1.0, 2.0],), ([3.0, 4.0],)] * 9, "features array<double>"
    )
    assert_same_rows(kmeans.fit_centers(points_df).values(), [(1.0, 2.0), (3.0, 4.0)])
    assert kmeans.fit_centers(points_df.filter("features[0] = 1")) == {0: [1.0, 2.0]}


def test_extreme_outliers_do_not_reduce_center_count(spark):
    values = [*map(float, range(20)), 1e5, 1e10, 1e15, 1e20]
    points_df = spark.createDataFrame(
        [([value],) for value in values], "features array<double>"
    )
    assert len(kmeans.fit_centers(points_df)) == 8


def test_audit_supports_nearest_center_matching(spark, odd):
    points_df = odd.table(spark, "point_rows")
    saved_centers_df = odd.table(spark, "saved_centers")
    for row in audits.audit_kmeans(points_df, saved_centers_df, by="nearest").collect():
        min_dist = min(
            math.dist((row.x, row.y), center) for center in get_latest_centers(odd)
        )
        assert row.distance == pytest.approx(min_dist)


def test_scoring_with_many_centers_and_dimensions(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(60, 5))
    points = rng.normal(size=(200, 5))
    points_df = spark.createDataFrame(zip(points.tolist()), "features array<double>")
    scored_df = kmeans.score_kmeans(points_df, dict(enumerate(centers.tolist())))
    assert (
        collect_column(scored_df, "cluster_no")
        == squared_distances(points, centers).argmin(1).tolist()
    )
