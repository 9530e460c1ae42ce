"""Test that every query with a SQL equivalent matches the DuckDB result for that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from plumbline.operators import feature_lookup
from plumbline.plans.catalog import get_queries
from plumbline.runtime.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.support.compare import assert_same_rows
from tests.support.data_folder import DataFolder
from tests.support.odd_tables import make_edge_case_tables

QUERIES = get_queries()


def _get_equivalent_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def check(spark, data, name):
    actual = QUERIES[name](spark, data.path)
    expected = data.sql(_get_equivalent_sql(name))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize("name", list(filter(_get_equivalent_sql, QUERIES)))
def test_query_matches_sql(spark, data, name):
    check(spark, data, name)


@pytest.mark.parametrize(
    "name",
    [
        "limit_rows",
        "multi_hot_saved_vocabulary",
        "missing_features",
        "logistic_ranking_quality",
        "prediction_agreement",
        "score_gbt",
        "gbt_error_by_tree_count",
        "describe_trees",
        "keyword_overlap",
        "rank_topics",
        "topic_score",
        "match_topic",
    ],
)
def test_query_matches_sql_without_broadcast(spark, odd, as_if_huge, name):
    check(spark, odd, name)


@pytest.mark.parametrize(
    ("name", "limit"),
    [("multi_hot_saved_vocabulary", 1_100), ("prediction_agreement", 9_000)],
)
def test_query_matches_sql_when_only_frequent_features_are_broadcast(
    spark, odd, settings, monkeypatch, name, limit
):
    monkeypatch.setattr(feature_lookup, "_PILOT_SHARE", 1.0)
    settings({BROADCAST_BYTES_SETTING: limit, TASK_ROWS_SETTING: 30})
    check(spark, odd, name)


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_bad_rows",
        "range_table",
        "zip_by_position",
        "dataset_counts",
        "multi_hot",
        "overall_precision",
        "logistic_ranking_quality",
        "prediction_agreement",
        "mean_squared_error",
        "gbt_error_by_tree_count",
        "describe_trees",
        "scan_day_partition",
        "topic_members",
        "stream_vocabulary",
    ],
)
def test_query_matches_sql_on_empty_input(spark, empty, name):
    check(spark, empty, name)


@pytest.fixture(scope="module")
def few_models(tmp_path_factory):
    """Create a dataset with one logistic and one k-means model, but no regressor or saved topics."""
    tables = make_edge_case_tables()
    for name, model_id in [
        ("saved_logistic", 30),
        ("saved_centers", 3),
        ("saved_trees", 3),
    ]:
        tables[name] = [row for row in tables[name] if row["model_id"] == model_id]
    return DataFolder.create(
        tmp_path_factory.mktemp("few"), tables | {"saved_topics": []}
    )


@pytest.mark.parametrize(
    "name",
    [
        "align_weights",
        "weight_similarity_union",
        "largest_weight_changes",
        "pair_centers",
        "cluster_agreement",
        "score_gbt",
        "rank_topics",
        "topic_score",
        "match_topic",
    ],
)
def test_query_matches_sql_with_too_few_saved_models(spark, few_models, name):
    check(spark, few_models, name)
