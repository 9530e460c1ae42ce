"""Test the physical plan properties that determine query scalability."""

import re

import pytest

from plumbline.plans.catalog import get_queries


@pytest.fixture
def plan_of(spark, odd, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(name):
        get_queries()[name](spark, odd.path).explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return plan

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["parse_dense", "parse_documents", "score_linear", "score_kmeans"]
)
def test_parsing_and_simple_scoring_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0 and not re.search("Arrow|Python", plan)


@pytest.mark.parametrize(
    "name", ["multi_hot", "score_logistic", "score_gbt", "match_topic", "rank_topics"]
)
def test_small_models_are_applied_without_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 0


@pytest.mark.parametrize("name", ["keyword_overlap", "merge_keywords", "sum_vectors"])
def test_query_uses_single_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


@pytest.mark.parametrize("name", ["score_logistic", "keyword_overlap", "match_topic"])
def test_no_broadcast_above_size_limit(plan_of, as_if_huge, name):
    assert "Broadcast" not in plan_of(name)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<row_id:bigint,packed:string>" in plan_of(
        "score_logistic"
    )
    plan = plan_of("misclassified")
    assert "_tag" not in plan and re.search(r"PushedFilters: .*In\(responded", plan)
