"""Test the clustering rule on hand-computed cases, and the code paths for large inputs."""

from datetime import timedelta
from types import SimpleNamespace

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.operators.topics import clustering, matching, sharding, stories, totals
from plumbline.operators.topics.search import TopicVectorIndex
from plumbline.operators.topics.single_pass import Article, Rule, SinglePassClusterer
from plumbline.plans import clustering as queries
from plumbline.plans import inputs
from plumbline.runtime.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_column
from tests.support.data_folder import DataFolder
from tests.support.odd_tables import START_TIME, format_article_line, make_story_vectors
from tests.support.topic_checks import (
    assert_close_to_exact_matches,
    assert_close_to_exact_topics,
    assert_topic_assignments,
    expected_links,
)


def run_clustering_pass(articles, rule=Rule()):
    """Cluster `(keywords, vector)` pairs numbered from 1; return their topic IDs and final topics."""
    clusterer = SinglePassClusterer(rule, len(articles[0][1]))
    numbered_articles = [
        Article(n, 1, dict(keywords)) for n, (keywords, _) in enumerate(articles, 1)
    ]
    assignments = list(
        clusterer.place(
            numbered_articles, np.array([vector for _, vector in articles], float)
        )
    )
    return [assignment.topic_id for assignment in assignments], clusterer.topics


def test_keyword_overlap_outranks_higher_score_unless_ranking_is_frozen():
    articles = [
        ({"a": 1}, (1, 0)),
        ({"b": 1}, (0.8, 0.6)),
        ({"a": 2}, (0, -1)),
        ({"b": 3}, (0.96, 0.28)),
    ]
    assert run_clustering_pass(articles)[0] == [1, 2, 3, 2]
    assert run_clustering_pass(articles, Rule(ranking="frozen"))[0] == [1, 2, 3, 1]


def test_threshold_is_exclusive_and_vectors_are_not_normalized():
    vectors = [(2, 0), (0.9, 0), (0, 0), (0, 0), (1, 100)]
    assert run_clustering_pass([({}, vector) for vector in vectors])[0] == [
        1,
        2,
        3,
        4,
        1,
    ]


def test_new_topic_keeps_all_keywords_and_pruning_resets_keyword_weight():
    articles = [({"c": 2, "b": 2, "a": 5}, (1,)), ({"a": 1}, (1,)), ({"c": 3}, (1,))]
    keywords_by_step = [
        run_clustering_pass(articles[:n], Rule(max_keywords=2))[1][0].keywords
        for n in (1, 2, 3)
    ]
    assert keywords_by_step == [
        {"a": 5, "b": 2, "c": 2},
        {"a": 6, "b": 2},
        {"a": 6, "c": 3},
    ]


def test_rejects_unknown_ranking():
    with pytest.raises(ValueError, match="ranking"):
        Rule(ranking="best")


@hypothesis.settings(deadline=None, max_examples=25, database=None, derandomize=True)
@hypothesis.given(
    st.integers(0, 999), st.sampled_from([-0.5, 0.0, 0.9, 1.4]), st.booleans()
)
def test_blockwise_clustering_matches_brute_force(seed, threshold, frozen):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(300, 4)) * rng.choice(
        [0, 0.5, 0.5, 0.5, 1], size=(300, 1)
    )
    keywords = [
        {f"w{n}": float(n % 3) for n in rng.integers(90, size=12)} for _ in vectors
    ]
    articles = [
        SimpleNamespace(line_id=n, stat_date="", keywords=article_keywords, vec=vector)
        for n, (article_keywords, vector) in enumerate(zip(keywords, vectors), 1)
    ]
    assignments, topics = brute_force.cluster(articles, threshold, frozen)
    rule = Rule(threshold, ranking="frozen" if frozen else "fresh")
    actual_ids, actual_topics = run_clustering_pass(list(zip(keywords, vectors)), rule)
    assert actual_ids == [assignment.topic_id for assignment in assignments]
    assert [topic.keywords for topic in actual_topics] == [
        topic.keywords for topic in topics
    ]


@pytest.mark.parametrize("ranking", ["fresh", "frozen"])
def test_clustering_in_waves_matches_brute_force(spark, odd, settings, ranking):
    settings({TASK_ROWS_SETTING: 24, "spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    result = clustering.cluster_topics(
        inputs.articles(spark, odd.path), Rule(ranking=ranking)
    )
    assignments, topics = brute_force.cluster(odd.articles, frozen=ranking == "frozen")
    assert_topic_assignments(result.members.drop("topic_no"), assignments)
    assert_same_rows(
        result.topics.select("topic_id", "n_articles", "words", "weights", "sum_vec"),
        [
            (t.topic_id, len(t.members), *zip(*t.heaviest_first()), t.sum.tolist())
            for t in topics
        ],
    )


def test_clustering_in_waves_can_start_from_saved_topics(spark, odd, settings):
    settings({TASK_ROWS_SETTING: 60})
    saved_topics_df = inputs.saved_topics(spark, odd.path)
    members_df = clustering.cluster_from_saved(
        inputs.articles(spark, odd.path), saved_topics_df
    )
    assignments, _ = brute_force.cluster(odd.articles, saved=odd.rows("saved_topics"))
    assert_topic_assignments(members_df.drop("topic_no"), assignments)


def test_links_match_brute_force_with_small_tiles(spark, odd, settings):
    topics_df = clustering.cluster_topics(inputs.articles(spark, odd.path)).topics
    settings({TASK_ROWS_SETTING: 4})
    links_df = stories.link_topics_across_days(topics_df)
    assert_same_rows(links_df, expected_links(odd.articles), tolerance=1e-8)


def test_long_story_resolves_to_root_topic_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (2 * day + id_offset, f"{START_TIME + timedelta(day):%Y%m%d}", 1, vector)
        for day in range(40)
        for id_offset, vector in enumerate([[0.1, 0.3], [0.3, 0.9]])
    ]
    schema = (
        "topic_id bigint, stat_date string, n_articles bigint, sum_vec array<double>"
    )
    links_df = stories.link_topics_across_days(spark.createDataFrame(rows, schema))
    expected = [(0, None, 0, 0), (1, None, 1, 0)]
    expected += [(n, n // 2 * 2 - 2, 0, n // 2) for n in range(2, 80)]
    assert_same_rows(
        links_df.select("topic_id", "parent_id", "story_id", "age_days"), expected
    )


def test_match_threshold_is_exclusive(spark):
    schema = "line_id bigint, words array<string>, vec array<double>"
    articles_df = spark.createDataFrame(
        [(1, ["a"], [0.5, 0.0]), (2, ["a"], [0.5001, 9.0])], schema
    )
    topics_df = spark.sql(
        "SELECT 7L AS topic_id, array('b') AS words, array(4d, 0d) AS sum_vec"
    )
    assert collect_column(
        matching.match_topic(articles_df, topics_df, threshold=0.5), "topic_id"
    ) == [None, 7]


@pytest.fixture(scope="module")
def busy_day(tmp_path_factory):
    """Create one day of 1,500 articles, a third about one story, plus a saved topic per story."""
    rng = np.random.default_rng(2)
    story_vectors = make_story_vectors(200, seed=2)
    lines = []
    for line_id in range(1_500):
        story_id = rng.integers(200) if line_id % 3 else 0
        vector = story_vectors[story_id] + rng.normal(
            scale=rng.uniform(0.02, 0.06), size=32
        )
        vector *= rng.choice(
            [1, 0, 0.7, 3], p=[0.94, 0.01, 0.02, 0.03]
        ) / np.linalg.norm(vector)
        line = format_article_line(
            "d", f"s{story_id}:1,w{line_id % 7}:1", vector.round(4)
        )
        lines.append({"line_id": line_id, "line": line, "stat_date": "20170301"})
    topics = [
        {
            "topic_id": n,
            "keywords": [{"word": f"w{n % 7}", "weight": 1.0}],
            "sum_vec": vector,
        }
        for n, vector in enumerate(story_vectors)
    ]
    tables = {"article_lines": lines, "saved_topics": topics}
    return DataFolder.create(tmp_path_factory.mktemp("busy"), tables)


def test_multi_shard_clustering_is_close_to_exact_and_deterministic(spark, busy_day):
    articles_df = inputs.articles(spark, busy_day.path)
    result, reordered_result = (
        sharding.cluster_topics_sharded(df, shard_size=100)
        for df in (
            articles_df,
            articles_df.repartition(5).sortWithinPartitions(F.desc("line_id")),
        )
    )
    assert_close_to_exact_topics(result.members, busy_day)
    assert_same_rows(result.members, reordered_result.members)
    sums_df = totals.sum_vectors(articles_df.join(result.members, "line_id"))
    assert_same_rows(result.topics.select(sums_df.columns), sums_df)


def test_single_shard_days_match_brute_force(spark, odd):
    assignments, topics = brute_force.cluster(odd.articles)
    assert_topic_assignments(
        queries.cluster_topics_sharded(spark, odd.path), assignments
    )
    assert_same_rows(
        queries.daily_topics_sharded(spark, odd.path).drop("stat_date"),
        [
            (t.topic_id, len(t.members), *zip(*t.heaviest_first()), t.norm)
            for t in topics
        ],
    )
    links_df = queries.link_topics_approx(spark, odd.path)
    assert_same_rows(links_df, expected_links(odd.articles), tolerance=1e-8)


def test_sharding_is_independent_of_other_days(spark, busy_day):
    large_day_df = inputs.articles(spark, busy_day.path)
    small_day_df = large_day_df.filter("line_id < 400").withColumns(
        {"stat_date": F.lit("20170302"), "line_id": F.col("line_id") + 10_000}
    )
    isolated_members_df, combined_members_df = (
        sharding.cluster_topics_sharded(df, shard_size=60).members.filter(
            "line_id >= 10000"
        )
        for df in (small_day_df, small_day_df.union(large_day_df))
    )
    assert_same_rows(isolated_members_df, combined_members_df)


def test_multi_shard_daily_topics_are_close_to_exact(spark, busy_day):
    _, exact_topics = brute_force.cluster(busy_day.articles)
    sharded_topics = queries.daily_topics_sharded(
        spark, busy_day.path, shard_size=100
    ).collect()
    assert {topic.topic_id for topic in sharded_topics} != {
        topic.topic_id for topic in exact_topics
    }
    assert sum(topic.n_articles for topic in sharded_topics) == len(busy_day.articles)
    assert len(sharded_topics) == pytest.approx(len(exact_topics), rel=0.15)
    largest_topic = max(sharded_topics, key=lambda topic: topic.n_articles)
    assert largest_topic.words[0] == "s0" and largest_topic.n_articles > 400


def test_approximate_links_have_high_recall_and_are_independent_of_other_days(
    spark, given
):
    data = given("sf0.01")
    exact_links = {
        (link[0], link[3])
        for link in expected_links(data.articles)
        if link[3] is not None
    }
    links_df = queries.link_topics_approx(spark, data.path, bucket_size=2)
    missed_links = exact_links - set(links_df.select("topic_id", "parent_id").collect())
    assert len(missed_links) <= 0.02 * len(exact_links) and len(exact_links) > 100

    two_day_articles_df = inputs.articles(spark, data.path).filter(
        "stat_date IN ('20170310', '20170311')"
    )
    topics_df = clustering.cluster_topics(two_day_articles_df).topics
    two_day_links_df = stories.link_topics_across_days(
        topics_df, bucket_size=2, miss_rate=stories.MISS_RATE
    )
    parent_dfs = (
        df.select("topic_id", "stat_date", "parent_id")
        for df in (two_day_links_df, links_df)
    )
    assert_same_rows(*(df.filter("stat_date = '20170311'") for df in parent_dfs))


@pytest.mark.parametrize("bucket_size", [None, 2])
def test_broadcast_and_tiled_approximate_matches_are_equal(
    spark, busy_day, settings, bucket_size
):
    input_dfs = inputs.articles(spark, busy_day.path), inputs.saved_topics(
        spark, busy_day.path
    )
    broadcast_matches_df = matching.match_topic_approx(
        *input_dfs, bucket_size=bucket_size
    )
    assert_close_to_exact_matches(broadcast_matches_df, busy_day)
    settings({BROADCAST_BYTES_SETTING: 10**4, TASK_ROWS_SETTING: 150})
    assert_same_rows(
        matching.match_topic_approx(*input_dfs, bucket_size=bucket_size),
        broadcast_matches_df,
    )


@pytest.mark.parametrize(
    ("n_topics", "bits", "miss_rate", "scored_share"),
    [(240, 4, 0.05, 0.5), (20_000, 8, 0.05, 0.15), (20_000, 10, 0.0, 0.75)],
)
def test_bucketing_prunes_candidate_pairs_and_yields_no_duplicates(
    n_topics, bits, miss_rate, scored_share
):
    rng = np.random.default_rng(0)
    topic_vectors = rng.normal(size=(n_topics, 32))
    vectors = rng.choice(topic_vectors, 1000) + rng.normal(scale=0.4, size=(1000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:20] *= 1.3

    def find_matching_pairs(index):
        return [
            pair for *pairs, _ in index.passing(vectors, 0.9) for pair in zip(*pairs)
        ]

    index = TopicVectorIndex(topic_vectors, bits, miss_rate)
    actual_pairs = find_matching_pairs(index)
    exact_pairs = set(find_matching_pairs(TopicVectorIndex(topic_vectors)))
    assert (
        len(actual_pairs)
        == len(exact_pairs.intersection(actual_pairs))
        >= (1 - miss_rate) * len(exact_pairs)
        > 800
    )
    n_scored = sum(
        len(rows) * len(topics) for rows, topics in index.neighbourhoods(vectors, 0.9)
    )
    assert n_scored < scored_share * len(vectors) * n_topics
