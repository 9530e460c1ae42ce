"""Test the clustering queries against a single-process brute-force reference implementation."""

from datetime import timedelta
from operator import attrgetter

import numpy as np

from plumbline.plans import clustering, saved_topics, streams
from tests.support import brute_force
from tests.support.brute_force import cluster, cosine, group_by_key
from tests.support.compare import assert_same_rows
from tests.support.topic_checks import (
    assert_close_to_exact_matches,
    assert_close_to_exact_topics,
    assert_topic_assignments,
    day_start,
    expected_links,
)


def is_late(article):
    return article.arrived_at >= day_start(article) + timedelta(days=1)


def test_cluster_topics(spark, data):
    assert_topic_assignments(
        clustering.cluster_topics(spark, data.path), cluster(data.articles)[0]
    )


def test_frozen_ranks(spark, data):
    assignments, _ = cluster(data.articles, frozen=True)
    assert_topic_assignments(
        clustering.cluster_topics_frozen(spark, data.path), assignments
    )


def test_start_from_saved_topics(spark, data):
    assignments, _ = cluster(data.articles, saved=data.rows("saved_topics"))
    assert_topic_assignments(
        clustering.cluster_topics_from_saved(spark, data.path), assignments
    )


def test_in_order_stream(spark, data):
    assert_topic_assignments(
        streams.stream_topics(spark, data.path), cluster(data.articles)[0]
    )


def test_daily_report(spark, data):
    expected = [
        (
            topic.stat_date,
            topic.topic_id,
            len(topic.members),
            [member.doc_id for member in topic.members],
            *zip(*topic.heaviest_first()),
            topic.norm,
        )
        for topic in cluster(data.articles)[1]
    ]
    assert_same_rows(clustering.daily_topics(spark, data.path), expected)


def test_backfill(spark, data):
    expected = []
    for topic in cluster(sorted(data.articles, key=is_late))[1]:
        n_late = sum(map(is_late, topic.members))
        counts = (len(topic.members) - n_late, n_late)
        words = sorted(topic.keywords)
        expected.append((topic.topic_id, topic.stat_date, *counts, words, topic.norm))
    assert_same_rows(clustering.backfill_late_topics(spark, data.path), expected)


def test_daily_topic_finalization(spark, data):
    on_time_articles = [
        a for a in data.articles if a.arrived_at < day_start(a) + timedelta(hours=48)
    ]
    _, topics = cluster(
        sorted(on_time_articles, key=attrgetter("arrived_at", "line_id"))
    )
    expected = [
        (t.topic_id, t.stat_date, len(t.members), sorted(t.keywords)) for t in topics
    ]
    assert_same_rows(streams.stream_topics_closing_days(spark, data.path), expected)


def test_out_of_order_stream_assigns_to_existing_topics_only_above_threshold(
    spark, data
):
    rows = streams.stream_topics_out_of_order(spark, data.path).collect()
    articles_by_id = {article.line_id: article for article in data.articles}
    assert sorted(row.line_id for row in rows) == list(articles_by_id)
    for topic_id, topic_rows in group_by_key(rows, attrgetter("topic_id")).items():
        topic_rows.sort(key=attrgetter("topic_size"))
        assert [row.topic_size for row in topic_rows] == list(
            range(1, len(topic_rows) + 1)
        )
        assert (
            topic_rows[0].line_id == topic_id
            and len({row.stat_date for row in topic_rows}) == 1
        )
        topic = brute_force.Topic(topic_id, {}, articles_by_id[topic_id].vec)
        for row in topic_rows[1:]:
            assert topic.score(articles_by_id[row.line_id]) > 0.9
            topic.add(articles_by_id[row.line_id])


def test_cohesion(spark, data):
    expected = []
    for topic in cluster(data.articles)[1]:
        similarities = [cosine(member.vec, topic.sum) for member in topic.members]
        similarities = [value for value in similarities if value is not None]
        similarity_stats = (
            (np.mean(similarities), min(similarities)) if similarities else (None, None)
        )
        n_drifted = sum(topic.score(member) <= 0.9 for member in topic.members)
        key = (topic.topic_id, topic.stat_date)
        expected.append((*key, len(topic.members), *similarity_stats, n_drifted))
    assert_same_rows(clustering.topic_cohesion(spark, data.path), expected)


def test_threshold_sweep(spark, data):
    expected = []
    for threshold in (0.8, 0.85, 0.9, 0.95):
        _, topics = cluster(data.articles, threshold)
        for day, day_topics in group_by_key(topics, attrgetter("stat_date")).items():
            sizes = [len(topic.members) for topic in day_topics]
            expected.append(
                (threshold, day, sum(sizes), len(sizes), sizes.count(1), max(sizes))
            )
    assert_same_rows(clustering.topic_threshold_sweep(spark, data.path), expected)


def test_links_across_days(spark, data):
    links_df = clustering.link_topics_across_days(spark, data.path)
    assert_same_rows(links_df, expected_links(data.articles), tolerance=1e-8)


def test_upsert_saved_topics(spark, data):
    existing_members = {row.topic_id: row.members for row in data.rows("saved_topics")}
    existing_topics = brute_force.saved_topics(data.rows("saved_topics"))
    articles_by_topic = group_by_key(
        data.articles,
        lambda article: brute_force.find_best_topic(article, existing_topics),
    )
    _, inserted_topics = cluster(articles_by_topic.pop(None, []))
    for topic, articles in articles_by_topic.items():
        topic.members = articles
        for article in articles:
            topic.add(article)
        topic.keywords = {
            word: round(weight, 6) for word, weight in topic.keywords.items()
        }
        topic.cut()

    def build_expected_row(topic):
        members = [member.doc_id for member in topic.members]
        outcome = "inserted"
        if topic.is_saved:
            outcome = "updated" if members else "unchanged"
            members = existing_members[topic.topic_id] + members
        total_weight = sum(topic.keywords.values())
        return (
            outcome,
            topic.topic_id,
            members,
            sorted(topic.keywords),
            total_weight,
            topic.norm,
        )

    result_df = saved_topics.upsert_saved_topics(spark, data.path)
    assert_same_rows(
        result_df, map(build_expected_row, existing_topics + inserted_topics)
    )


def test_approximate_matches(spark, data):
    assert_close_to_exact_matches(
        saved_topics.match_topic_approx(spark, data.path), data
    )


def test_sharded_topics(spark, data):
    assert_close_to_exact_topics(
        clustering.cluster_topics_sharded(spark, data.path), data
    )
