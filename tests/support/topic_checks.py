"""Assertions that compare topic clustering results with the brute-force reference."""

from datetime import datetime, timedelta
from operator import attrgetter

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import cluster, cosine, group_by_key
from tests.support.compare import assert_same_rows


def day_start(row):
    return datetime.strptime(row.stat_date, "%Y%m%d")


def assert_topic_assignments(result_df, assignments):
    assert_same_rows(result_df, map(attrgetter(*result_df.columns), assignments))


def expected_links(articles):
    topics_by_day = group_by_key(cluster(articles)[1], day_start)
    rows_by_topic = {}
    for day in sorted(topics_by_day):
        for topic in topics_by_day[day]:
            previous_topics = topics_by_day.get(day - timedelta(days=1), [])
            candidates = [
                (round(cosine(topic.sum, t.sum) or 0, 9), -t.topic_id)
                for t in previous_topics
            ]
            similarity, negated_id = max(candidates, default=(0, 0))
            link = (None, None, topic.topic_id, 0)
            if similarity > 0.9:
                *_, story_id, age = rows_by_topic[-negated_id]
                link = (-negated_id, similarity, story_id, age + 1)
            rows_by_topic[topic.topic_id] = (
                topic.topic_id,
                topic.stat_date,
                len(topic.members),
                *link,
            )
    return rows_by_topic.values()


def assert_close_to_exact_matches(result_df, data):
    saved_topics = brute_force.saved_topics(data.rows("saved_topics"))
    topics_by_id = {topic.topic_id: topic for topic in saved_topics}
    rows = sorted(result_df.collect(), key=attrgetter("line_id"))
    assert [row.line_id for row in rows] == [
        article.line_id for article in data.articles
    ]
    n_matches = n_missed = n_mismatched = 0
    for row, article in zip(rows, data.articles):
        if row.topic_id is not None:
            assert (
                0.9
                < row.score
                == pytest.approx(topics_by_id[row.topic_id].score(article))
            )
        if exact_match := brute_force.find_best_topic(article, topics_by_id.values()):
            n_matches += 1
            n_missed += row.topic_id is None
            n_mismatched += row.topic_id != exact_match.topic_id
    assert n_missed <= 0.05 * n_matches + 2
    assert n_mismatched <= 0.1 * n_matches + 3


def compute_cluster_cohesion(clusters):
    cosines = []
    for members in clusters:
        sum_vec = sum(member.vec for member in members)
        cosines += [cosine(member.vec, sum_vec) for member in members]
    return np.mean([value for value in cosines if value is not None])


def assert_close_to_exact_topics(result_df, data):
    rows = result_df.collect()
    topic_id_by_line = {row.line_id: row.topic_id for row in rows}
    assert len(rows) == len(topic_id_by_line) == len(data.articles)
    actual = group_by_key(
        data.articles, lambda article: topic_id_by_line[article.line_id]
    )
    for topic_id, members in actual.items():
        assert (
            members[0].line_id == topic_id and len({m.stat_date for m in members}) == 1
        )
    expected = [topic.members for topic in cluster(data.articles)[1]]
    assert abs(len(actual) - len(expected)) <= 0.15 * len(expected) + 5
    assert (
        compute_cluster_cohesion(actual.values())
        >= compute_cluster_cohesion(expected) - 0.01
    )
