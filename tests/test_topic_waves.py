"""Test the intermediate data from clustering a large day in waves, using synthetic articles."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from plumbline.operators.topics import clustering, totals
from plumbline.operators.topics.candidates import find_candidates
from plumbline.operators.topics.single_pass import TOO_MANY_CANDIDATES, Rule
from plumbline.runtime.limits import TASK_ROWS_SETTING
from tests.support import brute_force
from tests.support.compare import assert_same_rows

SCHEMA = (
    "stat_date string, line_id bigint, words array<string>, weights array<double>, "
    "vec array<double>"
)


def make_day_rows(vectors, day="20170301", first_id=0):
    numbered_vectors = enumerate(vectors.tolist(), first_id)
    return [(day, n, [f"w{n % 97}"], [1.0], vector) for n, vector in numbered_vectors]


def make_unit_vectors(count, seed=0):
    vectors = np.random.default_rng(seed).normal(size=(count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_threshold_sweep_has_bounded_write_amplification(spark, settings, monkeypatch):
    n_values_by_file = {}
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        for file in Path(urlparse(path).path).rglob("*.parquet"):
            row_groups = pq.read_metadata(file).to_dict()["row_groups"]
            n_values_by_file[file] = sum(
                chunk["num_values"]
                for group in row_groups
                for chunk in group["columns"]
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    settings({TASK_ROWS_SETTING: 100})
    vectors = make_unit_vectors(200)
    sweep_df = totals.threshold_sweep(
        spark.createDataFrame(make_day_rows(vectors), SCHEMA), [0.8, 0.9]
    )
    assert_same_rows(
        sweep_df,
        [(threshold, "20170301", 200, 200, 200, 1) for threshold in (0.8, 0.9)],
    )
    assert vectors.size < sum(n_values_by_file.values()) < 5 * vectors.size


def test_vectors_with_many_candidates_are_assigned_exactly_for_any_day_size(
    spark, settings
):
    settings(
        {TASK_ROWS_SETTING: 300, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    vectors = make_unit_vectors(280)
    vectors[150::2] *= 50
    vectors[151::4] = vectors[:33]
    rows = make_day_rows(vectors) + make_day_rows(vectors[140:180], "20170302", 1000)
    result = clustering.cluster_topics(spark.createDataFrame(rows, SCHEMA)).stored()
    assignments, topics = brute_force.cluster(
        [
            SimpleNamespace(
                line_id=n, stat_date=day, keywords={word: 1.0}, vec=np.array(vector)
            )
            for day, n, (word,), _, vector in rows
        ]
    )
    expected = [
        (row[1], assignment.topic_id) for row, assignment in zip(rows, assignments)
    ]
    assert_same_rows(result.members.select("line_id", "topic_id"), expected)
    assert_same_rows(
        result.topics.select("topic_id", "n_articles", "sum_vec"),
        [(topic.topic_id, len(topic.members), topic.sum.tolist()) for topic in topics],
    )


def test_candidate_search_finds_pairs_just_above_threshold_and_caps_list_size(spark):
    topic_vectors = make_unit_vectors(200)
    orthogonal_noise = make_unit_vectors(200, seed=1)
    orthogonal_noise -= topic_vectors * (orthogonal_noise * topic_vectors).sum(
        axis=1, keepdims=True
    )
    vectors = np.vstack(
        [(0.9 + 1e-9) * topic_vectors + 0.4 * orthogonal_noise, 50 * topic_vectors[0]]
    )
    articles_df = spark.createDataFrame(make_day_rows(vectors), SCHEMA)
    topics_df = spark.createDataFrame(make_day_rows(topic_vectors), SCHEMA).selectExpr(
        "stat_date", "line_id AS topic_no", "line_id AS topic_key", "vec AS sum_vec"
    )
    candidate_rows = find_candidates(
        articles_df, topics_df, Rule(), ["stat_date"], ["line_id"], 100
    ).collect()
    candidate_pairs = {
        (row.line_id, topic_no) for row in candidate_rows for topic_no in row.candidates
    }
    assert candidate_pairs == {(n, n) for n in range(200)} | {
        (200, TOO_MANY_CANDIDATES)
    }
    assert {key for row in candidate_rows for key in row.passed} == set(range(200))
