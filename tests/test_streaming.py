"""Test that streaming jobs neither lose nor duplicate records after failures around a commit."""

import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from plumbline.operators.topics.single_pass import Rule
from plumbline.plans import inputs, streams_sql
from plumbline.sources.tables import SCHEMAS
from plumbline.streaming.inbox import split_by_range, read_inbox, replay_batches
from plumbline.streaming.scoring import DailyError, LogisticScores, ProfileScores
from plumbline.streaming.topics import ClosingDays, TopicAssignments, TopicVolume
from plumbline.streaming.vocabulary import GrowingVocabulary
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_column
from tests.support.odd_tables import START_TIME, format_article_line
from tests.support.topic_checks import assert_topic_assignments


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Return a runner that fails a job once after a commit and once before, restarting each time."""

    def run(batches, job_class, *job_args):
        inbox = str(tmp_path / "inbox")
        schema = batches[0].schema

        def run_attempt(failure_point=None):
            job = job_class(spark, str(tmp_path / "output"), *job_args)
            original_commit = job.store.commit

            def failing_commit(change):
                if failure_point == "after":
                    original_commit(change)
                raise RuntimeError("made-up stop")

            job.store.commit = failing_commit if failure_point else original_commit
            job.start(read_inbox(spark, inbox, schema)).awaitTermination()
            return job

        for batch_df, failure_point in zip(batches, ["after", "before"]):
            batch_df.write.mode("append").parquet(inbox)
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                run_attempt(failure_point)
        batches[2].write.mode("append").parquet(inbox)
        return run_attempt()

    return run


def make_unordered_batches(spark, data, table_name):
    """Return one batch per input file, unordered and with duplicate rows across batches."""
    table_df = data.table(spark, table_name)
    return [
        spark.read.schema(table_df.schema).parquet(file)
        for file in table_df.inputFiles()
    ]


def test_topic_assignments(spark, odd, run_with_stops):
    lines_df = odd.table(spark, "article_lines")
    job = run_with_stops(split_by_range(lines_df, F.col("line_id")), TopicAssignments)
    assert_topic_assignments(job.result(), brute_force.cluster(odd.articles)[0])
    assert job.rejected_lines().count() == lines_df.count() - len(odd.articles)


@pytest.mark.parametrize("job_class", [TopicAssignments, ClosingDays])
def test_batch_writes_only_changed_topics(spark, tmp_path, job_class):
    def make_batch(*records):
        rows = [
            (n, format_article_line("d", "a:1", vector), day, START_TIME)
            for n, vector, day in records
        ]
        return spark.createDataFrame(rows, SCHEMAS["article_lines"])

    first_batch_df = make_batch(
        (1, [1], "20170301"), (2, [-1], "20170301"), (3, [1], "20170302")
    )
    job = job_class(spark, str(tmp_path / "output"))
    replay_batches(
        [first_batch_df, make_batch((4, [1], "20170301"))], job, str(tmp_path / "inbox")
    )
    assert_same_rows(
        job.topics().select("topic_id", "n_articles"), [(1, 2), (2, 1), (3, 1)]
    )
    (partition_path,) = (tmp_path / "output" / "topics").glob("00000002-*/stat_date=*")
    assert collect_column(spark.read.parquet(str(partition_path)), "topic_id") == [1]


def test_topic_volume(spark, odd, run_with_stops):
    topics_df = inputs.saved_topics(spark, odd.path)
    job = run_with_stops(
        make_unordered_batches(spark, odd, "article_lines"), TopicVolume, topics_df
    )
    assert_same_rows(job.result(), odd.sql(streams_sql.STREAM_TOPIC_VOLUME).fetchall())


def test_logistic_scores(spark, odd, run_with_stops):
    models = inputs.saved_logistic(spark, odd.path, newest=1).models()
    job = run_with_stops(
        make_unordered_batches(spark, odd, "token_rows"), LogisticScores, models
    )
    assert_same_rows(
        job.result(), odd.sql(streams_sql.STREAM_SCORE_LOGISTIC).fetchall()
    )


def test_daily_mse(spark, odd, run_with_stops):
    saved_linear_df = odd.table(spark, "saved_linear")
    job = run_with_stops(
        make_unordered_batches(spark, odd, "dense_rows"), DailyError, saved_linear_df
    )
    assert_same_rows(job.result(), odd.sql(streams_sql.STREAM_DAILY_ERROR).fetchall())


def test_vocabulary(spark, odd, run_with_stops):
    batches = split_by_range(odd.table(spark, "token_rows"), F.col("row_id"))
    job = run_with_stops(batches, GrowingVocabulary)
    assert_same_rows(job.result(), odd.sql(streams_sql.STREAM_VOCABULARY).fetchall())


def test_profile_scores(spark, odd, run_with_stops):
    nodes_df = odd.table(spark, "saved_trees")
    job = run_with_stops(
        make_unordered_batches(spark, odd, "device_profiles"), ProfileScores, nodes_df
    )
    expected = odd.sql(streams_sql.STREAM_PROFILE_SCORES).fetchall()
    assert_same_rows(job.result().drop("updated_at"), expected)
    n_invalid = (
        len(odd.rows("device_profiles")) - inputs.profiles(spark, odd.path).count()
    )
    assert job.store.read("rejects").count() == n_invalid


def test_rejects_new_batches_when_checkpoint_is_missing(spark, odd, tmp_path):
    tokens_df = odd.table(spark, "token_rows")
    inbox = str(tmp_path / "inbox")
    replay_batches(
        [tokens_df], GrowingVocabulary(spark, str(tmp_path / "first")), inbox
    )
    ignore_checkpoint = shutil.ignore_patterns("_checkpoint")
    shutil.copytree(tmp_path / "first", tmp_path / "copy", ignore=ignore_checkpoint)
    with pytest.raises(StreamingQueryException, match="not the checkpoint"):
        replay_batches(
            [tokens_df], GrowingVocabulary(spark, str(tmp_path / "copy")), inbox
        )


def test_frozen_ranks_persist_across_single_article_batches(spark, tmp_path):
    articles = [
        ("a:1", [1, 0]),
        ("b:1", [0.8, 0.6]),
        ("b:2", [0, -1]),
        ("a:3", [0.96, 0.28]),
    ]
    rows = [
        (n, format_article_line("d", *article), "20170301", START_TIME)
        for n, article in enumerate(articles, 1)
    ]
    job = TopicAssignments(spark, str(tmp_path / "output"), Rule(ranking="frozen"))
    batches = [spark.createDataFrame([row], SCHEMAS["article_lines"]) for row in rows]
    replay_batches(batches, job, str(tmp_path / "inbox"))
    assert collect_column(job.result().orderBy("line_id"), "topic_id") == [1, 2, 3, 2]


def test_finalized_day_is_published_once_and_its_state_is_evicted(spark, tmp_path):
    def run_batch(*records):
        line = format_article_line("d", "a:1", [1])
        rows = [
            (n, line, day, START_TIME + timedelta(hours=hours))
            for n, day, hours in records
        ]
        job = ClosingDays(spark, str(tmp_path / "output"))
        replay_batches(
            [spark.createDataFrame(rows, SCHEMAS["article_lines"])],
            job,
            str(tmp_path / "in"),
        )
        return job

    job = run_batch((2, "20170301", 1), (1, "20170301", 47.9999))
    assert job.result().isEmpty()
    job = run_batch((3, "20170301", 48), (4, "20170302", 48))
    assert collect_column(job.topics(), "stat_date") == ["20170302"]
    job = run_batch((5, "20170301", 2), (6, "20170302", 49))
    job.close_open_days()
    job.close_open_days()
    assert_same_rows(job.result().select("topic_id", "n_articles"), [(2, 2), (4, 2)])
    rejected_df = job.rejected_lines().select("line_id", "status")
    assert_same_rows(rejected_df, [(3, "too_late"), (5, "too_late")])
    assert job.topics().isEmpty()
