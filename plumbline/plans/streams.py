"""Queries that replay a stored table through a streaming job and return the job's result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.plans import inputs
from plumbline.runtime.scratch import create_scratch_folder
from plumbline.sources.tables import load_table
from plumbline.streaming.inbox import (
    split_round_robin,
    split_by_range,
    replay_batches,
    split_by_hash,
)
from plumbline.streaming.job import StreamJob
from plumbline.streaming.scoring import DailyError, LogisticScores, ProfileScores
from plumbline.streaming.topics import ClosingDays, TopicAssignments, TopicVolume
from plumbline.streaming.vocabulary import GrowingVocabulary


def stream_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign articles to topics as they arrive in `line_id` order."""
    lines = load_table(spark, data_folder, "article_lines")
    job = TopicAssignments(spark, create_scratch_folder(spark, "topics"))
    return _process_deliveries(job, split_by_range(lines, F.col("line_id")))


def stream_topics_out_of_order(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign out-of-order articles to topics on arrival, without revising earlier assignments."""
    lines = load_table(spark, data_folder, "article_lines")
    job = TopicAssignments(spark, create_scratch_folder(spark, "topics"))
    return _process_deliveries(job, split_by_hash(lines, ["line_id"]))


def stream_topics_closing_days(spark: SparkSession, data_folder: str) -> DataFrame:
    """Finalize each day's topics after a one-day grace period, rejecting later arrivals."""
    lines = load_table(spark, data_folder, "article_lines")
    job = ClosingDays(spark, create_scratch_folder(spark, "closing-days"))
    _process_deliveries(
        job, split_by_range(lines, F.unix_date(F.to_date("arrived_at")))
    )
    job.close_open_days()
    words = F.sort_array("words").alias("words")
    return job.result().select("topic_id", "stat_date", "n_articles", words)


def stream_topic_volume(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count incoming articles by saved topic and arrival hour."""
    lines = load_table(spark, data_folder, "article_lines")
    topics = inputs.saved_topics(spark, data_folder)
    job = TopicVolume(spark, create_scratch_folder(spark, "volume"), topics)
    return _process_deliveries(job, split_by_hash(lines, ["line_id"]))


def stream_score_logistic(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate examples arriving in any order and score them with the latest saved model."""
    rows = load_table(spark, data_folder, "token_rows")
    models = inputs.saved_logistic(spark, data_folder, newest=1).models()
    job = LogisticScores(spark, create_scratch_folder(spark, "scores"), models)
    return _process_deliveries(job, split_round_robin(rows))


def stream_daily_error(spark: SparkSession, data_folder: str) -> DataFrame:
    """Track the latest saved linear model's daily MSE, including late-arriving examples."""
    rows = load_table(spark, data_folder, "dense_rows")
    saved_models = load_table(spark, data_folder, "saved_linear")
    job = DailyError(spark, create_scratch_folder(spark, "daily-error"), saved_models)
    return _process_deliveries(job, split_by_hash(rows, ["row_id"]))


def stream_vocabulary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build a vocabulary incrementally from incoming examples, with stable feature indices."""
    rows = load_table(spark, data_folder, "token_rows")
    job = GrowingVocabulary(spark, create_scratch_folder(spark, "vocabulary"))
    return _process_deliveries(job, split_by_range(rows, F.col("row_id")))


def stream_profile_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Maintain each device's latest predicted response from out-of-order profile updates."""
    profiles = load_table(spark, data_folder, "device_profiles")
    tree_nodes = load_table(spark, data_folder, "saved_trees")
    job = ProfileScores(
        spark, create_scratch_folder(spark, "profile-scores"), tree_nodes
    )
    batches = split_by_hash(profiles, ["device_id", "updated_at"])
    return _process_deliveries(job, batches).drop("updated_at")


def _process_deliveries(job: StreamJob, batches: list[DataFrame]) -> DataFrame:
    replay_batches(
        batches, job, create_scratch_folder(batches[0].sparkSession, "inbox")
    )
    return job.result()
