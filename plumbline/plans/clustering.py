"""Queries that cluster each day's articles into topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.jobs.daily_topics import DailyTopicStore
from plumbline.operators.numbering import add_group_row_number
from plumbline.operators.topics import clustering, sharding, stories, totals
from plumbline.operators.topics.articles import is_late, parse_articles
from plumbline.operators.topics.single_pass import Rule
from plumbline.plans import inputs
from plumbline.runtime.scratch import create_scratch_folder
from plumbline.sources.day_folders import make_line_id, write_day_folders
from plumbline.sources.tables import load_table


def daily_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the daily job on date-partitioned text files and return the full topic report.

    The files contain no ids, so each topic's first article is mapped back to its `line_id` by its
    row number within the day.
    """
    lines = load_table(spark, data_folder, "article_lines")
    folder = create_scratch_folder(spark, "daily-topics")
    write_day_folders(lines, f"{folder}/articles")
    store = DailyTopicStore(spark, folder)
    store.cluster_files(f"{folder}/articles")
    report = store.report()
    numbered = add_group_row_number(
        lines.select("stat_date", "line_id"), ["stat_date"], ["line_id"], "at"
    )
    id_mapping = numbered.select(
        make_line_id(F.col("at") + 1).alias("topic_id"), "line_id"
    )
    remapped = report.join(id_mapping, "topic_id").withColumn(
        "topic_id", F.col("line_id")
    )
    return remapped.select(report.columns)


def daily_topics_sharded(
    spark: SparkSession, data_folder: str, shard_size: int = sharding.SHARD_SIZE
) -> DataFrame:
    """Run the daily job and return approximate topics with their sizes and keywords.

    Sharding lets the job scale to any daily volume.
    """
    store = DailyTopicStore(spark, create_scratch_folder(spark, "daily-topics"))
    store.cluster(load_table(spark, data_folder, "article_lines"), shard_size)
    return store.summary()


def backfill_late_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Store the topics of on-time articles, then backfill each day with late-arriving articles."""
    lines = load_table(spark, data_folder, "article_lines")
    store = DailyTopicStore(spark, create_scratch_folder(spark, "daily-topics"))
    store.cluster(lines.filter(~is_late()))
    store.backfill(lines.filter(is_late()))
    return store.lateness_report()


def cluster_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign articles to topics in one ordered pass per day, with the day's running topic count."""
    members = _cluster(spark, data_folder).members
    return members.select(
        "line_id", "stat_date", "doc_id", "topic_id", "score", "n_topics"
    )


def cluster_topics_frozen(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign articles to topics, with each topic's rank fixed at its first comparison."""
    members = _cluster(spark, data_folder, Rule(ranking="frozen")).members
    return members.select("line_id", "stat_date", "topic_id")


def cluster_topics_from_saved(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign articles to topics, seeding each day with saved topics to keep story ids stable."""
    articles = inputs.articles(spark, data_folder).drop("doc_id")
    members = clustering.cluster_from_saved(
        articles, inputs.saved_topics(spark, data_folder)
    )
    return members.select("line_id", "stat_date", "is_saved", "topic_id")


def cluster_topics_sharded(
    spark: SparkSession, data_folder: str, shard_size: int = sharding.SHARD_SIZE
) -> DataFrame:
    """Assign articles to approximate topics, sharding high-volume days across tasks."""
    articles = inputs.articles(spark, data_folder).drop("doc_id")
    return sharding.cluster_topics_sharded(
        articles, shard_size=shard_size
    ).members.drop("topic_no")


def link_topics_across_days(spark: SparkSession, data_folder: str) -> DataFrame:
    """Link each topic to its parent on the previous day and to the story at the chain's root."""
    return stories.link_topics_across_days(_cluster(spark, data_folder).topics)


def link_topics_approx(
    spark: SparkSession,
    data_folder: str,
    shard_size: int = sharding.SHARD_SIZE,
    bucket_size: int = stories.BUCKET_SIZE,
) -> DataFrame:
    """Link sharded topics into stories at any daily volume, avoiding an all-pairs comparison."""
    articles = inputs.articles(spark, data_folder)
    topics = sharding.cluster_topics_sharded(articles, shard_size=shard_size).topics
    return stories.link_topics_across_days(
        topics, bucket_size=bucket_size, miss_rate=stories.MISS_RATE
    )


def topic_cohesion(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure members' similarity to their topic's final vector, as they are never reassigned."""
    return totals.topic_cohesion(inputs.articles(spark, data_folder))


def topic_threshold_sweep(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report daily topic counts and sizes at four similarity thresholds, for tuning."""
    return totals.threshold_sweep(
        inputs.articles(spark, data_folder), [0.8, 0.85, 0.9, 0.95]
    )


def _cluster(
    spark: SparkSession, data_folder: str, rule: Rule = Rule()
) -> clustering.Clustering:
    lines = load_table(spark, data_folder, "article_lines").drop("arrived_at")
    return clustering.cluster_topics(parse_articles(lines), rule, sized_by=lines)
