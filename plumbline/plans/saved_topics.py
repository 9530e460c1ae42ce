"""Queries that parse articles and match them to saved topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.jobs.topic_store import TopicStore
from plumbline.operators.topics import articles, matching, totals
from plumbline.plans import inputs
from plumbline.runtime.scratch import materialize, create_scratch_folder
from plumbline.sources import day_folders, topic_files
from plumbline.sources.tables import load_table


def scan_day_partition(
    spark: SparkSession, data_folder: str, day: str = "20170302"
) -> DataFrame:
    """Write the article lines partitioned by day and read back the fields of one partition."""
    folder = f"{create_scratch_folder(spark, 'articles')}/days"
    day_folders.write_day_folders(
        load_table(spark, data_folder, "article_lines"), folder
    )
    return day_folders.scan_day_partition(spark, folder, day)


def parse_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse each line into an ID, weighted keywords and a vector, or report why it is malformed."""
    lines = load_table(spark, data_folder, "article_lines")
    return articles.parse_documents(lines.drop("arrived_at"))


def keyword_overlap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count shared keywords for each article and saved topic, omitting pairs with no overlap."""
    return matching.keyword_overlap(*_load_articles_and_topics(spark, data_folder))


def rank_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each article's top five saved topics by keyword overlap."""
    return matching.rank_topics(*_load_articles_and_topics(spark, data_folder))


def topic_score(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the article-topic pairs scoring above the threshold, with their cosine similarity."""
    return matching.topic_score(*_load_articles_and_topics(spark, data_folder))


def match_topic(spark: SparkSession, data_folder: str) -> DataFrame:
    """Match each article to the above-threshold saved topic with the largest keyword overlap."""
    return matching.match_topic(
        *_load_articles_and_topics(spark, data_folder), ["doc_id"]
    )


def match_topic_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Match articles to saved topics without scoring every pair. May miss matches in rare cases."""
    matches = matching.match_topic_approx(
        *_load_articles_and_topics(spark, data_folder), ["doc_id"]
    )
    return matches.drop("n_shared")


def merge_keywords(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sum the keyword weights of the articles matched to each saved topic."""
    return totals.merge_keywords(
        _get_matched_articles(spark, data_folder, "words", "weights")
    )


def top_keywords(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top 50 article keywords by total weight for each saved topic and day."""
    group_cols = ["stat_date", "topic_id"]
    matched = _get_matched_articles(spark, data_folder, "stat_date", "words", "weights")
    return totals.top_keywords(totals.merge_keywords(matched, group_cols), group_cols)


def sum_vectors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sum the vectors of the articles matched to each saved topic, with one row per element."""
    sums = totals.sum_vectors(_get_matched_articles(spark, data_folder, "vec"))
    elements = sums.select(
        "topic_id", F.posexplode("sum_vec").alias("pos", "total"), "n_articles"
    )
    return elements.withColumn("total", F.round("total", totals.WEIGHT_DECIMALS))


def topic_members(spark: SparkSession, data_folder: str) -> DataFrame:
    """Collect each saved topic's new articles into an array in arrival order."""
    matched = _get_matched_articles(spark, data_folder, "doc_id", "stat_date")
    return totals.topic_members(matched, inputs.saved_topics(spark, data_folder))


def topic_member_positions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each saved topic's new articles as numbered rows, for topics too large for an array."""
    matched = _get_matched_articles(spark, data_folder, "doc_id").select(
        "topic_id", "line_id", "doc_id"
    )
    return totals.member_positions(materialize(matched))


def upsert_saved_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge articles into the topic store, updating matched topics and inserting new ones."""
    store = TopicStore(spark, create_scratch_folder(spark, "topics"))
    store.initialize(inputs.saved_topics(spark, data_folder))
    store.merge(load_table(spark, data_folder, "article_lines"))
    return store.report()


def write_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the saved topics to text files and read them back."""
    folder = create_scratch_folder(spark, "topics")
    topic_files.write_topics(inputs.saved_topics(spark, data_folder), folder)
    n_members = F.size("members").cast("bigint").alias("n_members")
    loaded_topics = topic_files.read_topics(spark, folder)
    return loaded_topics.select("members", n_members, "words", "weights", "sum_vec")


def _load_articles_and_topics(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.articles(spark, data_folder), inputs.saved_topics(spark, data_folder)


def _get_matched_articles(
    spark: SparkSession, data_folder: str, *keep: str
) -> DataFrame:
    matches = matching.match_topic(*_load_articles_and_topics(spark, data_folder), keep)
    return matches.dropna(subset="topic_id")
