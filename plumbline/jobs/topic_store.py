"""A persistent topic table that is updated incrementally with new articles."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.vectors import norm, total
from plumbline.operators.joins import filter_unseen_rows
from plumbline.operators.rows import keep_latest
from plumbline.operators.topics import totals
from plumbline.operators.topics.articles import DIMENSIONS, parse_articles
from plumbline.operators.topics.clustering import cluster_topics
from plumbline.operators.topics.matching import match_topic
from plumbline.operators.topics.single_pass import Rule
from plumbline.runtime.scratch import materialize
from plumbline.sources.table_store import ChangeSet, TableStore

# `generation` is the store version at which a topic was inserted. It orders topics by age and
# prevents a new topic's id (its first article's line id) from colliding with an initial topic's id.
_KEY = ["generation", "topic_id"]
_CONTENT_COLUMNS = ["words", "weights", "sum_vec"]


class TopicStore:
    """Topics persisted at `path`. Members are stored as separate rows to bound topic row size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: Rule = Rule(),
        dimensions: int = DIMENSIONS,
    ):
        merge_funcs = {"topics": partial(keep_latest, key=_KEY, order=["version"])}
        self._store = TableStore(spark, path, merge_funcs)
        self._rule, self._dimensions = rule, dimensions

    def initialize(self, topics: DataFrame) -> None:
        """Seed the store with topics and their `members` arrays. No-op if already initialized."""
        if self._store.version:
            return
        topics = topics.withColumn("generation", self._version())
        members = topics.select(*_KEY, F.posexplode("members").alias("place", "doc_id"))
        self._commit(topics, members)

    def merge(self, lines: DataFrame) -> None:
        """Upsert topics: update those matched by new articles and insert topics for the rest.

        Articles are matched against the snapshot of topics from before this call. Previously
        merged lines are skipped, and topics and members are committed atomically.
        """
        merged_members = self._store.read("members").filter(F.col("version") > 0)
        lines = lines.select("line_id", "stat_date", "line")
        new_lines = filter_unseen_rows(
            lines, merged_members.select(F.col("place").alias("line_id")), "line_id"
        )
        articles = parse_articles(new_lines, self._dimensions)
        topics = self._store.read("topics")
        content_columns = [column for column in articles.columns if column != "line_id"]
        matches = materialize(
            match_topic(articles, topics, content_columns, self._rule.threshold, _KEY)
        )
        if matches.isEmpty():
            return
        matched = matches.filter(F.isnotnull("topic_id"))
        unmatched = matches.filter(F.isnull("topic_id")).select(articles.columns)
        clusters = cluster_topics(unmatched, self._rule).stored()
        new_topics = clusters.topics.select(
            self._version().alias("generation"), "topic_id", *_CONTENT_COLUMNS
        )
        new_topic_members = clusters.members.select(
            self._version(), "topic_id", "line_id", "doc_id"
        )
        self._commit(
            self._updated(topics, matched).unionByName(new_topics),
            matched.select(*_KEY, F.col("line_id").alias("place"), "doc_id").union(
                new_topic_members
            ),
        )

    def report(self) -> DataFrame:
        """Return each topic with its members and outcome: `inserted`, `updated` or `unchanged`."""
        outcome = (
            F.when(F.col("generation") > 0, "inserted")
            .when(F.col("version") > 0, "updated")
            .otherwise("unchanged")
        )
        members = totals.member_lists(
            self._store.read("members"), _KEY, ["version", "place"]
        )
        topics_with_members = self._store.read("topics").join(members, _KEY, "left")
        return topics_with_members.select(
            outcome.alias("outcome"),
            "topic_id",
            F.coalesce("doc_ids", F.array()).alias("members"),
            F.sort_array("words").alias("words"),
            total("weights").alias("total_weight"),
            norm("sum_vec").alias("sum_norm"),
        )

    def _updated(self, topics: DataFrame, matched: DataFrame) -> DataFrame:
        """Aggregate matched articles into their topics, then truncate once to the top keywords."""
        affected_topics = topics.join(
            matched.select(_KEY).distinct(), _KEY, "semi"
        ).select(_KEY + _CONTENT_COLUMNS)
        combined_df = matched.select(*_KEY, "words", "weights", "vec").union(
            affected_topics
        )
        keyword_weights = totals.merge_keywords(combined_df, _KEY)
        keywords = F.sort_array(F.collect_list(F.struct("rank_no", "word", "weight")))
        return (
            totals.top_keywords(keyword_weights, _KEY, self._rule.max_keywords)
            .groupBy(*_KEY)
            .agg(keywords["word"].alias("words"), keywords["weight"].alias("weights"))
            .join(totals.sum_vectors(combined_df, _KEY, self._dimensions), _KEY)
            .select(*_KEY, *_CONTENT_COLUMNS)
        )

    def _commit(self, topics: DataFrame, members: DataFrame) -> None:
        """Commit both tables. `place` is the array index for initial members, else the line id."""
        version = self._version().alias("version")
        rows_by_table = {
            "topics": topics.select(*_KEY, version, *_CONTENT_COLUMNS),
            "members": members.select(
                *_KEY, version, F.col("place").cast("bigint"), "doc_id"
            ),
        }
        self._store.commit(ChangeSet(add=rows_by_table))

    def _version(self) -> Column:
        return F.lit(self._store.version).cast("bigint")
