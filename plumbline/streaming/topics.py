"""Streaming jobs that assign article lines to topics.

Each day's topics are stored as table rows rather than as a single value of operator state. Each
micro-batch can then resume the batch clustering from those rows, reusing its external sort and its
wave-based processing of large days. The table is partitioned by day: a batch reads only the
partitions that it affects, and writes only the topics that it changes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.rows import add_up, keep_latest
from plumbline.operators.topics import THRESHOLD
from plumbline.operators.topics.articles import (
    DIMENSIONS,
    article_status,
    parse_stat_date,
    get_distinct_days,
    is_late,
    parse_articles,
)
from plumbline.operators.topics.clustering import cluster_topics
from plumbline.operators.topics.matching import match_topic
from plumbline.operators.topics.single_pass import Rule
from plumbline.operators.validation import filter_invalid_rows
from plumbline.runtime.scratch import materialize
from plumbline.sources.outputs import REJECTS
from plumbline.sources.table_store import ChangeSet
from plumbline.streaming.job import StreamJob

_HOUR, _DAY = 3_600, 86_400


class _ClusteringJob(StreamJob):
    merges = {
        "topics": partial(keep_latest, key=["stat_date", "topic_no"], order=["version"])
    }
    partitions = {"topics": "stat_date"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Rule = Rule(),
        dimensions: int = DIMENSIONS,
    ):
        super().__init__(spark, folder)
        self._rule, self._dimensions = rule, dimensions

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines with their `status`."""
        return self.store.read(REJECTS)

    def topics(self) -> DataFrame:
        """Return the open topics that new articles can be assigned to."""
        return self.store.read("topics").drop("version")

    def _place(
        self, lines: DataFrame, order: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Cluster `lines` and return their topic assignments and the new or updated topics."""
        existing_topics = None
        if self.store.version:
            existing_topics = materialize(
                self.topics().filter(F.col("stat_date").isin(get_distinct_days(lines)))
            )
        articles = parse_articles(lines, self._dimensions)
        clustered = cluster_topics(
            articles, self._rule, order=order, start=existing_topics, sized_by=lines
        )
        clustered = clustered.stored()
        changed = (
            clustered.topics
            if existing_topics is None
            else _get_changed_topics(clustered.topics, existing_topics)
        )
        return clustered.members, changed.withColumn(
            "version", F.lit(self.store.version)
        )


class TopicAssignments(_ClusteringJob):
    """Appends each article's topic assignment on arrival, and never updates it.

    Articles within a micro-batch are assigned in `line_id` order. If the batches follow that order
    too, the result equals the batch clustering; otherwise articles are clustered in arrival order.
    """

    def change_for(self, batch: DataFrame) -> ChangeSet:
        members, changed = self._place(
            batch.select("line_id", "stat_date", "line"), ["line_id"]
        )
        assignment_cols = ["line_id", "stat_date", "doc_id", "topic_id", "topic_size"]
        rows_by_table = {
            "assignments": members.select(assignment_cols),
            "topics": changed,
            REJECTS: filter_invalid_rows(batch, article_status(self._dimensions)),
        }
        return ChangeSet(add=rows_by_table)

    def result(self) -> DataFrame:
        return self.store.read("assignments")


class ClosingDays(_ClusteringJob):
    """Clusters in arrival order, and publishes each day's topics once, when the day closes.

    A day closes when the watermark (the latest `arrived_at` seen) is `grace_hours` past its end.
    Its topics are then evicted from the state table, and its later lines are rejected as `too_late`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Rule = Rule(),
        dimensions: int = DIMENSIONS,
        grace_hours: int = 24,
    ):
        super().__init__(spark, folder, rule, dimensions)
        self._open_seconds = _DAY + grace_hours * _HOUR

    def change_for(self, batch: DataFrame) -> ChangeSet:
        previous_watermark = F.lit(self.store.notes.get("clock")).cast("bigint")
        too_late = (
            F.greatest(_arrival_epoch_seconds(), previous_watermark) >= self._closing()
        )
        status = F.when(too_late, "too_late").otherwise(
            article_status(self._dimensions)
        )
        rejects = {REJECTS: filter_invalid_rows(batch, status)}
        _, changed = self._place(batch.filter(~too_late), ["arrived_at", "line_id"])
        watermark = batch.agg(
            F.greatest(F.max(_arrival_epoch_seconds()), previous_watermark)
        ).first()[0]
        if not self.store.version:
            return self._advance(changed, watermark, rejects)
        if self._days_closed(watermark) == self._days_closed(self.store.notes["clock"]):
            return ChangeSet(
                add={"topics": changed, **rejects}, notes={"clock": watermark}
            )
        topics = self.merges["topics"](self.store.read("topics").unionByName(changed))
        return self._advance(materialize(topics), watermark, rejects)

    def close_open_days(self) -> None:
        """Publish the days that are still open. Call this after the stream has ended."""
        topics = self.store.read("topics")
        if (
            last_close_time := topics.agg(F.max(self._closing())).first()[0]
        ) is not None:
            self.store.commit(self._advance(topics, last_close_time, {}))

    def result(self) -> DataFrame:
        return self.store.read("published")

    def _advance(
        self, topics: DataFrame, watermark: int | None, extra_outputs: dict
    ) -> ChangeSet:
        """Publish the topics of closed days and rewrite the open ones. Needed once per day."""
        is_closed = self._closing() <= F.lit(watermark)
        return ChangeSet(
            add={
                "published": topics.filter(is_closed).drop("version"),
                **extra_outputs,
            },
            replace={"topics": topics.filter(~is_closed)},
            notes={"clock": watermark},
        )

    def _days_closed(self, watermark: int | None) -> int | None:
        return None if watermark is None else (watermark - self._open_seconds) // _DAY

    def _closing(self) -> Column:
        return F.unix_date(parse_stat_date()).cast("bigint") * _DAY + self._open_seconds


class TopicVolume(StreamJob):
    """Counts total and late articles per topic and arrival hour, for a static set of topics."""

    _KEY = ("topic_id", "arrival_date", "arrival_hour")
    merges = {"hours": partial(add_up, key=_KEY, values=["n_articles", "n_late"])}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: DataFrame,
        threshold: float = THRESHOLD,
        dimensions: int = DIMENSIONS,
    ):
        super().__init__(spark, folder)
        self._topics = topics
        self._threshold = threshold
        self._dimensions = dimensions

    def change_for(self, batch: DataFrame) -> ChangeSet:
        arrival_cols = {
            "arrival_date": F.to_date("arrived_at"),
            "arrival_hour": F.hour("arrived_at"),
            "is_late": is_late(),
        }
        articles = parse_articles(batch, self._dimensions).withColumns(arrival_cols)
        hourly_counts = (
            match_topic(articles, self._topics, list(arrival_cols), self._threshold)
            .dropna(subset="topic_id")
            .groupBy(*self._KEY)
            .agg(
                F.count("*").alias("n_articles"), F.count_if("is_late").alias("n_late")
            )
        )
        return ChangeSet(add={"hours": hourly_counts})

    def result(self) -> DataFrame:
        return self.store.read("hours")


def _get_changed_topics(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return the topics that are new, or whose article count or rank has changed."""
    state = F.struct("stat_date", "topic_no", "n_articles", "rank").alias("state")
    return (
        after.select("*", state)
        .join(before.select(state), "state", "anti")
        .drop("state")
    )


def _arrival_epoch_seconds() -> Column:
    """Convert `arrived_at` to whole epoch seconds, independent of the session time zone."""
    epoch_days = F.unix_date(F.to_date("arrived_at")).cast("bigint")
    minutes = F.hour("arrived_at") * 60 + F.minute("arrived_at")
    return epoch_days * _DAY + minutes * 60 + F.second("arrived_at")
