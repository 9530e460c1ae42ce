"""Daily topics, partitioned by date so individual days can be recomputed or backfilled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions.vectors import norm
from plumbline.operators.numbering import add_group_row_number
from plumbline.operators.topics.articles import (
    DIMENSIONS,
    article_status,
    get_distinct_days,
    parse_articles,
)
from plumbline.operators.topics.clustering import Clustering, cluster_topics
from plumbline.operators.topics.records import TOPIC
from plumbline.operators.topics.sharding import cluster_topics_sharded
from plumbline.operators.topics.single_pass import Rule
from plumbline.operators.topics.totals import member_lists
from plumbline.operators.validation import filter_invalid_rows
from plumbline.runtime.scratch import materialize
from plumbline.sources.day_folders import list_covered_days, read_day_folders
from plumbline.sources.outputs import DailyPartitionedOutput
from plumbline.sources.topic_files import write_daily_topics

_MALFORMED = "malformed"
_KEY = ["stat_date", "topic_id"]
_REJECT_SCHEMA = "line_id bigint, line string, status string, stat_date string"
_STORE_SCHEMA = (
    "record string, table_id bigint, digest bigint, doc_id string, is_late boolean, "
    "topic_id bigint, topic_no bigint, n_articles bigint, rank int, words array<string>, "
    f"weights array<double>, sum_vec array<double>, {_REJECT_SCHEMA}"
)


class DailyTopicStore:
    """A date-partitioned topic store at `path`.

    Each `days/stat_date=YYYYMMDD` partition holds a day's topics, members and malformed lines,
    distinguished by the `record` column, so all three are always overwritten together.

    Input lines from tables have a source id; lines from files do not. Each member stores that id
    as `table_id`, along with a `digest` of its text. A member loaded from a file is assigned the id
    of the first late-arriving line with the same text, so a line received from both sources is not
    counted twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: Rule = Rule(),
        dimensions: int = DIMENSIONS,
    ):
        self._spark = spark
        self._rule = rule
        self._dimensions = dimensions
        self._days = DailyPartitionedOutput(spark, path, "days")
        self._late_rejects = DailyPartitionedOutput(spark, path, "late_rejects")

    def cluster_files(
        self, input_dir: str, day: str | None = None, shard_size: int | None = None
    ) -> None:
        """Cluster the text files for one day or all days, in read order.

        Overwrites those days' partitions, even if their input is now empty. Other partitions are
        unchanged.
        """
        lines = read_day_folders(self._spark, input_dir, day)
        days = list_covered_days(self._spark, input_dir, day)
        self._cluster(
            lines.withColumn("table_id", F.lit(None).cast("bigint")), days, shard_size
        )

    def cluster(self, lines: DataFrame, shard_size: int | None = None) -> None:
        """Cluster each day in `lines` from scratch, leaving other partitions unchanged.

        If `shard_size` is set, days that exceed it are clustered approximately, in shards.
        """
        self._cluster(
            lines.withColumn("table_id", F.col("line_id")),
            get_distinct_days(lines),
            shard_size,
        )

    def backfill(self, late_lines: DataFrame) -> None:
        """Merge late-arriving lines into the stored topics, skipping lines already stored.

        Only partitions with a new or newly matched article are rewritten. Malformed lines are
        appended to their day's `late_rejects` partition.
        """
        lines = late_lines.withColumn("table_id", F.col("line_id"))
        late_days = get_distinct_days(lines)
        self._add_late_rejects(self._malformed(lines), late_days)
        members = self._stored(late_days).members
        articles = self._articles(lines, is_late=True)
        articles = materialize(
            articles.join(members, ["stat_date", "table_id"], "anti")
        )
        if days := get_distinct_days(articles):
            existing = self._stored(days)
            matches = _match_late_articles(members, articles)
            new_articles = articles.join(matches, ["stat_date", "table_id"], "anti")
            updated_df = cluster_topics(
                new_articles, self._rule, start=existing.topics
            ).records
            new_ids = matches.withColumnRenamed("table_id", "new_id")
            retained_df = (
                existing.records.filter(F.col("record") != TOPIC)
                .join(new_ids, ["stat_date", "line_id"], "left")
                .withColumn("table_id", F.coalesce("table_id", "new_id"))
            )
            self._replace(
                materialize(
                    retained_df.unionByName(updated_df, allowMissingColumns=True)
                ),
                days,
            )

    def topics(self) -> DataFrame:
        return self._stored().topics

    def members(self) -> DataFrame:
        return self._stored().members.select(*_KEY, "line_id", "doc_id", "is_late")

    def malformed_lines(self) -> DataFrame:
        records = self._stored().records.filter(F.col("record") == _MALFORMED)
        return records.select("line_id", "stat_date", "line", "status")

    def late_rejects(self) -> DataFrame:
        """Return the malformed lines from all backfills."""
        return self._late_rejects.read(_REJECT_SCHEMA)

    def report(self, day: str | None = None) -> DataFrame:
        """Return one row per topic, with ordered members and keywords by descending weight."""
        columns = [*_KEY, "n_articles", "doc_ids", "words", "weights"]
        return self._with_members(day).select(
            *columns, norm("sum_vec").alias("sum_norm")
        )

    def summary(self, day: str | None = None) -> DataFrame:
        """Return the `report` without member lists, so it scales to topics of any size."""
        columns = [
            *_KEY,
            "n_articles",
            "words",
            "weights",
            norm("sum_vec").alias("sum_norm"),
        ]
        return self._stored(None if day is None else [day]).topics.select(columns)

    def export_text(self, output_dir: str, day: str | None = None) -> None:
        """Write topic text files for one day or all days, leaving other days' files unchanged."""
        topics = self._with_members(day).withColumnRenamed("doc_ids", "members")
        write_daily_topics(
            topics, output_dir, self._days.days() if day is None else [day]
        )

    def lateness_report(self) -> DataFrame:
        """Return the on-time and backfilled article counts for each topic."""
        late_counts = (
            self.members()
            .filter("is_late")
            .groupBy(*_KEY)
            .agg(F.count("*").alias("n_late"))
        )
        topic_counts = self.topics().join(late_counts, _KEY, "left").fillna(0, "n_late")
        return topic_counts.select(
            "topic_id",
            "stat_date",
            (F.col("n_articles") - F.col("n_late")).alias("n_punctual"),
            "n_late",
            F.sort_array("words").alias("words"),
            norm("sum_vec").alias("sum_norm"),
        )

    def _cluster(
        self, lines: DataFrame, days: Sequence[str], shard_size: int | None
    ) -> None:
        articles = self._articles(lines, is_late=False)
        if shard_size:
            clustering = cluster_topics_sharded(articles, self._rule, shard_size)
        else:
            clustering = cluster_topics(articles, self._rule, sized_by=lines)
        malformed = self._malformed(lines).withColumn("record", F.lit(_MALFORMED))
        self._replace(
            clustering.records.unionByName(malformed, allowMissingColumns=True), days
        )

    def _articles(self, lines: DataFrame, is_late: bool) -> DataFrame:
        metadata_cols = {
            "digest": F.xxhash64(F.rtrim("line", F.lit("\r"))),
            "is_late": F.lit(is_late),
        }
        enriched_df = lines.select(
            "line_id", "table_id", "stat_date", "line"
        ).withColumns(metadata_cols)
        return parse_articles(enriched_df, self._dimensions)

    def _malformed(self, lines: DataFrame) -> DataFrame:
        raw_lines = lines.select("line_id", "stat_date", "line")
        return filter_invalid_rows(raw_lines, article_status(self._dimensions))

    def _add_late_rejects(self, malformed: DataFrame, days: Sequence[str]) -> None:
        existing_rejects = self.late_rejects().filter(F.col("stat_date").isin(days))
        self._late_rejects.append(
            malformed.join(existing_rejects, ["stat_date", "line_id"], "anti")
        )

    def _with_members(self, day: str | None) -> DataFrame:
        stored = self._stored(None if day is None else [day])
        return stored.topics.join(member_lists(stored.members, _KEY), _KEY)

    def _stored(self, days: Sequence[str] | None = None) -> Clustering:
        records = self._days.read(_STORE_SCHEMA)
        return Clustering(
            records if days is None else records.filter(F.col("stat_date").isin(days))
        )

    def _replace(self, records: DataFrame, days: Sequence[str]) -> None:
        self._days.replace(
            records.select(StructType.fromDDL(_STORE_SCHEMA).names), days
        )


def _match_late_articles(members: DataFrame, articles: DataFrame) -> DataFrame:
    """Match file-sourced members one-to-one with late-arriving articles on date and text digest.

    Returns the `stat_date`, the member's `line_id` and the article's `table_id`.
    """
    content_key = ["stat_date", "digest"]
    late_df = articles.select(*content_key, "table_id")
    file_members = (
        members.filter(F.isnull("table_id"))
        .select(*content_key, "line_id")
        .join(late_df, content_key, "semi")
    )
    file_members = materialize(file_members)
    join_key = content_key
    if not file_members.isEmpty():
        file_members = add_group_row_number(
            file_members, content_key, ["line_id"], "copy_no"
        )
        late_df = add_group_row_number(late_df, content_key, ["table_id"], "copy_no")
        join_key = [*content_key, "copy_no"]
    return materialize(
        file_members.join(late_df, join_key).select("stat_date", "line_id", "table_id")
    )
