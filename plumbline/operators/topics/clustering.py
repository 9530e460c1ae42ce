"""Exact single-pass clustering, run in parallel across groups of articles (usually days).

Each assignment changes the state that the next article sees, so a group must be processed
sequentially. The surrounding work is distributed:

* Spark sorts the articles and streams them through the pass, which holds topics but no members.
* A large group is processed in waves, with topics checkpointed between them, so a lost executor
  costs at most one wave. Its articles are written once, in chunks of half of `get_max_task_rows`.
  A wave reads one chunk, or as many as it needs for its articles to outnumber the topics it
  carries over. This keeps shuffle and write volume proportional to the article count.
* When there are many topics, a distributed tiled search finds each article's candidates before
  the wave. The task scores those candidates and any topics updated during the wave. Topics that
  are not a candidate for any article bypass the task.

`sharding.cluster_topics_sharded` gives up exactness to remove the sequential dependency as well.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline.functions.literals import nested_literal
from plumbline.operators.batch_scoring import result_schema
from plumbline.operators.joins import among, lookup_join, surely_not_among
from plumbline.operators.numbering import add_row_number, add_group_row_number
from plumbline.operators.topics.articles import get_distinct_days
from plumbline.operators.topics.candidates import find_candidates
from plumbline.operators.topics.records import (
    ARTICLE_CONTENT,
    CANDIDATES,
    MEMBER,
    RESULT_COLUMNS,
    TOPIC,
    TOPIC_CONTENT,
    place_partition,
)
from plumbline.operators.topics.single_pass import Rule
from plumbline.runtime.limits import (
    can_broadcast,
    get_shuffle_partitions,
    get_max_task_rows,
)
from plumbline.runtime.scratch import materialize, create_scratch_folder

# Fractions of `get_max_task_rows`: articles per chunk, and the most topics a task searches locally.
_WAVE_SHARE, _OWN_SEARCH_SHARE = 0.5, 0.1
# Minimum wave capacity, in articles per initial topic.
_ARTICLES_PER_TOPIC = 2
# The largest groups get a dedicated task once they reach this fraction of `get_max_task_rows`.
_MAX_OWN_TASKS, _OWN_TASK_SHARE = 256, 0.03


@dataclass(frozen=True)
class Clustering:
    """A clustering result: one table of member and topic rows, distinguished by `record`."""

    records: DataFrame
    group: Sequence[str] = ("stat_date",)

    @classmethod
    def of(
        cls,
        members: DataFrame,
        topics: DataFrame,
        group: Sequence[str] = ("stat_date",),
    ) -> "Clustering":
        return cls(
            _append_topic_records(members.withColumn("record", F.lit(MEMBER)), topics),
            group,
        )

    @property
    def members(self) -> DataFrame:
        """The articles with their topic assignments, excluding content columns.

        `topic_id` is the `line_id` of the article that created the topic, whose `score` is null.
        `topic_size` and `n_topics` count the topic's articles and the group's topics immediately
        after the assignment.
        """
        return self.records.where(F.col("record") == MEMBER).drop(
            "record", *TOPIC_CONTENT
        )

    @property
    def topics(self) -> DataFrame:
        """The final topics, with words by descending weight and `topic_no` in creation order."""
        columns = [*self.group, "topic_id", "topic_no", *TOPIC_CONTENT]
        return self.records.where(F.col("record") == TOPIC).select(columns)

    def stored(self) -> "Clustering":
        """Materialize the result so that members and topics can be read without recomputation."""
        return replace(self, records=materialize(self.records))


def cluster_topics(
    articles: DataFrame,
    rule: Rule = Rule(),
    group: Sequence[str] = ("stat_date",),
    order: Sequence[str] = ("line_id",),
    start: DataFrame | None = None,
    sized_by: DataFrame | None = None,
    thresholds: Sequence[float] | None = None,
) -> Clustering:
    """Assign each group's articles to topics in `order`, which must be a unique sort key.

    `start` holds the initial topics, such as the `topics` of an earlier clustering. Non-content
    columns of `articles` are passed through to the members. Execution is planned from the group
    sizes, which are cheaper to count in `sized_by`, the unparsed lines.

    If `thresholds` is given, every article is assigned once per threshold. The thresholds populate
    the `group` column named by `rule`, which is not present in `articles`.
    """
    grouped_pass = GroupedPass(rule, group, order, thresholds=thresholds)
    sizing_df = grouped_pass.per_threshold(articles if sized_by is None else sized_by)
    sizes = _get_largest_groups(sizing_df, group, _MAX_OWN_TASKS)
    min_size = _OWN_TASK_SHARE * get_max_task_rows(articles.sparkSession)
    grouped_pass = replace(
        grouped_pass, own_tasks=[key for key, size in sizes.items() if size >= min_size]
    )
    return grouped_pass.run(
        to_singleton_items(articles), start, max(sizes.values(), default=0)
    )


def cluster_from_saved(
    articles: DataFrame, saved_topics: DataFrame, rule: Rule = Rule()
) -> DataFrame:
    """Cluster each day from its own copy of `saved_topics`; return members with an `is_saved` flag."""
    numbered = add_row_number(
        saved_topics.select("topic_id", "words", "weights", "sum_vec"),
        ["topic_id"],
        "topic_no",
    )
    initial_topics = numbered.select(
        "*",
        F.lit(0).cast("bigint").alias("n_articles"),
        F.lit(None).cast("int").alias("rank"),
        F.explode(nested_literal(get_distinct_days(articles), "array<string>")).alias(
            "stat_date"
        ),
    )
    members = cluster_topics(articles, rule, start=initial_topics).members
    return members.withColumn("is_saved", F.col("topic_no") < numbered.count())


def to_singleton_items(articles: DataFrame) -> DataFrame:
    """Set `n_articles` to 1, since an input row of a pass can also represent several articles."""
    return articles.withColumn("n_articles", F.lit(1).cast("bigint"))


@dataclass(frozen=True)
class GroupedPass:
    """Ordered single-pass clustering, applied to every group of a table.

    Groups whose hashes are in `own_tasks` each get a dedicated task and are scheduled first, in
    that order. They would otherwise be stragglers, since each group runs sequentially.
    """

    rule: Rule
    group: Sequence[str]
    order: Sequence[str] = ("line_id",)
    own_tasks: Sequence[int] = ()
    thresholds: Sequence[float] | None = None

    def run(
        self, articles: DataFrame, topics: DataFrame | None, max_group_size: int
    ) -> Clustering:
        """Cluster the articles in as many waves as a group of `max_group_size` requires."""
        max_rows = get_max_task_rows(articles.sparkSession)
        n_topics = _max_group_size(topics, self.group)
        if use_distributed_search := n_topics > _OWN_SEARCH_SHARE * max_rows:
            topics = materialize(topics)
        if max_group_size > (chunk_size := max(1, int(_WAVE_SHARE * max_rows))):
            return self._in_waves(articles, topics, n_topics, chunk_size)
        articles = materialize(articles) if use_distributed_search else articles
        return self._wave(self.per_threshold(articles), topics, n_topics)

    def _in_waves(
        self,
        articles: DataFrame,
        topics: DataFrame | None,
        n_topics: int,
        chunk_size: int,
    ) -> Clustering:
        """Checkpoint each wave as input to the next. A group's final wave is evaluated lazily."""
        spark = articles.sparkSession
        group = list(self.group)
        folder = create_scratch_folder(spark, "waves")
        chunked = self._store_stretches(articles, chunk_size, f"{folder}/articles")
        grouped = self.per_threshold(chunked).groupBy(
            F.xxhash64(*group).alias("_group")
        )
        group_ends = materialize(grouped.agg(F.max("_stretch").alias("last")))
        last_chunks = {
            row.last for row in group_ends.select("last").distinct().collect()
        } or {0}
        if topics is not None:
            # Groups without any articles finish in the first wave.
            last_chunks.add(0)
        large_groups = group_ends.where("last > 0")
        large_groups = (
            F.broadcast(large_groups) if can_broadcast(large_groups) else large_groups
        )
        start, members, final_waves = 0, [], []
        while last_chunks:
            stop = start + max(
                1, math.ceil(_ARTICLES_PER_TOPIC * n_topics / chunk_size)
            )
            wave_articles = chunked.where(
                F.col("_stretch").between(start, stop - 1)
            ).drop("_stretch")
            continuing_groups = large_groups.where(F.col("last") >= stop)
            splits = (
                _split_by_group_hash(df, group, continuing_groups)
                for df in (self.per_threshold(wave_articles), topics)
            )
            continuing_inputs, final_inputs = zip(*splits)
            if min(last_chunks) < stop:
                final_waves.append(self._wave(*final_inputs, n_topics).records)
            if last_chunks := {chunk for chunk in last_chunks if chunk >= stop}:
                wave_records = self._wave(*continuing_inputs, n_topics).records
                wave_records.write.parquet(
                    f"{folder}/placed/_wave={start}", compression="zstd"
                )
                checkpoint = spark.read.parquet(f"{folder}/placed")
                members = [checkpoint.where(F.col("record") == MEMBER).drop("_wave")]
                topics = Clustering(
                    checkpoint.where(F.col("_wave") == start), group
                ).topics
                start = stop
                n_topics = _max_group_size(topics, group)
        return Clustering(reduce(DataFrame.unionByName, members + final_waves), group)

    def per_threshold(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per threshold, if `thresholds` is set."""
        if self.thresholds is None:
            return df
        threshold = F.explode(nested_literal(list(self.thresholds), "array<double>"))
        return df.select(threshold.alias(self.rule.threshold), "*")

    def place(
        self,
        articles: DataFrame,
        topics: DataFrame | None = None,
        candidates: DataFrame | None = None,
    ) -> Clustering:
        """Cluster each group within a single task. The caller must bound the group sizes.

        `candidates` holds the articles' candidate lists if the topics have already been searched.
        """
        records = articles.withColumn("record", F.lit(MEMBER))
        order = list(self.order)
        if topics is not None:
            records = _append_topic_records(
                records, topics.withColumnRenamed("sum_vec", "vec")
            )
            order.insert(0, F.asc_nulls_last("topic_no"))
        if candidates is not None:
            candidates = candidates.withColumn("record", F.lit(CANDIDATES))
            records = records.unionByName(candidates, allowMissingColumns=True)
            order.append(F.col("record") == MEMBER)
        schema = result_schema(articles.drop(*ARTICLE_CONTENT), RESULT_COLUMNS)
        cluster_partition = partial(
            place_partition, self.rule, self.group, to_arrow_schema(schema)
        )
        sorted_records = self._spread(records).sortWithinPartitions(*self.group, *order)
        return Clustering(
            sorted_records.mapInArrow(cluster_partition, schema), self.group
        )

    def _store_stretches(
        self, articles: DataFrame, chunk_size: int, path: str
    ) -> DataFrame:
        """Write each group's articles in chunks, partitioned by `_stretch`. Only keys are sorted."""
        group_cols = [name for name in self.group if name in articles.columns]
        keyed = articles.withColumn("_group", F.xxhash64(F.lit(0), *group_cols))
        keys = materialize(keyed.select("_group", *self.order))
        numbered = add_group_row_number(keys, ["_group"], self.order, "_at")
        sort_key = F.struct(*self.order)
        boundaries = numbered.where(
            (F.col("_at") > 0) & (F.col("_at") % chunk_size == 0)
        ).groupBy("_group")
        boundaries = materialize(
            boundaries.agg(F.collect_list(sort_key).alias("_cuts"))
        )
        chunk_index = F.zeroifnull(
            F.array_size(F.filter("_cuts", lambda boundary: boundary <= sort_key))
        )
        chunked = lookup_join(keyed, boundaries, ["_group"], "left").withColumn(
            "_stretch", chunk_index
        )
        chunked = chunked.drop("_group", "_cuts")
        chunked.write.parquet(path, partitionBy="_stretch", compression="zstd")
        return articles.sparkSession.read.schema(chunked.schema).parquet(path)

    def _wave(
        self, articles: DataFrame, topics: DataFrame | None, n_topics: int
    ) -> Clustering:
        """Cluster one wave of articles, given at most `n_topics` initial topics per group."""
        if n_topics <= _OWN_SEARCH_SHARE * get_max_task_rows(articles.sparkSession):
            return self.place(articles, topics)
        topic_key = F.xxhash64(*self.group).bitwiseXOR(F.col("topic_no"))
        keyed = topics.withColumn("topic_key", topic_key)
        # Scale the tile size with the topic count to keep row replication bounded.
        candidates = find_candidates(
            articles, keyed, self.rule, self.group, self.order, n_topics
        )
        # The task also needs the latest topic, to number new ones, and any still unranked topics.
        latest = keyed.groupBy(*self.group).agg(F.max("topic_no").alias("topic_no"))
        unranked = keyed.where(F.isnull("rank") & F.lit(self.rule.ranking == "frozen"))
        candidate_keys = candidates.select(F.explode("passed").alias("topic_key"))
        required_keys = candidate_keys.union(latest.select(topic_key)).union(
            unranked.select("topic_key")
        )
        task_topics, bypassed_topics = (
            filter_fn(keyed, required_keys, "topic_key").drop("topic_key")
            for filter_fn in (among, surely_not_among)
        )
        clustering = self.place(articles, task_topics, candidates.drop("passed"))
        return Clustering(
            _append_topic_records(clustering.records, bypassed_topics), self.group
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        if not self.own_tasks:
            return df.repartition(*self.group)
        n_dedicated = len(self.own_tasks)
        n_shared = get_shuffle_partitions(df.sparkSession)
        group_hash = F.xxhash64(*self.group)
        dedicated_id = (
            F.array_position(
                nested_literal(list(self.own_tasks), "array<bigint>"), group_hash
            )
            - 1
        )
        partition_id = F.when(dedicated_id >= 0, dedicated_id).otherwise(
            n_dedicated + F.pmod(group_hash, n_shared)
        )
        return df.repartitionById(n_dedicated + n_shared, partition_id.cast("int"))


def _get_largest_groups(
    df: DataFrame, group: Sequence[str], limit: int
) -> dict[int, int]:
    """Return the sizes of up to `limit` groups, keyed by group hash, largest first."""
    sizes = df.groupBy(F.xxhash64(*group)).count()
    return dict(sizes.orderBy(F.desc("count")).take(limit))


def _max_group_size(df: DataFrame | None, group: Sequence[str]) -> int:
    return (
        0 if df is None else max(_get_largest_groups(df, group, 1).values(), default=0)
    )


def _split_by_group_hash(
    df: DataFrame | None, group: Sequence[str], group_hashes: DataFrame
) -> list[DataFrame | None]:
    """Split `df` into rows whose group hash matches a `_group` in `group_hashes`, and the rest."""
    if df is None:
        return [None, None]
    keyed = df.withColumn("_group", F.xxhash64(*group))
    return [
        keyed.join(group_hashes, "_group", how).drop("_group")
        for how in ("semi", "anti")
    ]


def _append_topic_records(records: DataFrame, topics: DataFrame) -> DataFrame:
    return records.unionByName(
        topics.withColumn("record", F.lit(TOPIC)), allowMissingColumns=True
    )
