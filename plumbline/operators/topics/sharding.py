"""Approximate clustering for days or individual stories too large for one sequential pass.

Each stage partitions a day into shards by vector direction and runs single-pass clustering on each
shard. The next stage repartitions with different hyperplanes and clusters the resulting topics as
if they were articles, merging subclusters of a story that was split across shards. A subcluster
joins a topic if its members' mean score exceeds the threshold, which keeps merged topics about as
cohesive as those of the exact algorithm.
"""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import lookup_join
from plumbline.operators.topics.articles import count_rows_by_day, lookup_by_day
from plumbline.operators.topics.buckets import compute_hash_bits, bucket_column
from plumbline.operators.topics.clustering import (
    Clustering,
    GroupedPass,
    to_singleton_items,
)
from plumbline.operators.topics.records import ARTICLE_CONTENT
from plumbline.operators.topics.single_pass import Rule
from plumbline.runtime.scratch import materialize

# Default number of articles per shard. One core clusters this many in about a second.
SHARD_SIZE = 20_000

# Probability that two articles scoring just above the threshold never share a shard.
_MISS_RATE = 0.2
# An article gets one chance to join a topic but a subcluster gets several, so the merge threshold
# is raised by this fraction of its distance to 1. This keeps the topic count close to the exact one.
_MERGE_MARGIN = 0.1


def cluster_topics_sharded(
    articles: DataFrame, rule: Rule = Rule(), shard_size: int = SHARD_SIZE
) -> Clustering:
    """Approximate `cluster_topics` per day, without member scores or running counts.

    Each task clusters at most roughly `shard_size` items at once. Days within that size get the
    same result as the sequential pass. Each day is clustered independently.
    """
    items = materialize(to_singleton_items(articles))
    day_counts = count_rows_by_day(items)
    n_stages = {
        day: _n_stages(compute_hash_bits(count, shard_size), rule)
        for day, count in day_counts.items()
    }
    merge_rule = replace(
        rule, threshold=rule.threshold + _MERGE_MARGIN * max(0, 1 - rule.threshold)
    )
    stage_assignments, final_topics = [], []
    for stage in range(max(n_stages.values(), default=1)):
        grouped_pass = GroupedPass(
            merge_rule if stage else rule, ["stat_date", "cell", "part"]
        )
        clustering = grouped_pass.place(
            _assign_shards(items, day_counts, shard_size, seed=stage)
        ).stored()
        pending_days = [
            day
            for day in day_counts
            if day_counts[day] > shard_size and stage + 1 < n_stages[day]
        ]
        is_pending = F.col("stat_date").isin(pending_days)
        stage_assignments.append(clustering.members)
        final_topics.append(clustering.topics.filter(~is_pending).drop("cell", "part"))
        if not pending_days:
            break
        items = _topics_to_articles(clustering.topics.filter(is_pending))
        day_counts = count_rows_by_day(items)
    members = _resolve_assignments(stage_assignments).select(
        *articles.drop(*ARTICLE_CONTENT).columns, "topic_id"
    )
    topics = reduce(DataFrame.union, final_topics).withColumn(
        "topic_no", F.col("topic_id")
    )
    return Clustering.of(members, topics)


def _n_stages(bits: int, rule: Rule) -> int:
    """Return the stage count: one initial stage plus merge stages that increase with `bits`."""
    split_probability = (
        1 - (1 - math.acos(min(max(rule.threshold, 0), 1)) / math.pi) ** bits
    )
    return 1 + (
        math.ceil(math.log(_MISS_RATE, split_probability)) if split_probability else 1
    )


def _topics_to_articles(topics: DataFrame) -> DataFrame:
    renamed = topics.withColumnsRenamed({"topic_id": "line_id", "sum_vec": "vec"})
    return renamed.select(
        "stat_date", "line_id", "words", "weights", "vec", "n_articles"
    )


def _assign_shards(
    items: DataFrame, day_counts: dict[str, int], shard_size: int, seed: int
) -> DataFrame:
    """Add `cell`, the vector's hash bucket, and `part`, an id-based salt for oversized buckets."""
    bits_by_day = {
        day: compute_hash_bits(count, shard_size) for day, count in day_counts.items()
    }
    bucketed = items.withColumn(
        "cell", bucket_column("vec", lookup_by_day(bits_by_day), seed)
    )
    n_parts = F.ceil(F.count("*") / shard_size).alias("n_parts")
    part_counts = materialize(bucketed.groupBy("stat_date", "cell").agg(n_parts))
    with_part_counts = lookup_join(bucketed, part_counts, ["stat_date", "cell"], "left")
    salt = F.pmod(F.xxhash64("line_id", F.lit(seed)), "n_parts")
    return with_part_counts.withColumn("part", salt).drop("n_parts")


def _resolve_assignments(stage_assignments: list[DataFrame]) -> DataFrame:
    """Resolve each article's final topic by joining the stage assignments from last to first.

    This order limits skew: each join key covers at most one shard's items, regardless of the size
    of the final topic.
    """
    resolved = stage_assignments.pop()
    for assignments in reversed(stage_assignments):
        id_mapping = resolved.filter(F.col("line_id") != F.col("topic_id")).select(
            F.col("line_id").alias("topic_id"), F.col("topic_id").alias("final_id")
        )
        joined = assignments.join(id_mapping, "topic_id", "left")
        resolved = joined.withColumn("topic_id", F.coalesce("final_id", "topic_id"))
    return resolved
