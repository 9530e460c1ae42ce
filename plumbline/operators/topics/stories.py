"""Track stories over time by linking each day's topics to those of the previous day."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.batch_scoring import (
    Columns,
    Scorer,
    result_schema,
    score_in_tiles,
    to_matrix,
)
from plumbline.operators.joins import lookup_join
from plumbline.operators.topics import THRESHOLD
from plumbline.operators.topics.articles import (
    parse_stat_date,
    count_rows_by_day,
    lookup_by_day,
)
from plumbline.operators.topics.buckets import (
    compute_hash_bits,
    bucket_column,
    probe_column,
)
from plumbline.operators.topics.search import (
    TopicVectorIndex,
    argmin_per_row,
    compute_norms,
)
from plumbline.runtime.limits import get_max_task_rows
from plumbline.runtime.scratch import materialize

# Round cosines before comparing so that floating-point noise cannot break ties between duplicates.
_COSINE_DECIMALS = 9

# Standard settings for approximate search: topics per bucket, and the probability of missing a
# parent whose similarity is just above the threshold.
BUCKET_SIZE = 4_096
MISS_RATE = 0.02


def link_topics_across_days(
    topics: DataFrame,
    threshold: float = THRESHOLD,
    bucket_size: int | None = None,
    miss_rate: float = 0.0,
) -> DataFrame:
    """Return each topic with its `parent_id`, `cosine`, `story_id` and `age_days`.

    The parent is the most similar topic of the previous calendar day, if their cosine similarity
    exceeds the threshold. The story is the root topic of the parent chain.

    Each day's topics are hashed into buckets of about `bucket_size`, which defaults to the per-task
    row limit. The next day's topics skip buckets too distant to contain a match. This search is
    exact, but in high dimensions its cost is still nearly quadratic in the topics per day. A
    nonzero `miss_rate` prunes far more buckets. Each link depends only on the two days it connects.
    """
    topics = materialize(
        topics.select("topic_id", "stat_date", "n_articles", "sum_vec")
    )
    day_counts, bucket_size = count_rows_by_day(
        topics
    ), bucket_size or get_max_task_rows(topics.sparkSession)
    bits_by_day = {
        day: compute_hash_bits(count, bucket_size) for day, count in day_counts.items()
    }
    links = materialize(_find_best_parents(topics, bits_by_day, threshold, miss_rate))
    return (
        topics.join(links, "topic_id", "left")
        .join(_find_roots(links, longest_chain=len(day_counts) - 1), "topic_id", "left")
        .select(
            "topic_id",
            "stat_date",
            "n_articles",
            "parent_id",
            "cosine",
            F.coalesce("story_id", "topic_id").alias("story_id"),
            F.zeroifnull("age_days").alias("age_days"),
        )
    )


def _find_best_parents(
    topics: DataFrame, bits_by_day: dict[str, int], threshold: float, miss_rate: float
) -> DataFrame:
    children = topics.withColumn(
        "stat_date", F.date_format(parse_stat_date() - 1, "yyyyMMdd")
    )
    parents = topics.withColumnRenamed("topic_id", "parent_id")
    parent_bucket = probe_bucket = F.lit(0)
    if any(bits_by_day.values()):
        day_bits = F.zeroifnull(lookup_by_day(bits_by_day))
        parent_bucket = bucket_column("sum_vec", day_bits)
        probe_bucket = F.explode(
            probe_column("sum_vec", day_bits, F.lit(float(threshold)), miss_rate)
        )
    tile_matches = score_in_tiles(
        children.select(
            "stat_date", probe_bucket.alias("bucket"), "topic_id", "sum_vec"
        ),
        parents.select(
            "stat_date", parent_bucket.alias("bucket"), "parent_id", "sum_vec"
        ),
        partial(_make_parent_scorer, threshold),
        result_schema(None, "topic_id bigint, parent_id bigint, cosine double"),
        row_key=["topic_id"],
        model_key=["parent_id"],
        on=["stat_date", "bucket"],
    )
    return tile_matches.groupBy("topic_id").agg(
        F.min_by("parent_id", F.struct(-F.col("cosine"), "parent_id")).alias(
            "parent_id"
        ),
        F.max("cosine").alias("cosine"),
    )


def _make_parent_scorer(threshold: float, parents: pa.Table) -> Scorer:
    vector_index = TopicVectorIndex(to_matrix(parents["sum_vec"]))
    ids = parents["parent_id"].to_numpy()

    def find_nearest_parents(batch: pa.RecordBatch) -> Columns:
        sums, matches = to_matrix(batch["sum_vec"]), []
        for rows, parent_indices, cosines in vector_index.passing(
            sums / compute_norms(sums)[:, None], threshold
        ):
            cosines = cosines.round(_COSINE_DECIMALS)
            best = argmin_per_row(rows, -cosines, ids[parent_indices])
            best = best[cosines[best] > threshold]
            matches.append((rows[best], ids[parent_indices[best]], cosines[best]))
        rows, parent_ids, cosines = map(np.concatenate, zip(*matches))
        topic_ids = batch["topic_id"].take(rows)
        return {"topic_id": topic_ids, "parent_id": parent_ids, "cosine": cosines}

    return find_nearest_parents


def _find_roots(links: DataFrame, longest_chain: int) -> DataFrame:
    """Find each parent chain's root by pointer jumping: every self-join doubles the hop count."""
    ancestors = links.selectExpr("topic_id", "parent_id AS story_id", "1 AS age_days")
    n_hops = 1
    while n_hops < longest_chain:
        next_ancestors = ancestors.toDF("story_id", "further_id", "further_days")
        ancestors = materialize(
            lookup_join(ancestors, next_ancestors, ["story_id"], "left").select(
                "topic_id",
                F.coalesce("further_id", "story_id").alias("story_id"),
                (F.col("age_days") + F.zeroifnull("further_days")).alias("age_days"),
            )
        )
        n_hops *= 2
    return ancestors
