"""Aggregations over articles assigned to topics. Sums are pre-aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions import vectors
from plumbline.operators.joins import lookup_join
from plumbline.operators.numbering import add_group_row_number
from plumbline.operators.topics import MAX_KEYWORDS, THRESHOLD
from plumbline.operators.topics.articles import DIMENSIONS
from plumbline.operators.topics.clustering import cluster_topics
from plumbline.operators.topics.single_pass import Rule
from plumbline.runtime.scratch import materialize

# Round summed weights before comparing so that summation order cannot break a tie.
WEIGHT_DECIMALS = 6

_PAGES = 256


def merge_keywords(
    assignments: DataFrame, key: Sequence[str] = ("topic_id",)
) -> DataFrame:
    """Return the total `weight` and article count (`n_articles`) per topic and `word`."""
    keywords = F.arrays_zip(
        F.col("words").alias("word"), F.col("weights").alias("weight")
    )
    return (
        assignments.select(*key, F.inline(keywords))
        .groupBy(*key, "word")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_articles"))
    )


def top_keywords(
    keywords: DataFrame, key: Sequence[str] = ("topic_id",), count: int = MAX_KEYWORDS
) -> DataFrame:
    """Return each topic's top `count` words by weight with `rank_no`, breaking ties by code point.

    Spark applies the rank limit per partition first, so large topics are pruned before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc("weight"), "word")
    )
    return (
        keywords.select(
            *key, "word", F.round("weight", WEIGHT_DECIMALS).alias("weight")
        )
        .withColumn("rank_no", rank)
        .filter(F.col("rank_no") <= count)
    )


def sum_vectors(
    assignments: DataFrame,
    key: Sequence[str] = ("topic_id",),
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each topic's `sum_vec` (the element-wise sum of `vec`) and `n_articles`."""
    sum_exprs = ", ".join(f"sum(vec[{i}])" for i in range(dimensions))
    return assignments.groupBy(*key).agg(
        F.expr(f"array({sum_exprs})").alias("sum_vec"), F.count("*").alias("n_articles")
    )


def member_positions(assignments: DataFrame) -> DataFrame:
    """Add `member_no`, the row number by `line_id` within each topic. Scales to any topic size."""
    return add_group_row_number(assignments, ["topic_id"], ["line_id"], "member_no")


def member_lists(
    members: DataFrame, key: Sequence[str], order: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Collect each topic's `doc_ids` sorted by `order`, whose last column must be numeric.

    Ranges of the sort key are collected into sorted pages in parallel, so the final aggregation
    only concatenates pages. `members` is read twice. Each list must still fit in one row;
    `member_positions` has no such limit.
    """
    *leading_cols, range_col = order
    min_value, max_value = members.agg(F.min(range_col), F.max(range_col)).first()
    page_width = ((max_value or 0) - (min_value or 0)) // _PAGES + 1
    page = F.struct(
        *leading_cols, F.floor(F.col(range_col) / page_width).alias("stretch")
    )
    ids_in_page = F.sort_array(F.collect_list(F.struct(range_col, "doc_id")))["doc_id"]
    pages = F.sort_array(F.collect_list(F.struct("page", "ids")))["ids"]
    return (
        members.groupBy(*key, page.alias("page"))
        .agg(ids_in_page.alias("ids"))
        .groupBy(*key)
        .agg(F.flatten(pages).alias("doc_ids"))
    )


def topic_members(assignments: DataFrame, topics: DataFrame) -> DataFrame:
    """Return each topic's `doc_ids` in arrival order, with its article and day counts.

    `n_active_topics` is the number of topics with at least one article.
    """
    members = materialize(
        assignments.select("topic_id", "line_id", "doc_id", "stat_date")
    )
    counts = members.groupBy("topic_id").agg(
        F.count("*").alias("n_articles"), F.count_distinct("stat_date").alias("n_days")
    )
    return (
        topics.select("topic_id")
        .join(counts, "topic_id", "left")
        .join(member_lists(members, ["topic_id"]), "topic_id", "left")
        .select(
            "topic_id",
            F.coalesce("doc_ids", F.array()).alias("doc_ids"),
            F.zeroifnull("n_articles").alias("n_articles"),
            F.zeroifnull("n_days").alias("n_days"),
            F.lit(counts.count()).cast("bigint").alias("n_active_topics"),
        )
    )


def topic_cohesion(articles: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Cluster each day and measure the similarity of members to their topic's final vector."""
    key = ["topic_id", "stat_date"]
    content = articles.select("stat_date", "line_id", "words", "weights", "vec")
    clustering = cluster_topics(
        content.withColumn("own", F.col("vec")), Rule(threshold)
    ).stored()
    members = clustering.members.select(*key, "own")
    score = F.col("final_score")
    return (
        lookup_join(members, clustering.topics.select(*key, "sum_vec"), key)
        .withColumn("final_score", vectors.projection("own", "sum_vec"))
        .withColumn("cosine", F.try_divide(score, vectors.norm("own")))
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_articles"),
            F.avg("cosine").alias("mean_cosine"),
            F.min("cosine").alias("min_cosine"),
            F.count_if(score.isNull() | (score <= threshold)).alias("n_drifted"),
        )
    )


def threshold_sweep(articles: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Cluster at all thresholds in parallel and return daily topic counts and sizes for each."""
    group_cols = ["threshold", "stat_date"]
    content = articles.select("stat_date", "line_id", "words", "weights", "vec")
    return (
        cluster_topics(
            content, Rule("threshold"), group_cols, thresholds=sorted(set(thresholds))
        )
        .topics.groupBy(*group_cols)
        .agg(
            F.sum("n_articles").alias("n_articles"),
            F.count("*").alias("n_topics"),
            F.count_if(F.col("n_articles") == 1).alias("n_single"),
            F.max("n_articles").alias("max_size"),
        )
    )
