"""Test row numbering, joins, sampling and generic row operators, including on skewed data."""

import math

import pytest
from pyspark.sql import functions as F

from plumbline.operators import joins, numbering, rows, sampling
from plumbline.operators.vocabulary import approx_vocabulary_size
from plumbline.plans import preparation, vocabularies
from plumbline.plans.inputs_sql import EXAMPLES
from plumbline.runtime.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.support.compare import assert_same_rows, collect_column


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame of 24,000 rows in 16 partitions, where half the rows have key 0."""
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    return spark.range(24_000, numPartitions=16).selectExpr("id % 2 * id AS key")


def max_partition_fraction(df, partition_col):
    sizes = collect_column(df.groupBy(partition_col).count(), "count")
    return max(sizes) / sum(sizes)


def test_row_numbering_is_contiguous_and_avoids_skew(skewed):
    numbered = numbering.add_row_number(skewed, ["key"], "idx", start=5)
    assert_same_rows(
        numbered.select("idx", "key"),
        enumerate(sorted(collect_column(skewed, "key")), 5),
    )
    assert max_partition_fraction(numbered, F.input_file_name()) < 0.2


def test_row_numbering_within_groups(spark):
    df = spark.range(300).withColumn("group", F.least(F.col("id") % 9, F.lit(2)))
    numbered = numbering.add_group_row_number(
        df, ["group"], [F.desc("id")], "place"
    ).collect()
    for group in range(3):
        group_rows = sorted(
            (row for row in numbered if row.group == group), reverse=True
        )
        assert [row.place for row in group_rows] == list(range(len(group_rows)))


def test_duplicate_indexing_is_distributed_across_tasks(skewed, settings):
    settings({TASK_ROWS_SETTING: 100})
    numbered = numbering.add_duplicate_index(skewed)
    expected = [(0, idx) for idx in range(12_000)] + [
        (key, 0) for key in range(1, 24_000, 2)
    ]
    assert_same_rows(numbered, expected)
    assert max_partition_fraction(numbered, F.spark_partition_id()) < 0.2


def test_salted_join_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(12_000).select(
        F.col("id").cast("int").alias("key"), -F.col("id")
    )
    for how in ("inner", "anti", "left"):
        salted = joins.salted_join(skewed, lookup_df, ["key"], how)
        assert_same_rows(salted, skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(salted, F.spark_partition_id()) < 0.35


def test_zip_raises_on_row_count_mismatch(spark):
    with pytest.raises(ValueError, match="cannot zip 3 rows with 4"):
        rows.zip_by_position(
            rows.range_table(spark, 1, 3, 3), spark.range(4), ["n"], ["id"]
        )


def test_map_batches_can_change_row_count(spark):
    def filter_multiples(batch, of=1):
        return batch[batch.id % of == 0].astype(str)

    mapped = rows.map_batches(
        spark.range(10, numPartitions=12), filter_multiples, "id string", of=4
    )
    assert collect_column(mapped, "id") == ["0", "4", "8"]


def test_random_splits_and_labels_are_unbiased_and_independent(spark):
    df = sampling.assign_random_labels(
        sampling.assign_splits(spark.range(40_000), ["id"]), ["id"]
    )
    aggs = [F.count("*"), F.avg((df.side == "test").cast("int")), F.avg("label")]
    for *_, n_rows, test_fraction, _ in (
        df.groupBy("label", df.id % 2).agg(*aggs).collect()
    ):
        assert test_fraction == pytest.approx(0.3, abs=2.5 / math.sqrt(n_rows))
    for *_, n_rows, _, positive_fraction in (
        df.groupBy("side", df.id < 9_000).agg(*aggs).collect()
    ):
        assert positive_fraction == pytest.approx(0.5, abs=2.5 / math.sqrt(n_rows))


def test_split_keeps_duplicates_together_and_is_stable_under_filtering(spark, odd):
    df = odd.table(spark, "token_rows")
    train_df, test_df = sampling.train_test_split(df, ["row_id"])
    assert_same_rows(train_df.union(test_df), df)
    splits = preparation.train_test_split(spark, odd.path)
    assert_same_rows(splits.drop("side"), df.groupBy("row_id").count())
    _, test_subset = sampling.train_test_split(
        df.filter("row_id % 3 = 0").repartition(5), ["row_id"]
    )
    expected = splits.filter("side = 'test' AND row_id % 3 = 0")
    assert set(collect_column(test_subset, "row_id")) == set(
        collect_column(expected, "row_id")
    )


def test_random_label_is_deterministic_per_device(spark, odd):
    labels = preparation.random_label(spark, odd.path)
    profiles = odd.table(spark, "device_profiles")
    labelled_profiles = sampling.assign_random_labels(
        profiles.repartition(5), ["device_id"]
    )
    expected = labelled_profiles.groupBy("device_id", "label").count()
    assert_same_rows(labels.select("device_id", "label", "n_rows"), expected)


def test_vocabulary_size_estimates(spark, data):
    exact_sql = f"""
        WITH {EXAMPLES},
        periods AS (SELECT *, unnest(['all', logged_at::DATE::TEXT]) AS name FROM all_examples)
        SELECT name, count(*), len(list_distinct(flatten(list(coalesce(tokens, [])))))
        FROM periods WHERE name IS NOT NULL GROUP BY name
    """
    actual = sorted(vocabularies.approx_vocabulary_size(spark, data.path).collect())
    for row, (*key, n_features) in zip(
        actual, sorted(data.sql(exact_sql).fetchall()), strict=True
    ):
        assert tuple(row) == (
            *key,
            pytest.approx(n_features, abs=0.05 * n_features + 2),
        )


def test_vocabulary_size_estimates_ignore_order_and_duplicates(spark, given):
    df = given("sf0.01").table(spark, "token_rows")
    duplicated_df = df.union(df).repartition(5)
    expected = approx_vocabulary_size(df).withColumn("n_rows", 2 * F.col("n_rows"))
    assert_same_rows(approx_vocabulary_size(duplicated_df), expected)


def test_vocabulary_size_on_empty_input(spark, empty):
    assert_same_rows(
        vocabularies.approx_vocabulary_size(spark, empty.path), [("all", 0, 0)]
    )


def test_running_sums_accumulate_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": False})
    df = spark.range(300).selectExpr("id", "id < 20 AS small")
    actual = numbering.running_sums(df, ["small"], [F.desc("id")], {"total": "id"})
    assert_same_rows(
        actual, [(n, n < 20, sum(range(n, 20 if n < 20 else 300))) for n in range(300)]
    )


@pytest.mark.parametrize(("limit", "most"), [(10**6, 110), (0, 1000)])
def test_bitmap_filter_has_no_false_negatives(spark, settings, limit, most):
    settings({BROADCAST_BYTES_SETTING: limit})
    df = spark.range(-500, 500)
    keys_df = spark.range(-150, 150, 3)
    candidate_ids = collect_column(joins.among(df, keys_df, "id"), "id")
    excluded_ids = collect_column(joins.surely_not_among(df, keys_df, "id"), "id")
    assert set(range(-150, 150, 3)) <= set(candidate_ids) and len(candidate_ids) <= most
    assert sorted(candidate_ids + excluded_ids) == list(range(-500, 500))
