"""Consecutive row numbering without shuffling a table or a large group into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumbline.functions.literals import nested_literal
from plumbline.operators.joins import among, lookup_join, surely_not_among
from plumbline.runtime.limits import get_shuffle_partitions, get_max_task_rows
from plumbline.runtime.scratch import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order as `output_col`, beginning at `start`."""
    sorted_df = _range_partition_and_sort(df, order)
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = nested_literal(
        list(accumulate(ordered_sizes, initial=start)), "array<bigint>"
    )
    return sorted_df.select(
        *df.columns, (offsets[F.col("_range")] + F.col("_place")).alias(output_col)
    )


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add zero-based row numbers within each group as `output_col`. Group keys must not be null."""
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order])
    return add_run_offsets(sorted_df, group_cols, ["_range"], "_place", output_col)


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add inclusive cumulative sums per group. `sum_cols` maps output names to input columns."""

    def build_cumulative_sums(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {name: F.sum(column).over(frame) for name, column in sum_cols.items()}

    sorted_df = _range_partition_and_sort(df, [*group_cols, *order])
    join_keys = [*group_cols, "_range"]
    partition_totals = sorted_df.groupBy(*join_keys).agg(
        *(F.sum(column).alias(column) for column in sum_cols.values())
    )
    cumulative_totals = build_cumulative_sums(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = partition_totals.select(
        *join_keys,
        *((cumulative_totals[n] - F.col(c)).alias(n) for n, c in sum_cols.items())
    )
    local_sums = build_cumulative_sums(Window.partitionBy(*join_keys).orderBy("_place"))
    return lookup_join(sorted_df, materialize(offsets), join_keys).select(
        *df.columns,
        *((F.col(name) + local_sums[name]).alias(name) for name in sum_cols)
    )


def add_run_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    run_cols: Sequence[str],
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Convert `position_col`, consecutive within each run, to a zero-based row number per group.

    Runs are ordered by `run_cols`, which are dropped along with `position_col`.
    Only one summary row per run is shuffled.
    """
    run_stats = df.groupBy(*group_cols, *run_cols).agg(
        F.min(position_col).alias("first"), F.count("*").alias("size")
    )
    run_end = F.sum("size").over(Window.partitionBy(*group_cols).orderBy(*run_cols))
    offsets = run_stats.select(
        *group_cols,
        *run_cols,
        (run_end - F.col("size") - F.col("first")).alias("_shift")
    )
    joined = lookup_join(df, materialize(offsets), [*group_cols, *run_cols])
    return joined.withColumn(output_col, F.col(position_col) + F.col("_shift")).drop(
        "_shift", position_col, *run_cols
    )


def add_duplicate_index(df: DataFrame, output_col: str = "copy_no") -> DataFrame:
    """Add a zero-based index within each set of identical rows.

    Only hashes are shuffled to find candidate duplicates. The remaining rows are not shuffled.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    duplicate_hashes = materialize(hashed.groupBy("_hash").count().filter("count > 1"))
    candidates = among(hashed, duplicate_hashes, "_hash").drop("_hash")
    unique_rows = surely_not_among(hashed, duplicate_hashes, "_hash").drop("_hash")
    numbered = materialize(_count_and_expand(candidates, output_col))
    return unique_rows.withColumn(output_col, F.lit(0).cast("bigint")).union(numbered)


def _count_and_expand(df: DataFrame, output_col: str) -> DataFrame:
    """Number duplicate rows by counting them and exploding each count into indices.

    Counts are pre-aggregated before the shuffle, and very large counts are exploded across tasks.
    """
    chunk_size = get_max_task_rows(df.sparkSession)
    counts = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("_last"))
    first_chunks = counts.withColumn("_first", F.lit(0).cast("bigint"))
    remaining_chunks = (
        counts.filter(F.col("_last") >= chunk_size)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(chunk_size), "_last", F.lit(chunk_size))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    indices = F.sequence("_first", F.least(F.col("_first") + chunk_size - 1, "_last"))
    return first_chunks.unionByName(remaining_chunks).select(
        *df.columns, F.explode(indices).alias(output_col)
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize rows with their partition id (`_range`) and row offset (`_place`).

    The input partition id is the last range key, so that a hot key can span multiple partitions.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
    )
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return materialize(
        sorted_df.select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            row_offset.alias("_place")
        )
    )
