"""General DataFrame utilities: ranges, limits, zips, run parameters and batch transformations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.operators.numbering import add_row_number
from plumbline.runtime.concurrency import run_concurrently
from plumbline.runtime.limits import get_shuffle_partitions, get_max_task_rows


def range_table(
    spark: SparkSession, first: int, last: int, n_partitions: int | None = None
) -> DataFrame:
    """Return the integers from `first` to `last`, inclusive, in column `n`."""
    return spark.range(first, last + 1, numPartitions=n_partitions).toDF("n")


def limit_rows(rows: DataFrame, limit: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first `limit` rows in the given order, with a one-based `row_no`.

    If `limit` rows fit in one task, a top-k avoids a full sort: the input is coalesced to a bounded
    number of partitions, each of which emits only its own top rows.
    """
    if limit > get_max_task_rows(rows.sparkSession):
        return add_row_number(rows, order, "row_no", start=1).where(
            F.col("row_no") <= limit
        )
    row_no = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    coalesced = rows.coalesce(get_shuffle_partitions(rows.sparkSession))
    return coalesced.orderBy(*order).limit(limit).withColumn("row_no", row_no)


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column | str],
    right_order: Sequence[Column | str],
) -> DataFrame:
    """Join equal-length DataFrames by row position into `pos` and `left` and `right` structs."""

    def index_rows(
        rows: DataFrame, order: Sequence[Column | str], side: str
    ) -> DataFrame:
        return add_row_number(rows, order, "pos").select(
            "pos", F.struct(*rows.columns).alias(side)
        )

    left_indexed, right_indexed = run_concurrently(
        left.sparkSession,
        lambda: index_rows(left, left_order, "left"),
        lambda: index_rows(right, right_order, "right"),
    )
    n_left = left_indexed.count()
    n_right = right_indexed.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip {n_left} rows with {n_right}")
    return left_indexed.join(right_indexed, "pos")


def attach_parameters(
    rows: DataFrame, defaults: Mapping[str, Any] | None = None, /, **values: Any
) -> DataFrame:
    """Add a literal column for each run parameter. `values` override `defaults`."""
    parameters = {**(defaults or {}), **values}
    return rows.withColumns({name: F.lit(value) for name, value in parameters.items()})


def map_batches(
    rows: DataFrame,
    transformation: Callable[..., pd.DataFrame],
    schema: StructType | str,
    /,
    **parameters: Any,
) -> DataFrame:
    """Call `transformation(batch, **parameters)` on every pandas batch of `rows`.

    The parameters are serialized with each task, so executors use the run's values rather than the
    transformation's defaults. The transformation may return any number of rows matching `schema`.
    """

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield transformation(batch, **parameters)

    return rows.mapInPandas(transform, schema)


def keep_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order` values. Nulls sort lowest.

    Unlike a window function, this uses partial aggregation, so hot keys do not cause skew.
    """
    value_cols = [column for column in rows.columns if column not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return (
        rows.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*rows.columns)
    )


def add_up(rows: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sum the `values` columns by `key`, preserving their names."""
    return rows.groupBy(*key).agg(*(F.sum(column).alias(column) for column in values))
