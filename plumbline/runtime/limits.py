"""Size checks that guard every broadcast and collect."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES_SETTING = "spark.plumbline.broadcastBytes"
TASK_ROWS_SETTING = "spark.plumbline.taskRows"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SAMPLES_PER_LIMIT = 64


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for tables and models, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(128 << 20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a task processes at once; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a built-in Spark setting."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def override_shuffle_partitions(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily override the shuffle partition count. Streaming queries retain it permanently."""
    return session_setting(spark, _SHUFFLE_PARTITIONS_SETTING, n_partitions)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast threshold, using measured rather than estimated size.

    Rows are measured as JSON, which covers nested values and leaves room for hash table overhead.
    If the sources are large, rows are first sampled with probability proportional to their size.
    The scan exits early once the sample has twice the row count expected at the threshold.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    row_sizes = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    if _get_source_bytes(df) > max_bytes:
        sampled_df = row_sizes.filter(
            F.rand(0) * (max_bytes / _SAMPLES_PER_LIMIT) < F.col("size")
        )
        if len(sampled_df.take(2 * _SAMPLES_PER_LIMIT)) == 2 * _SAMPLES_PER_LIMIT:
            return False
    return (row_sizes.agg(F.sum("size")).first()[0] or 0) <= max_bytes


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as model parameters, raising if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def _get_source_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of `df` from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
