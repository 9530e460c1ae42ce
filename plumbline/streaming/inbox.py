"""Stream Parquet files from an inbox folder, and replay stored tables through it."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.runtime.scratch import materialize
from plumbline.streaming.job import StreamJob

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 << 30


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, oldest first, with an explicit schema."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay_batches(batches: list[DataFrame], job: StreamJob, inbox: str) -> None:
    """Backfill a job by appending each batch to `inbox` and running the job to completion.

    Each batch becomes one micro-batch regardless of its file count, which preserves batch order.
    The job stops after each one and resumes from its checkpoint; live files can use the same inbox.
    """
    for batch in batches:
        batch.write.mode("append").parquet(inbox)
        stream = read_inbox(batch.sparkSession, inbox, batch.schema, batch_bytes=None)
        job.start(stream).awaitTermination()


def split_by_range(df: DataFrame, order: Column, count: int = 3) -> list[DataFrame]:
    """Split rows into similarly sized ranges of `order`, which must be numeric and non-null."""
    quantiles = [i / count for i in range(1, count)]
    bounds = (
        df.agg(F.percentile_approx(order, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    predicates = [
        F.lit(False),
        *(order <= bound for bound in bounds or []),
        F.lit(True),
    ]
    return [
        df.filter(~up_to_lower & up_to_upper)
        for up_to_lower, up_to_upper in pairwise(predicates)
    ]


def split_by_hash(df: DataFrame, key: list[str], count: int = 3) -> list[DataFrame]:
    """Split rows into buckets by a hash of `key`, ignoring row order."""
    return [
        df.filter(F.pmod(F.xxhash64(*key), count) == bucket) for bucket in range(count)
    ]


def split_round_robin(df: DataFrame, count: int = 3) -> list[DataFrame]:
    """Split rows round-robin, so that even duplicate rows are spread across batches."""
    bucketed = materialize(
        df.withColumn("_delivery", F.monotonically_increasing_id() % count)
    )
    return [
        bucketed.filter(F.col("_delivery") == bucket).drop("_delivery")
        for bucket in range(count)
    ]
