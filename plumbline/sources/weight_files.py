"""Weight files: one decimal per CRLF line, in index order, for inspection with other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.sources.outputs import create_overwrite_writer
from plumbline.sources.text_lines import (
    CRLF,
    as_text,
    repartition_and_sort_lines,
    read_partitioned_lines,
    with_line_numbers,
)

_OUTPUT_NAME = "weights"


def write_weights(weights: DataFrame, folder: str, by: str = "model_id") -> None:
    """Write `(idx, weight)` partitioned by the `by` column. Indices must be contiguous."""
    lines = weights.withColumn("line", F.col("weight").cast("string"))
    writer = create_overwrite_writer(
        repartition_and_sort_lines(lines, [by], "idx"), folder, _OUTPUT_NAME
    )
    as_text(writer, CRLF).partitionBy(by).save()


def read_weights(
    spark: SparkSession, folder: str, by: str = "model_id", data_type: str = "bigint"
) -> DataFrame:
    """Read the output of `write_weights` back into its original schema."""
    lines = read_partitioned_lines(spark, f"{folder}/{_OUTPUT_NAME}", by, data_type)
    return with_line_numbers(lines, by).select(
        by,
        (F.col("line_no") - 1).alias("idx"),
        F.col("line").cast("double").alias("weight"),
    )
