"""Read and write vocabulary files: each line has a feature and its index, separated by a space."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.text import WHITE_SPACE
from plumbline.operators.saved_vocabularies import parse_entries
from plumbline.sources.outputs import create_overwrite_writer, write_rejects
from plumbline.sources.text_lines import (
    CRLF,
    as_text,
    repartition_and_sort_lines,
    read_lines,
    read_partitioned_lines,
    with_line_numbers,
    restore_boms,
)

_OUTPUT_NAME = "vocabulary"


def write_vocabulary(vocabulary: DataFrame, folder: str) -> None:
    """Write `(feature, idx)`. Features with whitespace cannot be read back and go to rejects."""
    has_whitespace = F.col("feature").rlike(WHITE_SPACE)
    write_rejects(vocabulary.filter(has_whitespace), folder)
    lines = vocabulary.filter(~has_whitespace).select(
        F.concat_ws(" ", "feature", "idx")
    )
    as_text(create_overwrite_writer(lines, folder, _OUTPUT_NAME), CRLF).save()


def read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_vocabulary` as `(line, feature, idx)`."""
    return parse_entries(
        restore_boms(read_lines(spark, f"{folder}/{_OUTPUT_NAME}")).select("line")
    )


def export_vocabulary_lines(lines: DataFrame, folder: str) -> None:
    """Export vocabulary lines to a new folder, partitioned by `model_id`."""
    sorted_lines = repartition_and_sort_lines(lines, ["model_id"], "line_no")
    as_text(sorted_lines.write).partitionBy("model_id").save(folder)


def read_vocabulary_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(model_id, line, line_no)` from a folder partitioned by `model_id`."""
    lines = read_partitioned_lines(spark, folder, "model_id", "bigint")
    return with_line_numbers(lines, "model_id")


def read_vocabulary_files(
    spark: SparkSession, paths_by_model: Mapping[int, str]
) -> DataFrame:
    """Read `(model_id, line, line_no)` from one file, or folder of files, per model id."""
    model_dfs = (
        read_lines(spark, path).withColumn("model_id", F.lit(model_id).cast("bigint"))
        for model_id, path in paths_by_model.items()
    )
    return with_line_numbers(reduce(DataFrame.unionByName, model_dfs), "model_id")
