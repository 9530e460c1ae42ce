"""Read and write uncompressed UTF-8 text as DataFrames of lines, optionally preserving order.

A folder's read order is by file name, then by line position within each file.

Spark's reader strips a leading byte order mark (BOM). `with_line_numbers` and `restore_boms`
detect it by comparing the file size with the total size of its lines, and restore it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.literals import create_small_dataframe
from plumbline.operators.joins import lookup_join
from plumbline.operators.numbering import add_run_offsets
from plumbline.runtime.files import SharedPath
from plumbline.runtime.scratch import materialize

LF, CRLF = "\n", "\r\n"

_BOM = "\ufeff"
_FILE_METADATA_SCHEMA = (
    "_file string, _file_bytes bigint, _offset bigint, _return string"
)


def repartition_and_sort_lines(
    df: DataFrame, partition_cols: Sequence[str], order: str
) -> DataFrame:
    """Repartition and sort lines so the output files read back sorted by `order`.

    Range partitioning spreads a large output partition across multiple tasks and files.
    """
    sorted_df = df.repartitionByRange(*partition_cols, order).sortWithinPartitions(
        *partition_cols, order
    )
    return sorted_df.select(*partition_cols, "line")


def as_text(writer: DataFrameWriter, ending: str = LF) -> DataFrameWriter:
    return writer.format("text").options(compression="none", lineSep=ending)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder, stripping line endings. `_return` holds the CR of a CRLF ending."""
    return _lines(spark.read.text(path, lineSep=LF))


def read_partitioned_lines(
    spark: SparkSession,
    folder: str,
    column: str,
    data_type: str,
    value: str | None = None,
) -> DataFrame:
    """Read lines from `column=...` partitions. If `value` is set, only that partition is listed."""
    if not SharedPath(spark, folder).exists():
        raise FileNotFoundError(folder)
    if value is None:
        path = folder
        found = any(
            name.startswith(f"{column}=")
            for name in SharedPath(spark, path).child_names()
        )
    else:
        path = f"{folder}/{column}={value}"
        found = SharedPath(spark, path).exists()
    partition_ddl = f"{column} {data_type}"
    if not found:
        return create_small_dataframe(
            spark, [], f"{partition_ddl}, line string, {_FILE_METADATA_SCHEMA}"
        )
    reader = spark.read.schema(f"value string, {partition_ddl}").option(
        "basePath", folder
    )
    return _lines(reader.text(path, lineSep=LF), column)


def with_line_numbers(lines: DataFrame, group_col: str) -> DataFrame:
    """Add a one-based `line_no` per group, in read order. `lines` must come directly from a reader.

    Lines are materialized with their positions rather than read twice, because file splits may
    change when executors are added or removed. The lines are not shuffled.
    """
    indexed_df = _materialize_with_positions(lines)
    numbered_df = add_run_offsets(
        indexed_df, [group_col], ["_file", "_offset"], "_place", "line_no"
    )
    return numbered_df.withColumn("line_no", F.col("line_no") + 1)


def restore_boms(lines: DataFrame) -> DataFrame:
    """Restore BOMs in lines taken directly from a reader. Only files with one are materialized."""
    bom_files = materialize(_find_files_with_bom(lines.withColumn("_place", F.lit(0))))
    if bom_files.isEmpty():
        return lines
    restored_df = _materialize_with_positions(lines, only_files=bom_files).select(
        lines.columns
    )
    return lookup_join(lines, bom_files, ["_file"], "anti").unionByName(restored_df)


def _materialize_with_positions(
    lines: DataFrame, only_files: DataFrame | None = None
) -> DataFrame:
    """Materialize lines with a `_place` index that increases within each split; restore BOMs."""
    indexed_df = lines.withColumn("_place", F.monotonically_increasing_id())
    if only_files is not None:
        indexed_df = lookup_join(indexed_df, only_files, ["_file"], "semi")
    indexed_df = materialize(indexed_df)
    if (bom_files := _find_files_with_bom(indexed_df)).isEmpty():
        return indexed_df
    bom_prefix = F.when(F.col("_place") == F.col("_first"), _BOM).otherwise("")
    joined_df = lookup_join(indexed_df, materialize(bom_files), ["_file"], "left")
    return joined_df.withColumn("line", F.concat(bom_prefix, "line")).drop("_first")


def _find_files_with_bom(indexed_df: DataFrame) -> DataFrame:
    """Find files three bytes larger than their lines, or two if there is no trailing newline."""
    line_bytes = F.octet_length("line") + F.octet_length("_return") + len(LF)
    file_stats = indexed_df.groupBy("_file").agg(
        (F.max("_file_bytes") - F.sum(line_bytes)).alias("_spare"),
        F.min(F.when(F.col("_offset") == 0, F.col("_place"))).alias("_first"),
    )
    return file_stats.filter(F.col("_spare").isin(2, 3)).drop("_spare")


def _lines(text_df: DataFrame, *columns: str) -> DataFrame:
    value = F.col("value")
    ends_with_cr = F.col("value").endswith("\r")
    return text_df.select(
        *columns,
        F.when(ends_with_cr, F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_file_bytes"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.when(ends_with_cr, "\r").otherwise("").alias("_return"),
    )
