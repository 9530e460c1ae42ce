"""Read and write article lines as text files partitioned by day (`stat_date=YYYYMMDD`)."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions.text import WHITE_SPACE
from plumbline.operators.topics.articles import FIELD_SEPARATOR, parse_stat_date
from plumbline.sources.outputs import list_partition_days
from plumbline.sources.text_lines import (
    as_text,
    repartition_and_sort_lines,
    read_partitioned_lines,
    with_line_numbers,
    restore_boms,
)

ARTICLE_SCHEMA = "doc_id string, words string, vec string"

_IDS_PER_DAY = 10**12


def write_day_folders(lines: DataFrame, folder: str) -> None:
    """Write lines to a new folder, partitioned by day and sorted by `line_id`."""
    sorted_df = repartition_and_sort_lines(lines, ["stat_date"], "line_id")
    as_text(sorted_df.write).partitionBy("stat_date").save(folder)


def scan_day_partition(
    spark: SparkSession, folder: str, day: str, schema: str = ARTICLE_SCHEMA
) -> DataFrame:
    """Parse one day's non-blank lines using `schema`. Missing or empty fields become null.

    No quoting, escaping or trimming is applied, and extra fields are ignored.
    """
    raw_fields = F.split("line", FIELD_SEPARATOR)
    fields = (
        F.nullif(F.get(raw_fields, i), F.lit(""))
        .try_cast(field.dataType)
        .alias(field.name)
        for i, field in enumerate(StructType.fromDDL(schema))
    )
    is_blank = F.col("line").rlike(rf"\A{WHITE_SPACE}*+\z")
    return (
        restore_boms(_read_day_partitions(spark, folder, day))
        .filter(~is_blank)
        .select("stat_date", *fields)
    )


def read_day_folders(
    spark: SparkSession, folder: str, day: str | None = None
) -> DataFrame:
    """Read `(line_id, stat_date, line)` for one day or all days. IDs follow the read order."""
    numbered_df = with_line_numbers(
        _read_day_partitions(spark, folder, day), "stat_date"
    )
    return numbered_df.select(
        make_line_id(F.col("line_no")).alias("line_id"), "stat_date", "line"
    )


def read_raw_lines(
    spark: SparkSession, folder: str, day: str | None = None
) -> DataFrame:
    """Read `(stat_date, pos, line)`, keeping trailing CRs. `pos` is zero-based within each day."""
    return with_line_numbers(
        _read_day_partitions(spark, folder, day), "stat_date"
    ).select(
        "stat_date",
        (F.col("line_no") - 1).alias("pos"),
        F.concat("line", "_return").alias("line"),
    )


def list_covered_days(
    spark: SparkSession, folder: str, day: str | None = None
) -> list[str]:
    """List the days a read covers, including empty ones: `day` if given, else all partitions."""
    return list_partition_days(spark, folder) if day is None else [day]


def make_line_id(line_no: Column) -> Column:
    """Build an ID from the date and line number, independent of which other days are read."""
    return F.unix_date(parse_stat_date()).cast("bigint") * _IDS_PER_DAY + line_no


def _read_day_partitions(
    spark: SparkSession, folder: str, day: str | None
) -> DataFrame:
    if day is not None and not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"a day is written YYYYMMDD, not {day!r}")
    return read_partitioned_lines(spark, folder, "stat_date", "string", day)
