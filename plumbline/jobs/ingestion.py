"""Ingest raw text from daily folders into a table without modifying it."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.day_folders import list_covered_days, read_raw_lines
from plumbline.sources.outputs import DailyPartitionedOutput


def ingest_day_folders(
    spark: SparkSession, input_path: str, output_path: str, day: str | None = None
) -> DataFrame:
    """Ingest all lines for `day`, or for every day if omitted, and return the full output table.

    Rows are `(stat_date, pos, line)`, where `pos` is the zero-based read order within the day.
    Partitions for the ingested days are overwritten, even if a day now has no lines. Other
    partitions are left unchanged.
    """
    table = DailyPartitionedOutput(spark, output_path, "lines")
    lines = read_raw_lines(spark, input_path, day)
    table.replace(lines, list_covered_days(spark, input_path, day))
    return table.read("pos bigint, line string, stat_date string").select(lines.columns)
