"""Job outputs that are overwritten on rerun.

A job writes each output under a fixed name inside its output folder. Only those paths are
overwritten; the folder itself and its other contents are preserved.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from plumbline.functions.literals import create_small_dataframe
from plumbline.runtime.files import SharedPath

REJECTS = "rejects"

_DAY_PARTITION_PATTERN = re.compile("stat_date=([0-9]{8})")


def create_overwrite_writer(df: DataFrame, folder: str, name: str) -> DataFrameWriter:
    """Create a writer that overwrites the output `name`, using Parquet by default."""
    options = {"path": f"{folder}/{name}", "partitionOverwriteMode": "static"}
    return df.write.format("parquet").mode("overwrite").options(**options)


def write_rejects(rejected_df: DataFrame, folder: str) -> None:
    """Write the rows that a job rejected."""
    create_overwrite_writer(rejected_df, folder, REJECTS).save()


def list_partition_days(spark: SparkSession, folder: str) -> list[str]:
    """List the `stat_date` partition values, including those of empty partitions."""
    names = SharedPath(spark, folder).child_names()
    return [match[1] for match in map(_DAY_PARTITION_PATTERN.fullmatch, names) if match]


class DailyPartitionedOutput:
    """An output partitioned by `stat_date`. `set_format` overrides the default Parquet format."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        set_format: Callable[
            [DataFrameWriter], DataFrameWriter
        ] = lambda writer: writer,
    ):
        self._spark = spark
        self._folder = folder
        self._name = name
        self._in_format = set_format
        self._path = f"{folder}/{name}"

    def days(self) -> list[str]:
        return list_partition_days(self._spark, self._path)

    def read(self, schema: str) -> DataFrame:
        """Read all partitions of a Parquet output, or return an empty DataFrame if none exist."""
        if not self.days():
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._path)

    def append(self, df: DataFrame) -> None:
        self._writer(df, self._name).mode("append").partitionBy("stat_date").save()

    def replace(self, df: DataFrame, days: Sequence[str]) -> None:
        """Overwrite only the partitions for `days`, which must include every day in `df`."""
        previous_files = {day: self._files(day) for day in set(days) & set(self.days())}
        writer = self._writer(df, self._name).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("stat_date").save()
        # Dynamic overwrite skips partitions with no new rows. New files always get new names,
        # so an unchanged listing identifies a stale partition that must be cleared.
        for day in (
            day for day, files in previous_files.items() if self._files(day) == files
        ):
            empty_df = df.drop("stat_date").limit(0)
            self._writer(empty_df, f"{self._name}/stat_date={day}").save()

    def _files(self, day: str) -> list[str]:
        return SharedPath(self._spark, f"{self._path}/stat_date={day}").child_names()

    def _writer(self, df: DataFrame, name: str) -> DataFrameWriter:
        return self._in_format(create_overwrite_writer(df, self._folder, name))
