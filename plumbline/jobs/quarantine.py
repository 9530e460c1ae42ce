"""Validate raw inputs before training and quarantine invalid rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators import features
from plumbline.operators.topics.articles import is_well_formed
from plumbline.operators.validation import first_failed_check, filter_invalid_rows
from plumbline.runtime.concurrency import map_concurrently
from plumbline.sources.outputs import create_overwrite_writer
from plumbline.sources.tables import validate_schema


def _line_status() -> Column:
    return first_failed_check(malformed=F.isnull("line") | ~is_well_formed())


STATUS_FUNCTIONS = {
    "token_rows": features.token_status,
    "dense_rows": features.dense_status,
    "point_rows": features.point_status,
    "device_profiles": features.profile_status,
    "article_lines": _line_status,
}


def quarantine(
    tables: Mapping[str, DataFrame], output_path: str, strict: bool = False
) -> DataFrame:
    """Partition each table by validation status and return row counts per table and status.

    Rows are written unchanged to `output_path/<table>/status=<status>`, with valid rows under
    `status=ok`. If `strict` is set, any invalid row raises `ValueError` before anything is written.
    """
    for name, table in tables.items():
        validate_schema(table, name)
        if strict and (
            invalid_row := filter_invalid_rows(table, STATUS_FUNCTIONS[name]())
            .select("status")
            .first()
        ):
            raise ValueError(f"{name} has a row with the status {invalid_row.status}")
    spark = next(iter(tables.values())).sparkSession

    def write_by_status(name: str) -> DataFrame:
        status_df = tables[name].withColumn("status", STATUS_FUNCTIONS[name]())
        create_overwrite_writer(status_df, output_path, name).partitionBy(
            "status"
        ).save()
        written_df = spark.read.schema(status_df.schema).parquet(
            f"{output_path}/{name}"
        )
        return written_df.select(F.lit(name).alias("source_table"), "status")

    statuses = reduce(
        DataFrame.unionByName, map_concurrently(spark, write_by_status, tables)
    )
    return statuses.groupBy("source_table", "status").agg(F.count("*").alias("n_rows"))
