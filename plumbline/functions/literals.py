"""Helpers for converting small Python values to Spark literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested list or dict as a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def explode_records(records: Iterable[Mapping], schema: str) -> Column:
    """Explode each input row into one row per record, adding the columns defined in `schema`."""
    fields = ", ".join(
        column.strip().replace(" ", ": ", 1) for column in schema.split(",")
    )
    return F.inline(nested_literal(list(records), f"array<struct<{fields}>>"))


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records. Reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records, schema))
