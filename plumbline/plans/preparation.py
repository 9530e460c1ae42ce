"""Queries that validate raw tables and transform them into model inputs."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.jobs import quarantine
from plumbline.jobs.splitting import write_split
from plumbline.operators import features, rows, sampling
from plumbline.operators.validation import OK, filter_invalid_rows
from plumbline.runtime.scratch import create_scratch_folder
from plumbline.sources import tables
from plumbline.sources.outputs import write_rejects
from plumbline.sources.tables import load_table, table_path

_PROFILE_ATTRIBUTES = ["device_id", "sex", "user_age", *features.PROFILE_CODES]


def scan_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read each profile's device ID and seven attributes, pruning all other columns."""
    return tables.scan_table(
        spark, table_path(data_folder, "device_profiles"), _PROFILE_ATTRIBUTES
    )


def limit_rows(spark: SparkSession, data_folder: str, count: int = 1_000) -> DataFrame:
    """Return the first `count` profiles in deterministic order, for a trial run or preview."""
    path = table_path(data_folder, "device_profiles")
    profiles = tables.scan_table(spark, path, [*_PROFILE_ATTRIBUTES, "updated_at"])
    first_rows = rows.limit_rows(profiles, count, ["device_id", "updated_at"])
    return first_rows.select("row_no", *_PROFILE_ATTRIBUTES)


def quarantine_bad_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Quarantine invalid rows from all five raw tables and return row counts by status."""
    raw_tables = {
        name: tables.scan_table(spark, table_path(data_folder, name))
        for name in quarantine.STATUS_FUNCTIONS
    }
    return quarantine.quarantine(raw_tables, create_scratch_folder(spark, "quarantine"))


def cast_columns(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cast the five profile code columns to numbers, using null for non-numeric values."""
    profiles = load_table(spark, data_folder, "device_profiles")
    codes = profiles.select("device_id", *features.PROFILE_CODES)
    return features.cast_columns(codes, features.PROFILE_CODES)


def encode_category(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count profiles by raw `sex` value and code, to show which values map to the default."""
    raw_values = load_table(spark, data_folder, "device_profiles").selectExpr(
        "sex", "sex AS code"
    )
    encoded = features.encode_category(raw_values, "code", features.SEX_CODES)
    return encoded.groupBy("sex", "code").agg(F.count("*").alias("n_rows"))


def encode_profiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode valid profiles as feature vectors with labels, and quarantine invalid profiles."""
    profiles = load_table(spark, data_folder, "device_profiles")
    write_rejects(
        filter_invalid_rows(profiles, features.profile_status()),
        create_scratch_folder(spark, "profiles"),
    )
    return features.encode_profiles(profiles).select(
        "device_id", "features", "responded", "spend"
    )


def parse_dense(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse packed numbers into typed feature columns, with a validation status for each row."""
    parsed = features.parse_dense(load_table(spark, data_folder, "dense_rows"))
    return parsed.select("row_id", "status", "label", *features.DENSE_FEATURES)


def assemble_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the label and assembled feature vector for each valid dense example."""
    valid_rows = parse_dense(spark, data_folder).where(F.col("status") == OK)
    assembled = features.assemble_features(valid_rows, features.DENSE_FEATURES)
    return assembled.select("row_id", "label", "features")


def parse_tokens(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each example's distinct feature names, sorted by code point."""
    examples = features.parse_tokens(load_table(spark, data_folder, "token_rows"))
    return examples.select("row_id", "label", F.sort_array("tokens").alias("tokens"))


def random_label(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each device a reproducible random binary label, for chance-level baselines."""
    profiles = load_table(spark, data_folder, "device_profiles")
    devices = profiles.groupBy("device_id").agg(F.count("*").alias("n_rows"))
    return sampling.assign_random_labels(devices, ["device_id"])


def train_test_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign examples to a 70/30 train/test split, keeping duplicates in the same set."""
    examples = load_table(spark, data_folder, "token_rows")
    splits = write_split(examples, ["row_id"], create_scratch_folder(spark, "split"))
    counts = splits.groupBy("row_id", "side").agg(F.count("*").alias("n_rows"))
    return counts.select("row_id", "n_rows", "side")


def range_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Generate the integers from 1 to the number of examples."""
    return rows.range_table(
        spark, 1, load_table(spark, data_folder, "token_rows").count()
    )


def zip_by_position(spark: SparkSession, data_folder: str) -> DataFrame:
    """Pair the n-th example in ID order with the n-th example in timestamp order."""
    examples = load_table(spark, data_folder, "token_rows")
    time_order = [F.asc_nulls_last("logged_at"), "row_id"]
    pairs = rows.zip_by_position(
        examples.select("row_id"),
        examples.select("row_id", "logged_at"),
        ["row_id"],
        time_order,
    )
    return pairs.select("pos", "left.row_id", "right.row_id").toDF(
        "pos", "left_row_id", "right_row_id"
    )


def attach_parameters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Add the run parameters to each dense example as columns, overriding their defaults."""
    examples = load_table(spark, data_folder, "dense_rows").select("row_id", "packed")
    defaults = {"d": 0.5, "s": "s", "num2": 2}
    with_params = rows.attach_parameters(
        examples, defaults, d=0.9, s="s2", num1=1, num2=22
    )
    return with_params.select("row_id", "packed", "d", "s", "num1", "num2")


def map_batches(spark: SparkSession, data_folder: str) -> DataFrame:
    """Clean the dense labels with a pandas function that also adds its parameters as columns."""
    examples = load_table(spark, data_folder, "dense_rows").select("row_id", "label")
    schema = "row_id bigint, label double, d double, s string"
    return rows.map_batches(examples, _clean_labels, schema, d=0.9, s="s2")


def _clean_labels(batch: pd.DataFrame, d: float = 0.5, s: str = "s") -> pd.DataFrame:
    return batch.assign(label=batch.label.where(np.isfinite(batch.label)), d=d, s=s)
