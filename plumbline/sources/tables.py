"""Schemas and readers for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

_SAVED_WEIGHTS_SCHEMA = "model_id bigint, intercept double, weights array<double>"

# DDL schema for each table, using the warehouse column names.
SCHEMAS = {
    "token_rows": (
        "row_id bigint, label double, packed string, device_id bigint, logged_at timestamp_ntz"
    ),
    "dense_rows": "row_id bigint, label double, packed string, logged_at timestamp_ntz",
    "point_rows": "tag string, packed string",
    "device_profiles": (
        "device_id bigint, sex string, user_age string, marriage_status string, is_parent string, "
        "car_owner string, user_job string, city_level string, "
        "app_contact_tag string, app_education_tag string, app_finance_tag string, "
        "app_games_tag string, app_health_tag string, app_interact_tag string, "
        "app_music_tag string, app_o2o_tag string, app_read_tag string, "
        "app_shopping_tag string, app_travel_tag string, app_video_tag string, "
        "responded double, spend double, updated_at timestamp_ntz"
    ),
    "article_lines": "line_id bigint, line string, stat_date string, arrived_at timestamp_ntz",
    "saved_logistic": _SAVED_WEIGHTS_SCHEMA,
    "saved_linear": _SAVED_WEIGHTS_SCHEMA,
    "vocabulary_lines": "model_id bigint, line_no bigint, line string",
    "saved_centers": "model_id bigint, cluster_no bigint, center array<double>",
    "saved_trees": (
        "model_id bigint, kind string, tree_no bigint, tree_weight double, node_no bigint, "
        "feature_no int, threshold double, left_no bigint, right_no bigint, node_value double"
    ),
    "saved_topics": (
        "topic_id bigint, members array<string>, "
        "keywords array<struct<word: string, weight: double>>, sum_vec array<double>"
    ),
    "legacy_model_files": "model_id bigint, path string, content binary",
}


def table_path(data_folder: str, name: str) -> str:
    return f"{data_folder}/{name}.parquet"


def load_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Load a known table from `data_folder` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_folder, name))


def scan_table(
    spark: SparkSession, source: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read `columns` from a catalog table, or from Parquet files if `source` contains a slash."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return df.select(*columns)


def select_columns_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the leading columns by position and rename them to `names`."""
    return df.select(*(df[i].alias(name) for i, name in enumerate(names)))


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate `df` against the schema of table `name` and return it. Extra columns are allowed."""
    actual_types = {
        field.name: _normalize_type_name(field.dataType) for field in df.schema
    }
    errors = [
        f"{field.name} should be {expected} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name)
        != (expected := _normalize_type_name(field.dataType))
    ]
    if errors:
        raise ValueError(f"{name}: {'; '.join(errors)}")
    return df


def _normalize_type_name(data_type: DataType) -> str:
    return data_type.simpleString().replace("timestamp_ntz", "timestamp")
