"""Preprocessed inputs shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import features, registry
from plumbline.operators.saved_vocabularies import SavedLogistic
from plumbline.operators.topics.articles import parse_articles, unpack_keywords
from plumbline.runtime.scratch import create_scratch_folder
from plumbline.sources.tables import load_table
from plumbline.sources.vocabulary_files import (
    export_vocabulary_lines,
    read_vocabulary_folders,
)


def examples(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the examples that have feature names, regardless of label."""
    return features.filter_token_examples(load_table(spark, data_folder, "token_rows"))


def labelled_examples(spark: SparkSession, data_folder: str) -> DataFrame:
    return features.parse_labelled_tokens(load_table(spark, data_folder, "token_rows"))


def points(spark: SparkSession, data_folder: str) -> DataFrame:
    return features.parse_points(load_table(spark, data_folder, "point_rows"))


def profiles(spark: SparkSession, data_folder: str) -> DataFrame:
    return features.encode_profiles(load_table(spark, data_folder, "device_profiles"))


def articles(spark: SparkSession, data_folder: str) -> DataFrame:
    return parse_articles(
        load_table(spark, data_folder, "article_lines").drop("arrived_at")
    )


def saved_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    return unpack_keywords(load_table(spark, data_folder, "saved_topics"))


def saved_logistic(
    spark: SparkSession, data_folder: str, newest: int | None = None
) -> SavedLogistic:
    """Load the saved logistic models; `newest` optionally limits them to the latest N."""
    models = load_table(spark, data_folder, "saved_logistic")
    lines = load_table(spark, data_folder, "vocabulary_lines")
    return SavedLogistic(models, lines, newest)


def vocabulary_files(
    spark: SparkSession, data_folder: str, model_ids: list[int]
) -> DataFrame:
    """Export the given models' vocabulary lines to text files and read them back."""
    lines = registry.filter_by_ids(
        load_table(spark, data_folder, "vocabulary_lines"), model_ids
    )
    folder = f"{create_scratch_folder(spark, 'vocabularies')}/files"
    export_vocabulary_lines(lines, folder)
    return read_vocabulary_folders(spark, folder)
