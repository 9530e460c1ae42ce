"""Read and write topic files: each line has the members, `word:weight` keywords and summed vector.

Each field is a comma-separated list. Words may contain spaces, so only the first and the last space
of a line are field delimiters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.sources.outputs import (
    REJECTS,
    DailyPartitionedOutput,
    create_overwrite_writer,
    write_rejects,
)
from plumbline.sources.text_lines import as_text, read_lines

_OUTPUT_NAME = "topics"


def write_topics(topics: DataFrame, folder: str) -> None:
    """Write `(members, words, weights, sum_vec)`. Topics containing a delimiter go to rejects."""
    write_rejects(topics.filter(_has_reserved_delimiter()), folder)
    as_text(
        create_overwrite_writer(
            topics.filter(~_has_reserved_delimiter()).select(_format_topic_line()),
            folder,
            _OUTPUT_NAME,
        )
    ).save()


def write_daily_topics(topics: DataFrame, folder: str, days: Sequence[str]) -> None:
    """Like `write_topics`, but partition by `stat_date` and overwrite only the given `days`."""
    spark = topics.sparkSession
    lines = topics.filter(~_has_reserved_delimiter()).select(
        _format_topic_line(), "stat_date"
    )
    DailyPartitionedOutput(spark, folder, REJECTS).replace(
        topics.filter(_has_reserved_delimiter()), days
    )
    DailyPartitionedOutput(spark, folder, _OUTPUT_NAME, as_text).replace(lines, days)


def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of either topic writer, with words in descending order of weight."""
    keywords = F.array_remove(
        F.split(F.regexp_extract("line", "(?s) (.*) ", 1), ","), ""
    )
    words = F.transform("keywords", lambda keyword: F.substring_index(keyword, ":", 1))
    weights = F.transform(
        "keywords", lambda keyword: F.substring_index(keyword, ":", -1)
    )
    return (
        read_lines(spark, f"{folder}/{_OUTPUT_NAME}")
        .withColumn("keywords", keywords)
        .select(
            F.split(F.substring_index("line", " ", 1), ",").alias("members"),
            words.alias("words"),
            weights.cast("array<double>").alias("weights"),
            F.split(F.substring_index("line", " ", -1), ",")
            .cast("array<double>")
            .alias("sum_vec"),
        )
    )


def _format_topic_line() -> Column:
    sorted_keywords = F.sort_array(F.zip_with("words", "weights", _sortable_keyword))[
        "text"
    ]
    fields = (F.col("members"), sorted_keywords, F.col("sum_vec").cast("array<string>"))
    return F.concat_ws(" ", *(F.array_join(field, ",") for field in fields)).alias(
        "line"
    )


def _has_reserved_delimiter() -> Column:
    return _contains_any_char("members", ", \n") | _contains_any_char("words", ",:\n")


def _contains_any_char(array_col: str, characters: str) -> Column:
    return F.array_join(array_col, "").rlike(f"[{characters}]")


def _sortable_keyword(word: Column, weight: Column) -> Column:
    text = F.concat_ws(":", word, weight)
    return F.struct(
        (-weight).alias("lightness"), word.alias("word"), text.alias("text")
    )
