"""Parse article lines: an id, `word:weight` keywords and a vector, separated by U+0001."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.literals import nested_literal
from plumbline.functions.text import (
    NUMBER,
    matches_numeric_pattern,
    number_list_pattern,
)
from plumbline.operators.validation import OK, first_failed_check
from plumbline.runtime.limits import collect_at_most

FIELD_SEPARATOR = "\x01"
DIMENSIONS = 32

_MAX_DAYS = 100_000

_FIELD_PATTERN = r"[^\x01]*+\x01"
_KEYWORD_PATTERN = rf"[^,:\x01]*+:{NUMBER}(?::[^,\x01]*+)?+"
_LINE_PREFIX_PATTERN = (
    rf"\A{_FIELD_PATTERN}{_KEYWORD_PATTERN}(?:,{_KEYWORD_PATTERN})*+\x01"
)


def is_well_formed(dimensions: int = DIMENSIONS) -> Column:
    pattern = rf"{_LINE_PREFIX_PATTERN}{number_list_pattern(dimensions)}\r?+(?:\x01|\z)"
    return matches_numeric_pattern(
        F.col("line"), pattern, F.concat(_parse_keywords().weight, _vector())
    )


def article_status(dimensions: int = DIMENSIONS) -> Column:
    line = F.col("line")
    failure_reason = first_failed_check(
        few_fields=~line.rlike(rf"\A{_FIELD_PATTERN}{_FIELD_PATTERN}"),
        bad_keywords=~matches_numeric_pattern(
            line, _LINE_PREFIX_PATTERN, _parse_keywords().weight
        ),
        bad_vector=F.lit(True),
    )
    return F.when(is_well_formed(dimensions), OK).otherwise(failure_reason)


def parse_articles(lines: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Parse `line` into `doc_id`, `words`, `weights` and `vec`, dropping malformed lines."""
    return _deduplicate_keywords(lines.filter(is_well_formed(dimensions)))


def parse_documents(lines: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Like `parse_articles`, but keep malformed lines, with null fields and a reason in `status`."""
    validated = lines.withColumn("status", article_status(dimensions))
    return _deduplicate_keywords(
        validated.withColumn("line", F.when(F.col("status") == OK, F.col("line")))
    )


def unpack_keywords(saved_topics: DataFrame) -> DataFrame:
    """Replace the `keywords` array of structs with parallel `words` and `weights` arrays."""
    columns = {"words": F.col("keywords.word"), "weights": F.col("keywords.weight")}
    return saved_topics.withColumns(columns).drop("keywords")


def parse_stat_date(stat_date: Column | str = "stat_date") -> Column:
    """Parse a YYYYMMDD partition value as a date."""
    return F.to_date(stat_date, "yyyyMMdd")


def count_rows_by_day(df: DataFrame) -> dict[str, int]:
    """Return the row count for each `stat_date`."""
    return dict(collect_at_most(df.groupBy("stat_date").count(), _MAX_DAYS, "days"))


def lookup_by_day(
    values: dict[str, int], stat_date: Column | str = "stat_date"
) -> Column:
    """Look up each row's day in `values`, returning null if it is missing."""
    return F.try_element_at(nested_literal(values, "map<string, bigint>"), stat_date)


def get_distinct_days(df: DataFrame) -> list[str]:
    return sorted(count_rows_by_day(df))


def is_late() -> Column:
    """Return whether a line arrived after the end of its `stat_date`."""
    return F.to_date("arrived_at") > parse_stat_date()


def _get_field(index: int) -> Column:
    return F.get(F.split("line", FIELD_SEPARATOR, 4), index)


def _parse_keywords() -> Column:
    def parse_keyword(token: Column, position: Column) -> Column:
        weight = F.substring_index(F.substring_index(token, ":", 2), ":", -1).try_cast(
            "double"
        )
        word = F.substring_index(token, ":", 1)
        return F.struct(
            word.alias("word"), position.alias("place"), weight.alias("weight")
        )

    return F.transform(F.split(_get_field(1), ","), parse_keyword)


def _vector() -> Column:
    return F.split(_get_field(2), ",").try_cast("array<double>")


def _deduplicate_keywords(lines: DataFrame) -> DataFrame:
    """Parse lines, sorting keywords by word and position and keeping each word's last occurrence."""
    deduplicated = F.filter(
        "keywords",
        lambda entry, i: ~entry.word.eqNullSafe(F.get("keywords", i + 1).word),
    )
    columns = {
        "doc_id": _get_field(0),
        "keywords": F.sort_array(_parse_keywords()),
        "vec": _vector(),
    }
    unpacked = unpack_keywords(
        lines.withColumns(columns).withColumn("keywords", deduplicated)
    )
    return unpacked.select(
        *lines.drop("line").columns, "doc_id", "words", "weights", "vec"
    )
