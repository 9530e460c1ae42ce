"""Parse and validate numbers and feature names in delimited strings.

A valid number is a finite ASCII decimal with an optional sign, decimal point, exponent and
surrounding ASCII whitespace. Spark's cast is more lenient: it also accepts `NaN`, `Infinity`, `1d`
and `0x1p3`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\t-\r ]"

# Placeholder for a single number in patterns passed to `matches_numeric_pattern`.
NUMBER = "<number>"

_SHORT_PLAIN_DECIMAL = r"-?+[0-9]{1,200}+(?:\.[0-9]++)?+"
_ANY_DECIMAL = (
    rf"{WHITE_SPACE}*+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
    rf"(?:[eE][+-]?+[0-9]++)?+{WHITE_SPACE}*+"
)


def is_finite(value: Column | str) -> Column:
    """Return true unless the double is null, NaN or infinite. The result is never null."""
    return F.isnotnull(value) & (F.abs(value) < float("inf"))


def finite_or_null(column: str) -> Column:
    return F.when(is_finite(column), F.col(column))


def matches_numeric_pattern(text: Column, pattern: str, numbers: Column) -> Column:
    """Check whether `text` matches the regex `pattern` with a valid number at each `NUMBER`.

    `numbers` is the array of parsed values, used only to check for overflow. Short plain decimals
    cannot overflow, so filtering typical input takes one regex match and no parsing.
    """
    matches_plain = text.rlike(pattern.replace(NUMBER, _SHORT_PLAIN_DECIMAL))
    in_range = ~F.arrays_overlap(
        numbers, F.array(F.lit(float("inf")), F.lit(float("-inf")))
    )
    return matches_plain | (
        text.rlike(pattern.replace(NUMBER, _ANY_DECIMAL)) & in_range
    )


def is_number(text: Column) -> Column:
    return matches_numeric_pattern(
        text, rf"\A{NUMBER}\z", F.array(text.try_cast("double"))
    )


def to_number(text: Column) -> Column:
    """Parse `text` as a double, or return null if it is not a valid number."""
    return F.when(is_number(text), text.try_cast("double"))


def number_list_pattern(count: int) -> str:
    """Return a pattern for exactly `count` comma-separated numbers."""
    return rf"{NUMBER}(?:,{NUMBER}){{{count - 1}}}+"


def parse_leading_numbers(text: Column, count: int) -> Column:
    """Parse the first `count` comma-separated fields as doubles.

    Assumes that `text` satisfies `starts_with_numbers`.
    """
    return F.slice(F.split(text, ",", count + 1), 1, count).try_cast("array<double>")


def starts_with_numbers(text: Column, count: int) -> Column:
    pattern = rf"\A{number_list_pattern(count)}(?:,|\z)"
    return matches_numeric_pattern(text, pattern, parse_leading_numbers(text, count))


def parse_feature_names(text: Column | str) -> Column:
    """Return the distinct non-empty comma-separated names, without trimming or case folding."""
    return F.array_remove(F.array_distinct(F.split(text, ",")), "")
