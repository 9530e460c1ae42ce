"""Compare results as multisets of rows, with a tolerance for doubles."""

import math

from pyspark.sql import DataFrame


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def _sorted_rows(rows) -> list:
    rows = [
        _to_nested_tuples(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        rows,
        key=lambda row: (
            repr(_rounded_sort_key(row, None)),
            repr(_rounded_sort_key(row, 5)),
        ),
    )


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _rounded_sort_key(value, decimals):
    """Return a sort key that is robust to floating-point error."""
    if isinstance(value, tuple):
        return [_rounded_sort_key(item, decimals) for item in value]
    if isinstance(value, float):
        return (
            None if decimals is None else round(float(value) + 1.234e-7, decimals) + 0.0
        )
    return value


def _is_close(actual, expected, tolerance) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
