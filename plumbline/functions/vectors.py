"""Geometry of `array<double>` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Sum the array elements from first to last."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product over the indices present in both vectors."""
    return total(F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0))))


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Return the cosine similarity, or null if either vector is zero."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance, or null if the dimensions differ."""
    return norm(F.zip_with(a, b, lambda x, y: x - y))


def projection(vector: Column | str, direction: Column | str) -> Column:
    """Return the scalar projection of `vector` onto `direction`, or null if `direction` is zero.

    Used to score an article against a topic. Equals the cosine similarity only if `vector` has
    unit norm.
    """
    return F.try_divide(dot(vector, direction), norm(direction))
