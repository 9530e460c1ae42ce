"""Deterministic random numbers and conversions from margins to probabilities, classes and loss."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_uniform(key: Sequence[Column | str], seed: int, salt: str) -> Column:
    """Hash `key` to a uniform value in [0, 1), unaffected by partitioning or task retries.

    Different salts give independent values, even with the same seed.
    """
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key)
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def predicted_class(margin: Column) -> Column:
    """Return 1.0 for a positive margin, otherwise 0.0."""
    return (margin > 0).cast("double")


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log-loss (natural log) of a margin against a 0/1 label, avoiding overflow."""
    return (
        F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))
    )
