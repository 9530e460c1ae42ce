"""Deterministic random splits and labels, reproducible across runs and independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.probability import deterministic_uniform

DEFAULT_SEED = 11


def assign_splits(
    df: DataFrame, key: Sequence[str], test_share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `side` column of `train` or `test`. Rows with the same key get the same split."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    is_test = deterministic_uniform(key, seed, "split") < test_share
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))


def separate_splits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and test sets by its `side` column."""
    return df.filter(F.col("side") == "train"), df.filter(F.col("side") == "test")


def train_test_split(
    df: DataFrame, key: Sequence[str], test_share: float = 0.3, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return disjoint training and test sets, each with all input columns."""
    train_df, test_df = separate_splits(assign_splits(df, key, test_share, seed))
    return train_df.drop("side"), test_df.drop("side")


def assign_random_labels(
    df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set `label` to 0 or 1 with equal probability per key, independently of any split."""
    return df.withColumn(
        "label", (deterministic_uniform(key, seed, "label") > 0.5).cast("double")
    )
