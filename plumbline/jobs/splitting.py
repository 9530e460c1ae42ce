"""Write a train/test split of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumbline.operators.sampling import DEFAULT_SEED, assign_splits
from plumbline.sources.outputs import create_overwrite_writer


def write_split(
    df: DataFrame,
    key: Sequence[str],
    output_path: str,
    test_fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write both splits with all columns in a single pass and return the written table.

    The output is partitioned into `side=train` and `side=test` under `output_path/split`.
    """
    split_df = assign_splits(df, key, test_fraction, seed)
    create_overwrite_writer(split_df, output_path, "split").partitionBy("side").save()
    return df.sparkSession.read.schema(split_df.schema).parquet(f"{output_path}/split")
