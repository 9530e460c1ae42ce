"""Run vectorized code in Spark tasks on Arrow batches of bounded size.

Callbacks yield their results as dicts that map column names to arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.runtime.limits import session_setting
from plumbline.runtime.scratch import eager_shuffle_cleanup

Batches = Iterator[pa.RecordBatch]
Results = Iterator[Mapping[str, pa.Array | np.ndarray | list]]

# Sized so that the arrays built from one block of text fit in the CPU caches.
BLOCK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files eagerly and limit the Arrow batch size within this context.

    Batches are kept small because the executor and its Python worker each hold several copies.
    """
    with eager_shuffle_cleanup(spark), session_setting(
        spark, _BATCH_BYTES_SETTING, 3 * BLOCK_BYTES
    ):
        yield


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Results], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @wraps(func)
    def process_partition(batches):
        with _shared_memory_pool():
            for columns in func(batches):
                batch = pa.RecordBatch.from_pydict(columns, arrow_schema)
                if batch.num_rows:
                    yield batch

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Results],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to blocks of rows containing roughly `block_bytes` of `text`."""

    @wraps(func)
    def process_partition(batches):
        for block in iter_text_blocks(batches, block_bytes):
            yield from func(block)

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Results], schema: str
) -> DataFrame:
    """Repartition and sort by the integer `key`, then apply `func` to blocks of complete groups.

    Unlike `applyInArrow`, this passes many small groups per call. The caller must bound the group
    size. Row order within a group is nondeterministic, so results must not depend on it or they
    may change when a task is retried.
    """

    @wraps(func)
    def process_partition(batches):
        for block in _rebatch_by_group(batches, key):
            yield from func(block)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Yield batch slices with at most `block_bytes` of `text`, excluding each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        yield from (
            batch[row_slice]
            for row_slice in iter_group_slices(end_offsets // block_bytes)
        )


def concat_parts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate each column across all parts."""
    return [np.concatenate(chunks) for chunks in zip(*parts)]


def coalesce_parts(
    parts: Iterable[Sequence[np.ndarray]], min_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive parts until their last column has at least `min_size` values."""
    parts = iter(parts)

    def take_until_min_size(
        first_part: Sequence[np.ndarray],
    ) -> Iterator[Sequence[np.ndarray]]:
        remaining = min_size
        for part in chain([first_part], parts):
            yield part
            if (remaining := remaining - len(part[-1])) <= 0:
                break

    return (concat_parts(take_until_min_size(first_part)) for first_part in parts)


def iter_group_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        change_points = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *change_points.tolist(), len(values)])
        )


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@contextmanager
def _shared_memory_pool() -> Iterator[None]:
    """Use the system allocator so that Arrow and NumPy can reuse each other's freed memory.

    Unused memory is released on exit, because a worker outlives its task and would otherwise
    retain its peak allocation.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
