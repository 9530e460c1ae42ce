"""Many n-grams in one row, so that a shuffle moves about six bytes for each instead of forty.

A *pack* is an `array<binary>` that holds columns of 64-bit integers. The three low bytes of each
column are compressed separately, and the few larger values are listed beside them.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.batches import Batches, Results, map_partitions
from plumbline.runtime.limits import get_shuffle_partitions

_LOW_BYTES = 3
_ESCAPE = (1 << 8 * _LOW_BYTES) - 1


def pack(*columns: np.ndarray) -> list[bytes]:
    parts = []
    for values in columns:
        base = values.min() if len(values) else 0
        offsets = np.minimum((values - base).view(np.uint64), _ESCAPE).astype("<u4")
        parts += [offsets.view(np.uint8)[byte::4].copy() for byte in range(_LOW_BYTES)]
        parts.append(np.append(values[offsets == _ESCAPE], base).astype("<i8"))
    return list(map(zstandard.ZstdCompressor(level=1).compress, parts))


def unpack(packed: Sequence[bytes]) -> list[np.ndarray]:
    parts = map(zstandard.ZstdDecompressor().decompress, packed)
    columns = []
    for *planes, escaped in zip(*[parts] * (_LOW_BYTES + 1)):
        offsets = np.zeros(len(planes[0]), "<u4")
        listed = np.frombuffer(escaped, "<i8")
        for byte, plane in enumerate(planes):
            offsets.view(np.uint8)[byte::4] = np.frombuffer(plane, np.uint8)
        values = offsets + listed[-1]
        values[offsets == _ESCAPE] = listed[:-1]
        columns.append(values)
    return columns


def pack_doubles(*columns: np.ndarray) -> list[bytes]:
    """Pack doubles exactly, each distinct value once."""
    return pack(
        *(part for values in columns for part in pd.factorize(values.view(np.int64)))
    )


def unpack_doubles(packed: Sequence[bytes]) -> list[np.ndarray]:
    parts = unpack(packed)
    return [
        values.view(float)[places] for places, values in zip(parts[::2], parts[1::2])
    ]


def iter_rows(batches: Batches) -> Iterator[dict]:
    """The rows as dicts, copied out of their batch only one at a time."""
    return (
        batch[n : n + 1].to_pylist()[0] for batch in batches for n in range(len(batch))
    )


def map_shards(
    rows: DataFrame,
    function: Callable[[int, Iterator[dict]], Results],
    schema: str,
    task: Column | str = "shard",
    order: Sequence[str] = (),
) -> DataFrame:
    """Deal rows out by the number `task`, and stream each `shard`'s rows through `function`."""

    def run(batches: Batches) -> Results:
        for shard, shard_rows in groupby(iter_rows(batches), itemgetter("shard")):
            yield from function(shard, shard_rows)

    run.__name__ = function.__name__
    n_tasks = get_shuffle_partitions(rows.sparkSession)
    dealt = rows.repartitionById(n_tasks, F.pmod(task, F.lit(n_tasks)).cast("int"))
    return map_partitions(dealt.sortWithinPartitions("shard", *order), run, schema)
