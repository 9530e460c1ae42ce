"""Score Arrow record batches against a model that is stored as a table.

A *scorer factory* takes the model, or a slice of it, as an Arrow table and returns a *scorer*. A
scorer takes a batch of rows and returns its result columns by name. Result columns that it omits
are passed through from the input batch.

There are two execution strategies. A model that passes `can_broadcast` is broadcast, which avoids
a shuffle. A larger model is cogrouped with the rows in tiles of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.operators.joins import lookup_join
from plumbline.runtime.limits import get_max_task_rows
from plumbline.runtime.scratch import materialize

Columns = Mapping[str, pa.Array | np.ndarray]
Scorer = Callable[[pa.RecordBatch], Columns]
ScorerFactory = Callable[[pa.Table], Scorer]

_BATCH_ROWS = 10_000
_BLOCK_CELLS = 1 << 20


def result_schema(df: DataFrame | None, extra_ddl: str) -> StructType:
    """Build a schema from the columns of `df`, made nullable, followed by those in `extra_ddl`."""
    fields = [] if df is None else df.schema.toNullable().fields
    return StructType([*fields, *StructType.fromDDL(extra_ddl).fields])


def score_with_broadcast(
    df: DataFrame, model: DataFrame, factory: ScorerFactory, schema: StructType
) -> DataFrame:
    """Broadcast the model and score every batch against it. The caller must check the model size.

    Workers reuse a broadcast across tasks, so each builds the scorer and its indexes only once.
    """
    broadcast = df.sparkSession.sparkContext.broadcast({"model": model.toArrow()})
    arrow_schema = to_arrow_schema(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "scorer" not in broadcast.value:
            broadcast.value["scorer"] = factory(broadcast.value["model"])
        return _score_batches(broadcast.value["scorer"], batches, arrow_schema)

    return df.mapInArrow(score_partition, schema)


def score_in_tiles(
    df: DataFrame,
    model: DataFrame,
    factory: ScorerFactory,
    schema: StructType,
    row_key: Sequence[str],
    model_key: Sequence[str],
    on: Sequence[str] = (),
    tile_rows: int | None = None,
) -> DataFrame:
    """Score every slice of `df` against every slice of `model` with the same join key `on`.

    Both sides are counted per join key, then hash-partitioned by `row_key` and `model_key` into
    slices of about `tile_rows` rows (default: `get_max_task_rows`), so a hot key spans many tiles.
    Each matching pair of input row and model row appears in exactly one tile, and the caller
    combines the tiles' partial results. Both inputs are read twice.
    """
    tile_key = [*on, "_row_slice", "_model_slice"]
    df, model = _with_slice_counts(
        df, model, on, tile_rows or get_max_task_rows(df.sparkSession)
    )
    arrow_schema = to_arrow_schema(schema)

    def to_tiles(
        side: DataFrame, key: Sequence[str], own_col: str, other_col: str
    ) -> GroupedData:
        tiled = (
            side.withColumn(own_col, F.pmod(F.xxhash64(*key), F.col(f"{own_col}s")))
            .withColumn(
                other_col, F.explode(F.sequence(F.lit(0), F.col(f"{other_col}s") - 1))
            )
            .drop(f"{own_col}s", f"{other_col}s")
        )
        # Renaming assigns new expression IDs, avoiding ambiguity if both sides share a source.
        return tiled.toDF(*tiled.columns).groupBy(*tile_key)

    def score_tile(row_slice: pa.Table, model_slice: pa.Table) -> pa.Table:
        if not row_slice.num_rows or not model_slice.num_rows:
            return arrow_schema.empty_table()
        batches = row_slice.to_batches(_BATCH_ROWS)
        results = _score_batches(factory(model_slice), batches, arrow_schema)
        return pa.Table.from_batches(results, arrow_schema)

    row_tiles = to_tiles(df, row_key, "_row_slice", "_model_slice")
    model_tiles = to_tiles(model, model_key, "_model_slice", "_row_slice")
    return row_tiles.cogroup(model_tiles).applyInArrow(score_tile, schema)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    width = len(vectors[0]) if len(vectors) else 0
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def to_lists(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_lists: int
) -> pa.ListArray:
    """Group `values` into lists by `row_indices`, which must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def flatten_string_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Flatten a list column into parent row indices and dictionary-encoded strings."""
    return lists.value_parent_indices().to_numpy(), lists.flatten().dictionary_encode()


def iter_row_blocks(n_rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized so that a block of `width` columns stays within a few megabytes."""
    step = max(1, _BLOCK_CELLS // max(1, width))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def _score_batches(
    scorer: Scorer, batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            results = scorer(batch)
            columns = [
                results[name] if name in results else batch[name]
                for name in schema.names
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _with_slice_counts(
    df: DataFrame, model: DataFrame, on: Sequence[str], tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    n_slices = F.greatest(F.ceil(F.count("*") / tile_rows), F.lit(1))
    row_slices = df.groupBy(*on).agg(n_slices.alias("_row_slices"))
    model_slices = model.groupBy(*on).agg(n_slices.alias("_model_slices"))
    if on:
        counts = materialize(row_slices.join(model_slices, list(on)))
        return lookup_join(df, counts, on), lookup_join(model, counts, on)
    global_counts = row_slices.first().asDict() | model_slices.first().asDict()
    columns = {
        name: F.lit(count).cast("bigint") for name, count in global_counts.items()
    }
    return df.withColumns(columns), model.withColumns(columns)
