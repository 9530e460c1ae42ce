"""Bin-pack document pieces into as few training sequences as possible.

The plan uses only the length histogram, whose size depends on the capacity rather than the corpus
size. Each piece is then assigned a planned slot of its length within its current partition, which
avoids a shuffle.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.literals import create_small_dataframe
from plumbline.llm.batches import lean_steps
from plumbline.llm.packing_plan import Plan, plan_sequences
from plumbline.operators.numbering import add_run_offsets
from plumbline.runtime.scratch import materialize


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, with no gaps.

    Each piece must have a `length` from 1 to `capacity`. Other columns are passed through, but any
    existing `sequence_id` or `offset` is replaced. Pieces of equal length are interchangeable.
    """
    passthrough_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    indexed = (
        pieces.select("length", F.struct(*passthrough_columns).alias("piece"))
        .sortWithinPartitions("length")
        .withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    with lean_steps(pieces.sparkSession):
        materialized = materialize(indexed)
    length_histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        length_histogram[length] = count
    # Safe to broadcast: a plan has a bounded number of layouts, however many sequences use each.
    schema = "size bigint, first bigint, end bigint, shift bigint, offset bigint"
    slots = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession, _places(plan_sequences(length_histogram)), schema
        )
    )
    ranked = add_run_offsets(materialized, ["length"], ["part"], "place", "rank")
    assigned = ranked.join(
        slots, F.expr("length = size AND first <= rank AND rank < end")
    )
    return assigned.select(
        "piece.*", F.expr("rank + shift").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids.alias("ids"), "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _places(plan: Plan) -> list[dict]:
    """Convert a plan to slot ranges. A piece of length `size` with a rank in [`first`, `end`) is
    placed at `offset` in the sequence whose ID is its rank plus `shift`.
    """
    slots = []
    assigned_counts = Counter()
    n_sequences = 0
    for lengths, count in plan.items():
        offset = 0
        for size in lengths:
            first_rank = assigned_counts[size]
            rank_range = {
                "first": first_rank,
                "end": first_rank + count,
                "shift": n_sequences - first_rank,
            }
            slots.append({"size": size, "offset": offset, **rank_range})
            assigned_counts[size] += count
            offset += size
        n_sequences += count
    return slots
