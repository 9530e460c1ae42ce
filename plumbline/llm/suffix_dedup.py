"""Remove long repeated substrings using longest previous factor (LPF) arrays.

A suffix array over the whole corpus would be many times the corpus size. However, two suffixes can
only match for a full window if they have the same core at the same offset (see `anchors`), so
suffixes are grouped by core and sorted within each group:

1. Runs whose core occurs only once cannot repeat and are dropped before any text is shuffled.
2. Runs are deduplicated by context (the text they cover). The first run with each context is kept
   as one *variant* of the core.
3. A core with too many variants is split into longer cores, until every group is small.
4. The suffixes of a core's variants are sorted, and their longest previous factors identify the
   windows that have occurred before.

Frequent cores are pre-aggregated before each shuffle, and adaptive query execution splits their
skewed join partitions.
"""

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.anchors import (
    RUN_COLUMNS,
    find_runs,
    n_anchor_positions,
    split_run_by_band,
)
from plumbline.llm.batches import Results, map_groups, map_texts
from plumbline.llm.documents import left_join_by_doc_id, select_document_texts
from plumbline.llm.suffix_arrays import longest_previous_factors, suffix_arrays
from plumbline.llm.words import utf8_bytes
from plumbline.operators.joins import among
from plumbline.runtime.scratch import (
    materialize,
    materialize_and_clean_up,
    eager_shuffle_cleanup,
)

_NO_POSITION = np.iinfo(np.int64).max


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 400,
    keep_first: bool = True,
    max_variants: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of `window` UTF-8 bytes that also occurs earlier.

    Earlier means in a smaller `doc_id` or at a lower offset in the same text. If `keep_first` is
    false, the first occurrence is removed too. Matches may overlap but never cross documents, and
    all are computed on the original input. At most `max_variants` contexts of one core are sorted
    together.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (`start` and `end`), the remaining
    bytes as `kept`, and their decoded `text`, in which truncated characters become U+FFFD. Nothing
    is removed from texts shorter than a window, including null and empty ones.
    """
    texts = select_document_texts(docs).withColumn("text", F.col("text").cast("binary"))

    def find_spans() -> DataFrame:
        repeated_ranges = _find_repeated_windows(
            texts, window, keep_first, max_variants
        )
        span = F.struct("start", (F.col("end") + window - 1).alias("end"))
        return repeated_ranges.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        spans = materialize_and_clean_up(find_spans)
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    deduplicated = map_texts(left_join_by_doc_id(texts, spans), _remove_spans, schema)
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, keep_first: bool, max_variants: int
) -> DataFrame:
    """Return the start offsets of the windows to remove, as half-open [`start`, `end`) ranges."""
    runs = _materialize_runs(texts, lambda doc: find_runs(doc["text"], window))
    run_end = F.col("start") + F.col("n_windows")
    repeat_start = run_end if keep_first else F.col("start")
    repeated_ranges = [
        _select_ranges(runs.filter("echo > 0"), repeat_start, run_end + F.col("echo"))
    ]
    runs_to_sort = []
    band_width = n_anchor_positions(window)
    while True:
        duplicates, variants = _find_duplicate_and_variant_runs(runs)
        duplicates_to_remove = (
            duplicates.filter("NOT is_first") if keep_first else duplicates
        )
        repeated_ranges.append(
            _select_ranges(duplicates_to_remove, F.col("start"), run_end)
        )
        runs_to_sort.append(variants.filter(F.col("n_variants") <= max_variants))
        skewed_runs = variants.filter(F.col("n_variants") > max_variants)
        if skewed_runs.isEmpty():
            break
        band_width = max(1, band_width // 16)
        runs = _split_runs_by_band(texts, skewed_runs, window, band_width)
    matched_ranges = _match_suffixes(
        texts, reduce(DataFrame.union, runs_to_sort), window, keep_first
    )
    return reduce(DataFrame.union, [*repeated_ranges, materialize(matched_ranges)])


def _materialize_runs(
    docs: DataFrame, extract_runs: Callable[[dict], Iterable[np.ndarray]]
) -> DataFrame:
    def list_runs(block: pa.RecordBatch) -> Results:
        doc_runs = [
            (doc["doc_id"], runs)
            for doc in block.to_pylist()
            for runs in extract_runs(doc)
        ]
        if doc_runs:
            doc_ids, runs = zip(*doc_runs)
            run_doc_ids = np.repeat(doc_ids, [part.shape[1] for part in runs])
            yield dict(zip(RUN_COLUMNS, np.hstack(runs)), doc_id=run_doc_ids)

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *RUN_COLUMNS))
    return materialize(map_texts(docs, list_runs, schema))


def _split_runs_by_band(
    texts: DataFrame, runs: DataFrame, window: int, band_width: int
) -> DataFrame:
    def split_doc_runs(doc: dict) -> Iterable[np.ndarray]:
        for run in doc["runs"]:
            yield split_run_by_band(
                doc["text"],
                run["start"],
                run["n_windows"],
                run["lead"],
                window,
                band_width,
            )

    return _materialize_runs(_join_texts_with_runs(texts, runs), split_doc_runs)


def _find_duplicate_and_variant_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return runs with duplicate contexts, and the first run per context of multi-variant cores."""
    repeated_cores = materialize(
        runs.groupBy("core").count().filter("count > 1").select("core")
    )
    candidate_runs = materialize(among(runs, repeated_cores, "core"))
    run = F.struct("doc_id", "start", "n_windows", "lead")
    variants = materialize(
        candidate_runs.groupBy("core", "digest").agg(
            F.min(run).alias("first"), F.count("*").alias("n")
        )
    )
    duplicates = candidate_runs.join(variants.filter("n > 1"), ["core", "digest"])
    variant_counts = (
        variants.groupBy("core")
        .agg(F.count("*").alias("n_variants"))
        .filter("n_variants > 1")
    )
    variant_runs = variants.select("core", "first.*").join(
        materialize(variant_counts), "core"
    )
    return duplicates.withColumn("is_first", run == F.col("first")), materialize(
        variant_runs
    )


def _match_suffixes(
    texts: DataFrame, runs: DataFrame, window: int, keep_first: bool
) -> DataFrame:
    """Return the ranges of windows that also occur in another variant of their core.

    With `keep_first`, only matches in earlier variants count.
    """

    def extract_contexts(block: pa.RecordBatch) -> Results:
        doc_indices = block["runs"].value_parent_indices()
        flat_runs = block["runs"].flatten()
        columns = {
            name: flat_runs.field(name)
            for name in ("core", "start", "n_windows", "lead")
        }
        texts = block["text"].to_pylist()
        spans = zip(
            *(
                c.to_pylist()
                for c in (doc_indices, columns["start"], columns["n_windows"])
            )
        )
        contexts = [
            texts[doc_index][start : start + n + window - 1]
            for doc_index, start, n in spans
        ]
        yield dict(columns, doc_id=block["doc_id"].take(doc_indices), context=contexts)

    def find_repeated_ranges(block: pa.RecordBatch) -> Results:
        _, doc_ids, starts, n_windows, anchor_offsets = (
            column.to_numpy() for column in block.columns[:5]
        )
        # Build a matrix with one context per row, aligned so all anchors are in the same column.
        anchor_column = n_anchor_positions(window) - 1
        column_indices = np.arange(anchor_column + window)
        start_columns = anchor_column - anchor_offsets
        end_columns = start_columns + n_windows
        strings = np.zeros((len(block), len(column_indices)), np.uint8)
        in_context = (start_columns[:, None] <= column_indices) & (
            column_indices < end_columns[:, None] + window - 1
        )
        strings[in_context] = utf8_bytes(block["context"])[0]
        ranks = np.argsort(np.lexsort((starts, doc_ids)))
        is_repeated = np.zeros((anchor_column + 1, len(block)), bool)
        columns = range(anchor_column, -1, -1)
        for column, (order, lcp) in zip(columns, suffix_arrays(strings, anchor_column)):
            is_window_start = (start_columns <= column) & (column < end_columns)
            for direction in (1,) if keep_first else (1, -1):
                positions = np.where(is_window_start, direction * ranks, _NO_POSITION)[
                    order
                ]
                matched_rows = order[
                    longest_previous_factors(positions, lcp, window) > 0
                ]
                is_repeated[column, matched_rows] = is_window_start[matched_rows]
        rows, boundaries = np.nonzero(
            np.diff(is_repeated.T, prepend=False, append=False)
        )
        boundaries += (starts - start_columns)[rows]
        yield {
            "doc_id": doc_ids[rows[::2]],
            "start": boundaries[::2],
            "end": boundaries[1::2],
        }

    schema = (
        "core long, doc_id long, start long, n_windows long, lead long, context binary"
    )
    contexts = map_texts(_join_texts_with_runs(texts, runs), extract_contexts, schema)
    return map_groups(
        contexts, "core", find_repeated_ranges, "doc_id long, start long, end long"
    )


def _remove_spans(block: pa.RecordBatch) -> Results:
    rows = []
    for doc in block.to_pylist():
        text, merged = doc["text"], []
        for span in doc["spans"] or []:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        boundaries = [
            0,
            *(offset for span in merged for offset in span.values()),
            len(text),
        ]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        rows.append((doc["doc_id"], len(text), merged, kept_bytes))
    yield dict(zip(("doc_id", "n_bytes", "spans", "kept"), zip(*rows)))


def _join_texts_with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    runs_agg = F.collect_list(F.struct("core", "start", "n_windows", "lead")).alias(
        "runs"
    )
    return among(texts, runs, "doc_id").join(
        runs.groupBy("doc_id").agg(runs_agg), "doc_id"
    )


def _select_ranges(runs: DataFrame, start: Column, end: Column) -> DataFrame:
    return runs.select("doc_id", start.alias("start"), end.alias("end"))
