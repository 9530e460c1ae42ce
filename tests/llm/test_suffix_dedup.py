import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import queries
from plumbline.llm.anchors import find_runs
from plumbline.llm.suffix_arrays import longest_previous_factors, suffix_arrays
from plumbline.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    get_test_data_folder,
    make_edge_case_rows,
    generate_text,
    table,
    get_texts_by_doc_id,
)
from tests.support.compare import assert_same_rows


def brute_force_suffix_dedup(texts, window, keep_first):
    encoded = {doc_id: text.encode() for doc_id, text in sorted(texts.items())}
    occurrences = defaultdict(list)
    for doc_id, data in encoded.items():
        for start in range(len(data) - window + 1):
            occurrences[data[start : start + window]].append((doc_id, start))
    removal_masks = {doc_id: bytearray(len(data)) for doc_id, data in encoded.items()}
    for positions in occurrences.values():
        for doc_id, start in positions[keep_first:] if len(positions) > 1 else []:
            removal_masks[doc_id][start : start + window] = b"x" * window
    for doc_id, data in encoded.items():
        spans = [run.span() for run in re.finditer(b"x+", removal_masks[doc_id])]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_masks[doc_id])
            if not is_removed
        )
        yield doc_id, len(data), spans, retained_bytes


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_cases_and_frequent_passage_match_brute_force(spark, keep_first):
    passage = generate_text(99, 200)
    skewed_rows = [
        (
            1000 + n,
            f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 90)}",
        )
        for n in range(60)
    ]
    boundary_texts = generate_text(98, 200)[:400], generate_text(97, 200)[:399]
    boundary_rows = [(2000 + n, f"{n}{boundary_texts[n // 2]}{n}") for n in range(4)]
    split_passage_rows = [(3000, passage[:300]), (3001, passage[300:600])]
    rows = make_edge_case_rows() + skewed_rows + boundary_rows + split_passage_rows
    actual = remove_repeated_substrings(
        table(spark, rows), keep_first=keep_first, max_variants=8
    )
    assert_same_rows(
        actual.drop("text"),
        list(brute_force_suffix_dedup(get_texts_by_doc_id(rows), 400, keep_first)),
    )


@pytest.mark.parametrize("window, keep_first", [(1, True), (13, True), (16, False)])
def test_overlapping_matches_with_small_alphabet(spark, window, keep_first):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("abé", [5, 4, 1], k=rng.randrange(150))))
        for n in range(80)
    ]
    actual = remove_repeated_substrings(
        table(spark, rows), window, keep_first
    ).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        list(brute_force_suffix_dedup(dict(rows), window, keep_first)),
    )
    assert all(row.text == row.kept.decode(errors="replace") for row in actual)


def test_sample_documents_match_brute_force(spark):
    folder = get_test_data_folder("sf0.001")
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_suffix_dedup(
            texts, 400, keep_first=False
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, folder), expected)


def test_empty_table(no_docs):
    assert remove_repeated_substrings(no_docs).count() == 0


@pytest.mark.parametrize("period", [b"a", b"again and "])
def test_periodic_text_produces_few_runs(period):
    text = period * (1_000_000 // len(period))
    _, n_windows, *_, n_repeated_windows = np.hstack(list(find_runs(text, 400)))
    assert (
        len(n_repeated_windows) < 20
        and n_windows.sum() + n_repeated_windows.sum() == len(text) - 399
    )


@given(st.lists(st.text("ab\0", min_size=6, max_size=6), min_size=1), st.integers(1, 3))
def test_suffix_arrays_and_longest_previous_factors(rows, min_length):
    strings = np.array([list(row.encode()) for row in rows], np.uint8)
    for column, (order, lcp) in zip(range(3, -1, -1), suffix_arrays(strings, 3)):
        suffixes = [row[column:] for row in rows]
        assert [suffixes[row] for row in order] == sorted(suffixes)
        for row, actual in zip(order, longest_previous_factors(order, lcp, min_length)):
            match_lengths = [
                len(os.path.commonprefix([suffixes[row], s])) for s in suffixes[:row]
            ]
            assert actual == max(
                [0, *(length for length in match_lengths if length >= min_length)]
            )
