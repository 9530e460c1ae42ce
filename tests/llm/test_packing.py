import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumbline.llm import queries, tokenization
from plumbline.llm.packing import assemble_sequences, pack_pieces
from plumbline.llm.packing_plan import (
    best_configuration,
    plan_sequences,
    solve_configurations,
)
from plumbline.llm.tokenization import CachingEncoder, WordCache, tokenize_and_split
from tests.llm.corpora import get_test_data_folder, make_edge_case_rows
from tests.support.compare import assert_same_rows


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_expected_pieces(rows, capacity):
    encode = load_reference_encoder(queries.tokenizer_file())
    for doc_id, text, *_ in (row for row in rows if row[0] is not None):
        ids = np.array([*encode(text), 0], "<u4")
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            piece_tokens = ids[start:end]
            yield doc_id, piece, start, end - start, zlib.crc32(
                piece_tokens
            ), piece_tokens.astype("<u2").tobytes()


def assert_tightly_packed(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / capacity + 2


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return CachingEncoder(Path(path).read_text("utf-8")), load_reference_encoder(path)


@hypothesis_settings(max_examples=400, deadline=None)
@given(st.lists(st.text("  \n\t  \x85\x1cast'l1.é日") | st.text(), min_size=1))
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, encode = encoders
    ids, sizes = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [
        *map(encode, texts)
    ]


def assert_doubled_and_get_misses(cache, words):
    """Assert that each lookup returns the word repeated twice, and return the cache misses."""
    misses = []

    def double_words(uncached_words):
        misses.extend(uncached_words.to_pylist())
        return pa.array(
            [2 * word for word in uncached_words.to_pylist()], pa.large_binary()
        )

    actual = cache.look_up(pa.array(words, pa.large_binary()), double_words)
    assert actual.to_pylist() == [2 * word for word in words]
    return misses


def test_word_cache_stores_short_words_up_to_capacity():
    cache, long_word = WordCache(3), b"x" * 100
    assert assert_doubled_and_get_misses(cache, []) == []
    assert assert_doubled_and_get_misses(cache, [b"a", long_word, b"b"]) == [
        b"a",
        long_word,
        b"b",
    ]
    assert assert_doubled_and_get_misses(cache, [b"c", b"b", b"d", b"a"]) == [
        b"c",
        b"d",
    ]
    assert assert_doubled_and_get_misses(cache, [b"d", b"c", long_word, b"a"]) == [
        b"d",
        long_word,
    ]


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        tokenization, "value_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    cache = WordCache(10)
    assert_doubled_and_get_misses(cache, [b"a", b"b"])
    assert b"c" in assert_doubled_and_get_misses(cache, [b"b", b"c", b"a"])


@pytest.mark.parametrize("huge", [False, True])
def test_edge_case_rows_are_split_packed_and_assembled(odd_docs, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    pieces = tokenize_and_split(odd_docs, queries.tokenizer_file(), 256, 0, id_bytes=2)
    packed = pack_pieces(
        pieces.selectExpr("*", "'extra' AS rank", "'old' AS offset"), 256
    )
    rows = packed.collect()
    assert_same_rows(
        [row[:6] for row in rows],
        list(compute_expected_pieces(make_edge_case_rows(), 256)),
    )
    assert_tightly_packed(rows, 256)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[2 * row.offset :].startswith(row.ids)
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_sequence_packing_on_sample_documents(spark):
    folder = get_test_data_folder("sf0.001")
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    expected = compute_expected_pieces(zip(docs["doc_id"], docs["text"]), 2048)
    rows = queries.sequence_packing(spark, folder).collect()
    assert_same_rows([row[:5] for row in rows], [row[:5] for row in expected])
    assert_tightly_packed(rows, 2048)


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    assert (
        pack_pieces(
            tokenize_and_split(no_docs, queries.tokenizer_file(), 8, 0), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(10).toDF("length"), 8)


@hypothesis_settings(max_examples=50, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40))
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for layout, n_bins in plan_sequences(np.array([0, *counts])).items():
        assert n_bins > 0 and sum(layout) <= len(counts)
        for length in layout:
            assigned_counts[length] += n_bins
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_solver_uses_fewer_bins_than_best_fit_decreasing():
    # Johnson's example: 9,000 bins are enough, but best-fit decreasing needs 11,000.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    assert sum(solve_configurations(sizes, demand, 100).values()) < 9300
    assert (
        plan_sequences(np.bincount(np.repeat(sizes, demand), minlength=101)).total()
        < 9300
    )


def test_pricing_solves_knapsack_problem():
    assert best_configuration(np.array([3, 5, 6]), np.array([3.0, 5.5, 7.0]), 10) == (
        1,
        1,
    )
    assert best_configuration(np.array([3, 5, 6]), np.array([3.0, 0.0, 7.0]), 10) == (
        2,
        0,
    )
