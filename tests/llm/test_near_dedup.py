import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from plumbline.llm import queries
from plumbline.llm.components import connected_components
from plumbline.llm.minhash import N_SYMBOLS, MultiIndex, signature
from plumbline.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import (
    get_test_data_folder,
    make_edge_case_rows,
    table,
    get_texts_by_doc_id,
    split_words,
)
from tests.support.compare import assert_same_rows


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts, width):
    def get_shingles(words):
        starts = range(max(1, len(words) - width + 1))
        return {tuple(words[start : start + width]) for start in starts} - {()}

    def meets_jaccard_threshold(a, b):
        passes_size_filter = 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        return passes_size_filter and 5 * len(a & b) >= 4 * len(a | b)

    shingles = {
        doc_id: get_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate(seed, n_edits):
    rng = random.Random(seed)
    words = [f"base{n}" for n in range(100)]
    for pos in rng.sample(range(100), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize("width, block_rows", [(2, 256), (5, 6)])
def test_components_match_brute_force(spark, width, block_rows):
    variant_rows = [(1000 + n, make_near_duplicate(n, 1 + n % 8)) for n in range(200)]
    chain_rows = [
        (2000 + n * 7 % 40, make_numbered_words("c", 10 * n, 10 * n + 100))
        for n in range(40)
    ]
    # Subsets of 80 and 79 out of 100 shingles: exactly at and just below the Jaccard threshold.
    sizes = [("at", 100), ("at", 80), ("below", 100), ("below", 79)]
    boundary_rows = [
        (n, make_numbered_words(prefix, 0, size + width - 1))
        for n, (prefix, size) in enumerate(sizes, 3000)
    ]
    rows = make_edge_case_rows() + variant_rows + chain_rows + boundary_rows
    actual = find_near_duplicates(
        table(spark, rows), width, block_rows=block_rows
    ).collect()
    assert_same_rows(actual, brute_force_near_dedup(get_texts_by_doc_id(rows), width))
    kept_ids = {row.doc_id for row in actual if 2000 <= row.doc_id < 4000 and row.kept}
    assert kept_ids == {2000, 3000, 3002, 3003}


def test_sample_dataset_matches_brute_force(spark):
    folder = get_test_data_folder("sf0.001")
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    assert_same_rows(
        queries.near_dedup(spark, folder), brute_force_near_dedup(texts, 2)
    )


def test_empty_table(no_docs):
    assert find_near_duplicates(no_docs).count() == 0


@hypothesis_settings(max_examples=30, deadline=None)
@given(st.integers(20, 60), st.integers(0, 2), st.randoms())
def test_signatures_within_hamming_radius_share_a_key(radius, chunk_errors, rng):
    index = MultiIndex(radius, chunk_errors)
    signatures = np.zeros((2, N_SYMBOLS), np.uint8)
    chunks = np.array_split(range(N_SYMBOLS), radius // (chunk_errors + 1) + 1)
    # Worst case: exceed the error tolerance by exactly one in each successive chunk.
    error_positions = [
        pos for chunk in chunks for pos in rng.sample(list(chunk), chunk_errors + 1)
    ]
    signatures[1, error_positions[:radius]] = 1
    assert any(left_key == right_key for left_key, right_key in index.keys(signatures))


@pytest.mark.parametrize("size", [10, 1000])
def test_signature_distances_are_binomial(size):
    unions = np.random.default_rng(0).integers(0, 2**64, (2000, size), np.uint64)
    n_dropped = size // 10
    distances = [
        (signature(union[n_dropped:]) != signature(union[:-n_dropped])).sum()
        for union in unions
    ]
    assert np.mean(distances) == pytest.approx(0.2 * N_SYMBOLS, rel=0.02)
    assert np.var(distances) == pytest.approx(0.16 * N_SYMBOLS, rel=0.15)


def test_connected_components_of_path_and_star_graphs(spark, as_if_huge):
    nodes = random.Random(0).sample(range(1000), 120)
    edges = [*zip(nodes[:29], nodes[1:30]), *((nodes[30], leaf) for leaf in nodes[30:])]
    actual = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    )
    expected = find_connected_components(nodes, edges).items()
    assert_same_rows(actual, [(node, root) for node, root in expected if node != root])
