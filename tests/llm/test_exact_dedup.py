import re
from collections import defaultdict

import pytest

from plumbline.llm.documents import filter_kept_documents
from plumbline.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import make_edge_case_rows, table, get_texts_by_doc_id
from tests.support.compare import assert_same_rows, collect_column


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return [
        (n, min(ids), len(ids), n == min(ids)) for ids in groups.values() for n in ids
    ]


@pytest.mark.parametrize("huge", [False, True])
def test_duplicate_groups_match_brute_force(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    shared_prefix_rows = [(500 + n, "s" * 100 + "abb"[n % 3]) for n in range(90)]
    rows = [
        *make_edge_case_rows(),
        *shared_prefix_rows,
        (600, "s" * 100 + "c"),
        (601, "t" * 101),
    ]
    assert_same_rows(
        find_exact_duplicates(table(spark, rows)),
        brute_force_exact_dedup(get_texts_by_doc_id(rows)),
    )


def test_deduplication_preserves_all_columns(odd_docs, odd_texts):
    deduplicated = filter_kept_documents(odd_docs, find_exact_duplicates(odd_docs))
    assert deduplicated.columns == odd_docs.columns
    assert sorted(collect_column(deduplicated, "doc_id")) == sorted(
        {row[1] for row in brute_force_exact_dedup(odd_texts)}
    )


def test_empty_table(no_docs):
    assert find_exact_duplicates(no_docs).count() == 0


def test_invalid_bytes_are_treated_as_replacement_characters(spark):
    # The first text is deliberately invalid UTF-8.
    docs = spark.sql(
        "VALUES (1, string(x'61ff')), (2, 'a\ufffd') AS docs(doc_id, text)"
    )
    assert collect_column(find_exact_duplicates(docs), "keep_id") == [1, 1]
