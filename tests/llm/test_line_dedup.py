import numpy as np
import pytest

from plumbline.llm.cuckoo import CuckooFilter
from plumbline.llm.line_dedup import LineIndex, restore_lines
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_rows,
    table,
    get_texts_by_doc_id,
)
from tests.support.compare import assert_same_rows


def brute_force_line_dedup(rows):
    first_doc_by_line = {}
    for doc_id, text in get_texts_by_doc_id(rows).items():
        kept_lines, dropped_lines = [], []
        for line_no, line in enumerate(text.split("\n")):
            key = ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
            if len(key) >= 10 and first_doc_by_line.setdefault(key, doc_id) != doc_id:
                dropped_lines.append((line_no, line))
            else:
                kept_lines.append(line)
        yield doc_id, len(kept_lines) + len(dropped_lines), "\n".join(
            kept_lines
        ), dropped_lines


def assert_dedup_matches_reference(spark, index, rows):
    assert_same_rows(
        index.deduplicate(table(spark, rows)), list(brute_force_line_dedup(rows))
    )


@pytest.mark.parametrize("huge", [False, True])
def test_line_dedup_matches_brute_force_and_is_reversible(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    # Lines of 9 and 10 code points, a line repeated only within its document, and one shared by all.
    text = "ééééééééé\néééééééééé\nown line {0}!\nown line {0}!\n\x0b A Hot Line\r\nÉcole écoles"
    rows = [
        *make_edge_case_rows(),
        *((1000 + n, text.format(n)) for n in range(50)),
        (2000, "école écoles"),
    ]
    docs = table(spark, rows)
    result = LineIndex.build(docs).deduplicate(docs)
    assert_same_rows(result, list(brute_force_line_dedup(rows)))
    assert dict(restore_lines(result).collect()) == get_texts_by_doc_id(rows)


def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    def make_document(doc_id, line_ids):
        return doc_id, "\n".join(f"this is line {line_id}" for line_id in line_ids)

    initial_rows = [
        make_document(5, [0, 1, 2]),
        make_document(6, [1, 2, 3]),
        make_document(7, [2, 4]),
    ]
    # These overflow the filters, become the first occurrence of indexed lines, and replace document 7.
    upsert_rows = [
        make_document(1, range(300)),
        make_document(2, range(300)),
        make_document(7, [3, 5]),
    ]
    index = LineIndex.build(table(spark, initial_rows), n_shards=2)
    index.insert(table(spark, upsert_rows)).save(str(tmp_path / "index"))
    after_upsert = LineIndex.load(spark, str(tmp_path / "index"))
    assert_dedup_matches_reference(spark, after_upsert, initial_rows[:2] + upsert_rows)

    after_delete = after_upsert.delete(
        table(spark, [(1, None), (2, None), (99, None), (None, None)])
    )
    assert_dedup_matches_reference(
        spark, after_delete, initial_rows[:2] + upsert_rows[2:]
    )
    restored = after_delete.insert(table(spark, initial_rows[2:]))
    assert_same_rows(restored.counts, index.counts)
    assert_dedup_matches_reference(spark, restored, initial_rows)


def test_empty_tables(spark, no_docs):
    index = LineIndex.build(no_docs)
    assert index.deduplicate(no_docs).count() == 0
    rows = [(1, "the same long line"), (2, "the same long line")]
    assert_dedup_matches_reference(spark, index.insert(table(spark, rows)), rows)


def test_cuckoo_filter_membership_after_insert_and_delete():
    initial_keys, added_keys, absent_keys = np.random.default_rng(0).integers(
        0, 2**64, (3, 15_000), np.uint64
    )
    cuckoo_filter = CuckooFilter.of(initial_keys)
    assert cuckoo_filter.insert(added_keys)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert (
        cuckoo_filter.contains(initial_keys).all()
        and cuckoo_filter.contains(absent_keys).mean() < 0.001
    )
    cuckoo_filter.delete(initial_keys)
    assert (
        cuckoo_filter.contains(added_keys).all()
        and cuckoo_filter.contains(initial_keys).mean() < 0.001
    )
    assert not cuckoo_filter.insert(np.append(initial_keys, absent_keys))
