import numpy as np
import pytest

from plumbline.llm import queries
from plumbline.llm.quality import classify_quality
from tests.llm.corpora import get_test_data_folder, generate_text, table, split_words


def test_each_language_has_its_own_threshold(spark):
    # Synthetic data: a language with no trusted documents, and junk in the trusted language.
    clean = [(n, generate_text(n, 200), "en") for n in range(40)]
    unknown_language = [
        (100 + n, generate_text(n, 200).replace("w", "v"), None) for n in range(9)
    ]
    junk = [
        (200 + n, generate_text(n, 200).replace(" ", "$$$ "), "en") for n in range(4)
    ]
    docs = table(spark, clean + unknown_language + junk)
    rows = classify_quality(
        docs, docs.filter("doc_id < 30"), max_training_documents=12
    ).collect()
    assert sorted(row.doc_id for row in rows if not row.kept) == [200, 201, 202, 203]
    assert {row.bucket for row in rows if not row.kept} == {"tail"}
    assert {row.bucket for row in rows if row.lang} == {"head", "middle", "tail"}
    untrusted = [row for row in rows if row.lang is None]
    upper_tertile = np.quantile(
        [row.perplexity for row in untrusted], 2 / 3, method="inverted_cdf"
    )
    assert untrusted[0].threshold == pytest.approx(
        2 * upper_tertile * 10 ** (3 / 201**0.5), rel=0.003
    )


def run_quality_classifier(spark, rows, trusted_filter="doc_id < 30"):
    docs = table(spark, rows)
    return {
        row.doc_id: row
        for row in classify_quality(docs, docs.filter(trusted_filter)).collect()
    }


@pytest.fixture(scope="module")
def without_copies(spark):
    # Synthetic data: clean text, plus junk starting at doc_id 200.
    clean = [(n, generate_text(n, 200), "en") for n in range(60)]
    junk = [
        (200 + n, generate_text(n, 200).replace(" ", "$$$ "), "en") for n in range(4)
    ]
    return clean + junk, run_quality_classifier(spark, clean + junk)


@pytest.mark.parametrize(
    "pick, trusted",
    [
        (max, "doc_id < 30"),
        (min, "doc_id < 30"),
        (min, "doc_id < 30 OR doc_id >= 1000"),
    ],
    ids=["junk", "trained", "trained and trusted"],
)
def test_heavy_duplication_does_not_change_thresholds(
    spark, without_copies, pick, trusted
):
    rows, before = without_copies
    original_id, text, _ = pick(rows, key=lambda row: before[row[0]].perplexity)
    # Synthetic data: duplicates, most of which differ in whitespace or case.
    variants = [text, text.upper(), f" {text}\n", text.replace(" ", "\t ")]
    duplicates = [(1000 + n, variants[n % 4], "en") for n in range(len(rows) // 2)]
    after = run_quality_classifier(spark, rows + duplicates, trusted)
    expected = before | {doc_id: before[original_id] for doc_id, _, _ in duplicates}
    assert [doc_id for doc_id in sorted(before) if not after[doc_id].kept] == [
        200,
        201,
        202,
        203,
    ]
    assert after.keys() == expected.keys()
    for doc_id, row in expected.items():
        assert (after[doc_id].kept, after[doc_id].bucket) == (row.kept, row.bucket)
        assert after[doc_id].threshold == pytest.approx(row.threshold)


def test_empty_trusted_set_rejects_only_texts_without_words(
    odd_docs, odd_texts, no_docs
):
    kept_by_doc_id = dict(
        classify_quality(odd_docs, no_docs).select("doc_id", "kept").collect()
    )
    assert kept_by_doc_id == {
        doc_id: bool(split_words(text)) for doc_id, text in odd_texts.items()
    }


def test_empty_table(no_docs, odd_docs):
    assert classify_quality(no_docs, odd_docs).count() == 0


def test_predictions_agree_with_labels(spark):
    folder = get_test_data_folder("sf0.01")
    predictions = queries.quality_classifier(spark, folder).selectExpr(
        "doc_id", "int(kept) AS kept"
    )
    labelled = predictions.join(queries.read_table(spark, folder, "labels"), "doc_id")
    retention_rates = dict(labelled.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.25
