"""Test the sharded Katz and Kneser-Ney models against in-memory reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import queries
from plumbline.llm.katz import fit_katz, score_documents
from plumbline.llm.ngrams.packs import pack, pack_doubles, unpack, unpack_doubles
from plumbline.llm.ngrams.smoothing import (
    KATZ,
    MODIFIED_KNESER_NEY,
    good_turing_discounts,
    kneser_ney_discounts,
    estimate_unseen_words,
)
from plumbline.llm.ngrams.storage import load_ngram_model, save_ngram_model
from plumbline.llm.quality import fit_kneser_ney, compute_perplexities
from plumbline.runtime.limits import BROADCAST_BYTES_SETTING
from tests.llm.corpora import (
    get_test_data_folder,
    make_edge_case_rows,
    generate_text,
    table,
    get_texts_by_doc_id,
    split_words,
)
from tests.support.compare import assert_same_rows

END_TOKEN = " "


class ReferenceNgramModel:
    """In-memory n-gram model that applies the textbook formulas to each history."""

    def __init__(self, texts, order, smoothing):
        self.order = order
        self.interpolated = smoothing.interpolated
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        counts = {
            n: Counter(ngram[-n:] for ngram in ngrams) for n in range(1, order + 1)
        }
        if self.interpolated:
            for n in range(1, order):
                for ngram, n_contexts in Counter(
                    ngram[1:] for ngram in counts[n + 1]
                ).items():
                    if n == 1 or ngram[0] != END_TOKEN:
                        counts[n][ngram] = n_contexts
        self.kept = defaultdict(dict)
        self.totals = Counter()
        for n, ngram_counts in counts.items():
            count_of_counts = np.bincount(
                list(ngram_counts.values()), minlength=8
            ).tolist()
            discounts = smoothing.discounts(count_of_counts)
            for ngram, count in ngram_counts.items():
                self.kept[ngram[:-1]][ngram[-1]] = (
                    count - discounts[min(count, len(discounts) - 1)]
                )
                self.totals[ngram[:-1]] += count
            if n == 1:
                self.n_words = len(ngram_counts) + estimate_unseen_words(
                    count_of_counts
                )
        self.weigh = cache(self.weigh)

    def grams(self, text):
        tokens = [END_TOKEN] * (self.order - 1) + split_words(text) + [END_TOKEN]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def lower(self, history, word):
        return self.probability(history[1:], word) if history else 1 / self.n_words

    def weigh(self, history):
        discounted_total = math.fsum(self.kept[history].values())
        total = self.totals[history] + (discounted_total == self.totals[history])
        seen = [] if self.interpolated else self.kept[history]
        return total, (1 - discounted_total / total) / (
            1 - math.fsum(self.lower(history, w) for w in seen)
        )

    def probability(self, history, word):
        total, backoff = self.weigh(history)
        prob = self.kept[history].get(word, 0) / total
        return (
            prob
            if prob and not self.interpolated
            else prob + backoff * self.lower(history, word)
        )

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(g[:-1], g[-1])) for g in self.grams(text)
        )


def select_training_texts(texts):
    return [text for doc_id, text in texts.items() if doc_id % 2]


@pytest.mark.parametrize("order, frequent_words", [(3, 10**6), (2, 0), (4, 30)])
def test_katz_scores_match_reference_model(spark, settings, order, frequent_words):
    settings({BROADCAST_BYTES_SETTING: 128 * frequent_words})
    # Skew the data so that one bigram accounts for a third of all tokens.
    rows = [
        *make_edge_case_rows(),
        *((1000 + n, f"w{n} " + "hot pair " * 600) for n in range(30)),
    ]
    docs = table(spark, rows)
    texts = get_texts_by_doc_id(rows)
    reference = ReferenceNgramModel(select_training_texts(texts), order, KATZ)
    counts = Counter(
        token
        for text in select_training_texts(texts)
        for token in [*split_words(text), END_TOKEN]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id, text):
        tokens = [*split_words(text), END_TOKEN]
        unigram_score = math.fsum(
            math.log10((counts[token] + 0.1) / total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            counts.total(),
            unigram_score,
            reference.score(text),
        )

    scores = score_documents(
        docs, fit_katz(docs.filter("doc_id % 2 != 0"), order), waves=order - 1
    )
    assert_same_rows(
        scores, [build_expected_row(*document) for document in texts.items()]
    )


@pytest.mark.parametrize("order, frequent_words", [(3, 10**6), (4, 30)])
def test_saved_kneser_ney_model_matches_reference_model(
    spark, odd_docs, odd_texts, settings, tmp_path, order, frequent_words
):
    settings({BROADCAST_BYTES_SETTING: 128 * frequent_words})
    reference = ReferenceNgramModel(
        select_training_texts(odd_texts), order, MODIFIED_KNESER_NEY
    )
    token_counts = {
        doc_id: len(split_words(text)) + 1 for doc_id, text in odd_texts.items()
    }
    save_ngram_model(
        fit_kneser_ney(odd_docs.filter("doc_id % 2 != 0"), order), str(tmp_path)
    )
    assert_same_rows(
        compute_perplexities(odd_docs, load_ngram_model(spark, str(tmp_path)), waves=1),
        [
            (doc_id, n, 10 ** (-reference.score(odd_texts[doc_id]) / n))
            for doc_id, n in token_counts.items()
        ],
    )


def test_katz_query_excludes_held_out_documents_from_training(spark):
    folder = get_test_data_folder("sf0.001")
    texts = dict(queries.read_table(spark, folder).select("doc_id", "text").collect())
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    reference = ReferenceNgramModel(
        [texts[doc_id] for doc_id in texts if not held_out[doc_id]], 3, KATZ
    )
    assert_same_rows(
        queries.katz_scoring(spark, folder).select("doc_id", "held_out", "score"),
        [
            (doc_id, held_out[doc_id], reference.score(text))
            for doc_id, text in texts.items()
        ],
    )


@pytest.mark.parametrize("smoothing", [KATZ, MODIFIED_KNESER_NEY])
def test_probabilities_sum_to_one_for_any_history(smoothing):
    reference = ReferenceNgramModel(
        [generate_text(0, 5000, vocabulary=3000), *["always the same"] * 9],
        3,
        smoothing,
    )
    vocabulary = list(reference.kept[()])
    for history in [
        (END_TOKEN, END_TOKEN),
        ("w1", "w1"),
        ("always", "the"),
        ("never", "w2"),
        ("not", "seen"),
    ]:
        unseen_mass = (reference.n_words - len(vocabulary)) * reference.probability(
            history, "unseen"
        )
        total = unseen_mass + math.fsum(
            reference.probability(history, word) for word in vocabulary
        )
        assert unseen_mass > 0 and total == pytest.approx(1, abs=1e-12)


def test_good_turing_discounts_reserve_singleton_mass():
    count_of_counts = [0, 2000, 500, 200, 110, 70, 50]
    discounts = good_turing_discounts(count_of_counts)
    assert (
        np.dot(discounts, count_of_counts) == pytest.approx(2000) and discounts[6] == 0
    )
    assert 1 - discounts[1] == pytest.approx((2 * 500 / 2000 - 0.15) / (1 - 0.15))
    assert len(good_turing_discounts([0, 2000, 500, 200, 110, 300, 50])) == 5
    assert good_turing_discounts([0, 3, 0, 0, 0, 0, 0]) == [0, 0.5, 0]


def test_kneser_ney_has_three_discounts():
    assert kneser_ney_discounts([0, 600, 200, 100, 50, 0, 0]) == pytest.approx(
        [0, 0.6, 1.1, 1.8]
    )
    assert kneser_ney_discounts([0, 5, 0, 0, 0, 0, 0]) == [0, 0.5, 1, 1.5]


def test_empty_tables(spark, no_docs):
    model = fit_katz(no_docs)
    assert score_documents(no_docs, model, waves=1).count() == 0
    scores = score_documents(
        table(spark, [(1, "two words"), (2, None)]), model, waves=1
    )
    assert_same_rows(scores, [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)])


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2**24 + 1))))
def test_pack_unpack_round_trip(columns):
    arrays = [np.array(column, np.int64) for column in columns]
    assert [column.tolist() for column in unpack(pack(*arrays))] == columns
    doubles = unpack_doubles(pack_doubles(*(column.view(float) for column in arrays)))
    assert [column.view(np.int64).tolist() for column in doubles] == columns
