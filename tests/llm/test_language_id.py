import unicodedata
from collections import Counter

from plumbline.llm import queries
from plumbline.llm.language_id import identify_languages, fit_language_profiles
from tests.llm.corpora import get_test_data_folder, make_edge_case_rows, table
from tests.support.compare import assert_same_rows

PROFILE_SIZE = 25


def profile(text):
    letters = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    padded = [f" {word} " for word in "".join(letters).split()]
    counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:PROFILE_SIZE]


def brute_force_language_id(text, profiles):
    if not any(map(str.isalpha, text)):
        return "und", 0.0
    doc_profile = profile(text)
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(g) - rank) if g in lang_profile else PROFILE_SIZE
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, 1 - distance / (PROFILE_SIZE * len(doc_profile))


def test_out_of_place_distances_match_brute_force(odd_docs, odd_texts):
    languages = {row[0]: row[2] for row in make_edge_case_rows()}
    profiles = {
        lang: profile(
            " ".join(
                text for doc_id, text in odd_texts.items() if languages[doc_id] == lang
            )
        )
        for lang in ("de", "en")
    }
    actual = identify_languages(
        odd_docs.drop("lang"),
        fit_language_profiles(odd_docs, PROFILE_SIZE),
        PROFILE_SIZE,
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_language_id(text, profiles))
            for doc_id, text in odd_texts.items()
        ],
    )


def test_ties_are_broken_alphabetically(spark):
    docs = table(spark, [(1, "same", "b"), (2, "Same!", "a")])
    assert_same_rows(
        identify_languages(docs, fit_language_profiles(docs)),
        [(1, "a", 1.0), (2, "a", 1.0)],
    )


def test_empty_tables(spark, no_docs):
    profiles = fit_language_profiles(no_docs)
    assert identify_languages(no_docs, profiles).count() == 0
    assert_same_rows(
        identify_languages(table(spark, [(1, "word")]), profiles), [(1, "und", 0.0)]
    )


def test_held_out_accuracy(spark):
    folder = get_test_data_folder("sf0.01")
    held_out = queries.language_id(spark, folder).filter("held_out")
    with_labels = held_out.join(queries.read_table(spark, folder), "doc_id")
    assert with_labels.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
