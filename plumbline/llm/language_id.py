"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. Letters are lowercased,
and each run of non-letters is collapsed to a single space. Each n-gram is packed into one integer
of three code points, so frequency ties are broken in code point order.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.batches import Results, concatenated_ranges, map_texts
from plumbline.llm.documents import select_document_texts
from plumbline.runtime.limits import collect_at_most

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 2000

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHUNK_CHARACTERS = 1 << 16
_TRAINING_BLOCK_BYTES = 4 << 20


def fit_language_profiles(
    docs: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Build a profile per `lang` from all its documents, as rows of `lang`, `gram` and `rank`.

    Documents with a null `lang` or no letters are ignored.
    """
    folding_bc = docs.sparkSession.sparkContext.broadcast(_build_case_folding_table())

    def count_by_language(block: pa.RecordBatch) -> Results:
        for lang in block["lang"].unique().to_pylist():
            texts = block["text"].filter(pc.equal(block["lang"], lang)).to_pylist()
            ngrams, counts = _count_char_ngrams(" ".join(texts), folding_bc.value)
            yield {
                "lang": pa.repeat(lang, len(ngrams)),
                "gram": ngrams,
                "count": counts,
            }

    labelled_docs = select_document_texts(docs, "lang").filter("lang IS NOT NULL")
    partial_counts = map_texts(
        labelled_docs.select(F.col("lang").cast("string"), "text"),
        count_by_language,
        "lang string, gram bigint, count bigint",
        _TRAINING_BLOCK_BYTES,
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    return (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(frequency_window).alias("rank"))
        .filter(F.col("rank") <= profile_size)
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Predict each document's language by the smallest out-of-place distance between profiles.

    Each n-gram in the document's profile adds its absolute rank difference to the distance, or
    `profile_size` if the language lacks it. `profiles` may contain up to `MAX_LANGUAGES` languages.

    Returns `doc_id`, `lang_pred` and `score`, which is 1 - distance / maximum possible distance.
    Ties go to the first language in code point order. If the text has no letters or `profiles` is
    empty, the result is `UNDETERMINED` with a score of 0.
    """
    top_ngrams = profiles.filter(F.col("rank") <= profile_size).select(
        "gram", "lang", "rank"
    )
    entries = sorted(
        collect_at_most(top_ngrams, MAX_LANGUAGES * profile_size, "profile entries")
    )
    langs = sorted({entry.lang for entry in entries})
    lang_to_id = {lang: lang_id for lang_id, lang in enumerate(langs)}
    table = np.array(
        [(ngram, lang_to_id[lang], rank) for ngram, lang, rank in entries], np.int64
    )
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (_build_case_folding_table(), table.T.copy())
    )

    def predict_language(text: str) -> tuple[str, float]:
        if not langs or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        folding_table, (known_ngrams, lang_ids, ranks) = tables_bc.value
        ngrams, counts = _count_char_ngrams(text, folding_table)
        profile = ngrams[np.argsort(-counts, kind="stable")[:profile_size]]
        starts = np.searchsorted(known_ngrams, profile)
        n_matches = np.searchsorted(known_ngrams, profile, "right") - starts
        matches = concatenated_ranges(starts, n_matches)
        rank_diffs = np.abs(
            ranks[matches] - np.repeat(np.arange(len(profile)) + 1, n_matches)
        )
        raw_scores = np.bincount(
            lang_ids[matches], profile_size - rank_diffs, len(langs)
        )
        return langs[raw_scores.argmax()], raw_scores.max() / (
            profile_size * len(profile)
        )

    def predict_block(block: pa.RecordBatch) -> Results:
        predictions, scores = zip(*map(predict_language, block["text"].to_pylist()))
        yield {"doc_id": block["doc_id"], "lang_pred": predictions, "score": scores}

    schema = "doc_id bigint, lang_pred string, score double"
    return map_texts(select_document_texts(docs), predict_block, schema)


@cache
def _build_case_folding_table() -> np.ndarray:
    """Map each code point to its lowercase form if it is a letter or mark, otherwise to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.int32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _count_char_ngrams(
    text: str, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, and their counts."""
    normalized = folding_table.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<i4")
    )
    is_letter = normalized != _SPACE
    normalized = normalized[np.append(True, is_letter[1:] | is_letter[:-1])]
    chunk_counts = [
        np.unique(_extract_chunk_ngrams(normalized, start), return_counts=True)
        for start in range(0, len(normalized), _CHUNK_CHARACTERS)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _extract_chunk_ngrams(normalized: np.ndarray, start: int) -> np.ndarray:
    """Return the n-grams starting in a chunk, except lone spaces and those spanning two words."""
    chars = normalized[start : start + _CHUNK_CHARACTERS + 2].astype(np.int64)
    unigrams = chars[:_CHUNK_CHARACTERS] << 2 * _CODE_POINT_BITS
    bigrams = (
        unigrams[: len(chars) - 1]
        | chars[1 : _CHUNK_CHARACTERS + 1] << _CODE_POINT_BITS
    )
    trigrams = bigrams[: len(chars[2:])] | chars[2:]
    is_letter = chars != _SPACE
    return np.concatenate(
        [unigrams[is_letter[: len(unigrams)]], bigrams, trigrams[is_letter[1:-1]]]
    )
