"""Named queries that run each corpus operator on a data folder with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import katz, pivot_search
from plumbline.llm.documents import select_document_texts
from plumbline.llm.exact_dedup import find_exact_duplicates, normalize_spaces
from plumbline.llm.language_id import identify_languages, fit_language_profiles
from plumbline.llm.line_dedup import LineIndex
from plumbline.llm.mixing import assign_cyclic_weights, mix_sources
from plumbline.llm.near_dedup import find_near_duplicates
from plumbline.llm.packing import pack_pieces
from plumbline.llm.quality import classify_quality
from plumbline.llm.suffix_dedup import remove_repeated_substrings
from plumbline.llm.tokenization import tokenize_and_split
from plumbline.sources.tables import table_path

# Production mix: weights cycled over the sources, and the word budget as a multiple of corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5

# Production sequence packing: tokenizer file, sequence length and end-of-document token id.
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0


def read_table(
    spark: SparkSession, data_folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_folder, name))


def read_trusted_doc_ids(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and non-toxic."""
    labels = read_table(spark, data_folder, "labels")
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_classifier(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and its `kept` flag."""
    return classify_quality(
        read_table(spark, data_folder), read_trusted_doc_ids(spark, data_folder)
    )


def katz_scoring(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's log probability under a Katz model fitted on a 90% training split."""
    docs = read_table(spark, data_folder)
    held_out = _fold_id(10) == 0
    scores = katz.score_documents(docs, katz.fit_katz(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return how many words the production mix takes from each document."""
    docs = read_table(spark, data_folder)
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET]
    ).drop("budget")


def exact_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalised text."""
    docs = read_table(spark, data_folder)
    digest = F.sha2(normalize_spaces(F.col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        select_document_texts(docs).select("doc_id", digest), "doc_id"
    )


def top_k_search(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top 5 matches by inner product for every 50th `vec_id`, excluding self-matches."""
    vectors = pivot_search.quantize(read_table(spark, data_folder, "embeddings"))
    index = pivot_search.build_pivot_index(vectors)
    return pivot_search.top_inner_products(
        index, vectors.filter("vec_id % 50 = 0"), k=5
    )


def near_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's near-duplicate group, based on shared two-word shingles."""
    return find_near_duplicates(read_table(spark, data_folder), shingle_words=2)


def language_id(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted on a 75% training split."""
    docs = read_table(spark, data_folder)
    held_out = _fold_id(4) == 2
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def suffix_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return per-document stats after removing all occurrences of repeated 400-byte substrings."""
    return remove_repeated_substrings(
        read_table(spark, data_folder), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return per-document stats after dropping lines that appear in an earlier document."""
    docs = read_table(spark, data_folder)
    return (
        LineIndex.build(docs)
        .deduplicate(docs)
        .select(
            "doc_id",
            "n_lines",
            F.size("dropped").cast("bigint").alias("n_dropped"),
            F.sha2("text", 256).alias("kept_sha256"),
        )
    )


def sequence_packing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_and_split(
        read_table(spark, data_folder), tokenizer_file(), SEQUENCE_LENGTH, END_ID
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
