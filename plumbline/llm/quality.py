"""Classify document quality by perplexity under a model of trusted text, with per-language cutoffs.

The model is an interpolated modified Kneser-Ney n-gram model. As in CCNet (Wenzek et al., 2020),
two perplexity quantiles split each language into head, middle and tail buckets.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.batches import Batches, Results, map_partitions
from plumbline.llm.documents import select_document_texts, semi_join, anti_join
from plumbline.llm.exact_dedup import normalize_spaces
from plumbline.llm.ngrams.estimation import NgramModel, fit_ngram_model
from plumbline.llm.ngrams.scoring import log_probabilities
from plumbline.llm.ngrams.smoothing import MODIFIED_KNESER_NEY
from plumbline.llm.ngrams.vocabulary import unpack_token_blocks
from plumbline.operators.joins import lookup_join
from plumbline.runtime.scratch import materialize, materialize_and_clean_up

# Histogram bins per power of ten, which makes the quantiles accurate to within 0.25 percent.
_BINS_PER_DECADE = 1000
# About twice the standard deviation of one token's log10 probability in ordinary text.
_TOKEN_NOISE = 3.0


def fit_kneser_ney(docs: DataFrame, order: int = 3) -> NgramModel:
    """Fit a modified Kneser-Ney n-gram model on the full text of all documents."""
    return fit_ngram_model(select_document_texts(docs), order, MODIFIED_KNESER_NEY)


def compute_perplexities(
    docs: DataFrame, model: NgramModel, waves: int = 6
) -> DataFrame:
    """Return each document's `n_tokens` (including the end token) and `perplexity`."""

    def count_tokens(batches: Batches) -> Results:
        return (
            {"doc_id": ids, "n_tokens": counts}
            for ids, counts, _ in unpack_token_blocks(batches)
        )

    blocks = model.vocabulary.encode(select_document_texts(docs))
    token_counts = map_partitions(
        blocks, count_tokens, "doc_id bigint, n_tokens bigint"
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    scores = log_probabilities(model, blocks, waves)
    return token_counts.join(scores, "doc_id").select("doc_id", "n_tokens", perplexity)


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_training_documents: int = 10_000,
    order: int = 3,
    quantiles: tuple[float, float] = (1 / 3, 2 / 3),
    tolerance: float = 2.0,
) -> DataFrame:
    """Classify `docs`, which need a `lang` column, with a model trained on those in `trusted_ids`.

    The model is fitted on a deterministic sample of half the trusted texts, capped at
    `max_training_documents`. It memorises its training set, so those texts are excluded from each
    language's `quantiles`. A document is rejected if its perplexity exceeds `tolerance` times the
    upper quantile, after allowing for length-dependent sampling noise. The rejection rate is
    therefore not fixed, and almost nothing is dropped from a clean corpus.

    Documents that differ only in whitespace and ASCII case are identical to the model. They are
    deduplicated for the sample and the quantiles, but each is still scored and classified.

    Returns `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold`, `bucket` and `kept`. A null
    `lang` is treated as its own language. Documents without words are always rejected. A language
    with no held-out texts has no threshold and its documents are kept. Likewise, no document is
    rejected for its perplexity if `trusted_ids` is empty.
    """
    texts = select_document_texts(docs, "lang")
    # Wrap in a struct for a null-safe join key: structs holding a null match, bare nulls do not.
    language = F.struct("lang").alias("language")
    doc_keys = materialize(
        texts.select("doc_id", language, _text_hash().alias("text_hash"))
    )
    trusted_by_hash = doc_keys.join(trusted_ids, "doc_id", "semi").groupBy("text_hash")
    candidates = materialize(trusted_by_hash.agg(F.min("doc_id").alias("doc_id")))
    sample_size = min(max_training_documents, (candidates.count() + 1) // 2)
    training_sample = materialize(
        candidates.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    )

    def fit_and_score() -> DataFrame:
        model = fit_kneser_ney(materialize(semi_join(texts, training_sample)), order)
        return compute_perplexities(texts, model).join(doc_keys, "doc_id")

    scored = materialize_and_clean_up(fit_and_score)
    held_out = anti_join(scored, training_sample, "text_hash").filter("n_tokens > 1")
    deduplicated = held_out.groupBy("language", "text_hash").agg(
        F.min("perplexity").alias("perplexity")
    )
    cutoffs = _quantiles_by_language(deduplicated, quantiles)
    perplexity = F.col("perplexity")
    threshold = (
        F.col("upper") * tolerance * F.pow(10, _TOKEN_NOISE / F.sqrt("n_tokens"))
    )
    bucket = F.when(perplexity > F.col("upper"), "tail").when(
        perplexity > F.col("lower"), "middle"
    )
    return lookup_join(scored, cutoffs, ["language"], "left").select(
        "doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        threshold.alias("threshold"),
        bucket.otherwise("head").alias("bucket"),
        (
            (F.col("n_tokens") > 1) & F.coalesce(perplexity <= threshold, F.lit(True))
        ).alias("kept"),
    )


def _text_hash() -> Column:
    """Hash the normalised `text`, so that texts with the same tokens get the same hash."""
    normalized_text = F.trim(normalize_spaces(F.col("text")))
    return F.xxhash64(F.translate(normalized_text, ascii_uppercase, ascii_lowercase))


def _quantiles_by_language(
    scored: DataFrame, quantiles: tuple[float, float]
) -> DataFrame:
    """Compute the `lower` and `upper` quantiles per language. Only histograms are shuffled."""

    def quantile_upper_edge(quantile: float) -> Column:
        quantile_bin = F.expr(
            f"percentile_disc({quantile!r}D) WITHIN GROUP (ORDER BY bin)"
        )
        return F.pow(10, (quantile_bin + 1) / _BINS_PER_DECADE)

    binned = scored.withColumn("bin", F.floor(F.log10("perplexity") * _BINS_PER_DECADE))
    cutoffs = binned.groupBy("language").agg(*map(quantile_upper_edge, quantiles))
    return materialize(cutoffs.toDF("language", "lower", "upper"))
