"""Language-model scoring with Katz backoff.

The probability of a seen n-gram is its Good-Turing discounted count divided by its history's total
count. An unseen n-gram gets the history's backoff weight times the next lower-order probability,
recursively down to the unigram. The weights normalize each history's probabilities to sum to
exactly one over the vocabulary and the estimated number of unseen words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.documents import select_document_texts
from plumbline.llm.ngrams.estimation import NgramModel, fit_ngram_model
from plumbline.llm.ngrams.scoring import log_probabilities
from plumbline.llm.ngrams.smoothing import KATZ
from plumbline.llm.ngrams.vocabulary import score_with_additive_smoothing


def fit_katz(docs: DataFrame, order: int = 3) -> NgramModel:
    """Fit a Katz model on the full corpus. If it is empty, every token has probability one."""
    return fit_ngram_model(select_document_texts(docs), order, KATZ)


def score_documents(
    docs: DataFrame, model: NgramModel, pseudo_count: float = 0.1, waves: int = 4
) -> DataFrame:
    """Score each document with `model` and with a baseline built from its unigram counts.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities: `base_score`, from unigram counts additively smoothed by `pseudo_count`, and the
    model's `score`. Both are always finite. Null or empty text consists of only the end token.
    """
    vocabulary = model.vocabulary
    blocks = vocabulary.encode(select_document_texts(docs))
    scores = log_probabilities(model, blocks, waves)
    train_tokens = F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    return scores.join(
        score_with_additive_smoothing(vocabulary, blocks, pseudo_count), "doc_id"
    ).select("doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score")
