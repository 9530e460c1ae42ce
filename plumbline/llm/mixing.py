"""Mix sources to target weights using hash-based sampling on the document id.

If a source's target is 1.4 times its size, all its documents are included once, and those whose
hash is below a threshold are included again. The threshold is found from histograms of word counts
by hash bucket, so documents are filtered but never sorted.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.documents import select_document_texts, deduplicate_by_key
from plumbline.llm.words import word_count
from plumbline.operators.joins import lookup_join
from plumbline.operators.numbering import add_row_number
from plumbline.runtime.scratch import materialize

_HASH_BITS = 60


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute how many `copies` of each document to include in a mix.

    `weights` has `source` and `weight` columns. Each budget is a multiple of the corpus word count,
    split across sources by weight. A source is capped at `max_epochs` times its word count, and the
    excess is redistributed. Documents are sampled whole, so each source is within half a document
    of its target. Mixes are nested: a larger budget includes everything a smaller one does.

    Returns, per document and budget: `doc_id`, `size` in words, `source_size`, `target`, `taken`
    words, `copies`, `source` and `budget`. Null is treated as a regular source. Sources without a
    weight and documents without words get zero copies.
    """
    doc_sizes = materialize(
        select_document_texts(docs, "source").select(
            "doc_id",
            # Wrap the source in a struct to get a null-safe join key.
            F.struct("source").alias("origin"),
            word_count(F.col("text")).alias("size"),
            F.shiftrightunsigned(
                F.xxhash64("doc_id", F.lit(seed)), 64 - _HASH_BITS
            ).alias("hash"),
        )
    )
    targets = _compute_source_targets(doc_sizes, weights, budgets, max_epochs)
    thresholds = _find_hash_thresholds(
        doc_sizes.filter("size > 0"), targets, bucket_bits
    )
    sampling_plan = materialize(targets.join(thresholds, ["origin", "budget"], "left"))
    is_below_threshold = (F.col("hash") < F.col("threshold")).cast("int")
    copies = F.when(F.col("size") > 0, F.col("epochs") + is_below_threshold).otherwise(
        0
    )
    return lookup_join(doc_sizes, sampling_plan, ["origin"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        "budget",
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document `copies` times for a single-budget mix, preserving all columns."""
    rows = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    copy_counts = materialize(mix.filter("copies > 0").select("doc_id", "copies"))
    repeated_rows = F.array_repeat("row", F.col("copies"))
    return lookup_join(rows, copy_counts, ["doc_id"]).select(F.inline(repeated_rows))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""
    sources = select_document_texts(docs, "source").select("source").distinct()
    numbered_sources = add_row_number(sources, [F.asc_nulls_last("source")], "place")
    weight = F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]
    return numbered_sources.select("source", weight.alias("weight"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's `target` per budget, as full `epochs` plus `missing` extra words."""
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    targets = [
        sources.select(
            "origin",
            "source_size",
            F.lit(float(budget)).alias("budget"),
            F.least(
                "cap", F.col("weight") * _solve_words_per_weight(sources, budget)
            ).alias("target"),
        )
        for budget in set(budgets)
    ]
    remainder = F.try_mod("target", "source_size")
    epochs = F.round(F.try_divide(F.col("target") - remainder, "source_size")).cast(
        "int"
    )
    return reduce(DataFrame.union, targets).withColumns(
        {"epochs": epochs, "missing": remainder}
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight, redistributing the excess of capped sources to the rest."""
    rate = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (new_rate := (budget * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = new_rate


def _find_hash_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find the hash threshold whose sample is closest to each source's `missing` word count.

    Each pass builds a histogram of only the boundary bucket from the previous pass. A search ends
    when that bucket contains a single document.
    """
    searches = targets.select(
        "origin", "budget", "missing", F.lit(0).cast("bigint").alias("outer")
    )
    thresholds, shift = [], _HASH_BITS
    while not thresholds or not searches.isEmpty():
        bucketed = doc_sizes.withColumn("outer", F.shiftright("hash", shift))
        shift = max(0, shift - bucket_bits)
        histogram = (
            lookup_join(
                bucketed,
                searches.select("origin", "outer"),
                ["origin", "outer"],
                "semi",
            )
            .groupBy("origin", "outer", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("n_documents"))
        )
        running_total = F.sum("words").over(
            Window.partitionBy("origin", "outer").orderBy("bucket")
        )
        boundaries = materialize(
            histogram.withColumn("before", running_total - F.col("words"))
            .join(searches, ["origin", "outer"])
            .withColumn("missing", F.col("missing") - F.col("before"))
            .filter("missing >= 0 AND missing < words")
        )
        is_final = (F.col("n_documents") == 1) | F.lit(shift == 0)
        include_bucket = (2 * F.col("missing") > F.col("words")).cast("int")
        threshold = F.shiftleft(F.col("bucket") + include_bucket, shift).alias(
            "threshold"
        )
        thresholds.append(
            boundaries.filter(is_final).select("origin", "budget", threshold)
        )
        searches = boundaries.filter(~is_final).select(
            "origin", "budget", "missing", F.col("bucket").alias("outer")
        )
    return reduce(DataFrame.union, thresholds)
