"""Exact deduplication by progressive candidate pruning, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.documents import select_document_texts
from plumbline.llm.words import WHITE_SPACE
from plumbline.operators.joins import among, lookup_join
from plumbline.runtime.scratch import materialize


def normalize_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " ")


def find_exact_duplicates(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Group documents whose texts are identical after `normalize_spaces`.

    Documents are grouped by length, then by a hash of their first `prefix_length` characters, and
    singleton groups are pruned. Only the remaining candidates are reread and grouped by the SHA-256
    of their full text. No text is shuffled, and every grouping uses map-side partial aggregation.

    Returns `doc_id`, `keep_id` (the group's minimum id), `group_size` and `kept`. Null and empty
    texts form one group, and whitespace-only texts form another.
    """
    texts = select_document_texts(docs)
    normalized_text = normalize_spaces(F.col("text"))
    signatures = materialize(
        texts.select("doc_id", normalized_text.alias("text")).select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, prefix_length)).alias("prefix"),
        )
    )
    candidates = signatures
    for key in (["length"], ["length", "prefix"]):
        candidates = _find_duplicate_groups(candidates, key).select(*signatures.columns)
    digest = F.unhex(F.sha2(normalized_text, 256)).alias("digest")
    digests = materialize(among(texts, candidates, "doc_id").select("doc_id", digest))
    duplicates = _find_duplicate_groups(digests, ["digest"])
    keep_id = F.coalesce("keep_id", "doc_id")
    return signatures.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def _find_duplicate_groups(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows with a duplicate `key`, along with their group's size and minimum id."""
    groups = df.groupBy(*key).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(df, materialize(groups.filter("group_size > 1")), key)
