"""Filter and join documents while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import among, surely_not_among
from plumbline.runtime.limits import can_broadcast
from plumbline.runtime.scratch import materialize


def select_document_texts(
    docs: DataFrame, *columns: str, keep_repeats: bool = False
) -> DataFrame:
    """Select non-null `doc_id` and `text` plus `columns`. Deduplicate by id unless `keep_repeats`."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )
    df = docs.select(F.col("doc_id").cast("bigint"), text, *columns)
    return df.filter("doc_id IS NOT NULL") if keep_repeats else deduplicate_by_key(df)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `order_by` value per key.

    Only the key column and the rows with duplicate keys are shuffled.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = non_null_df.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_keys.count():
        return non_null_df
    duplicate_keys = materialize(duplicate_keys)
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(order_by, F.to_json(row))).alias("row")
    deduplicated_df = (
        semi_join(non_null_df, duplicate_keys, key)
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return anti_join(non_null_df, duplicate_keys, key).union(
        materialize(deduplicated_df)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, which should be materialized."""
    return _filter_by_keys(df, keys_df, key, "semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose `key` is not in `keys_df`, which should be materialized."""
    return _filter_by_keys(df, keys_df, key, "anti")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents whose `kept` flag is false in `decisions`, preserving all columns."""
    return anti_join(
        deduplicate_by_key(docs),
        materialize(decisions.filter("NOT kept").select("doc_id")),
    )


def left_join_by_doc_id(texts: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join the materialized `lookup_df` on `doc_id`.

    If it is too large to broadcast, texts known to have no match still bypass the shuffle.
    """
    if can_broadcast(lookup_df):
        return texts.join(F.broadcast(lookup_df), "doc_id", "left")
    joined = among(texts, lookup_df, "doc_id").join(lookup_df, "doc_id", "left")
    return joined.unionByName(
        surely_not_among(texts, lookup_df, "doc_id"), allowMissingColumns=True
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    join_keys = keys_df.select(F.col(key).alias("listed"))
    if can_broadcast(join_keys):
        join_keys = F.broadcast(join_keys)
    return df.join(join_keys, df[key] == join_keys["listed"], how)
