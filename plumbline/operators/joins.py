"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.runtime.limits import (
    get_max_broadcast_bytes,
    can_broadcast,
    get_shuffle_partitions,
)

# Minimum fraction of rows for a key to count as hot, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
# Conservative size estimate for one 64-bit bitmap word in a broadcast hash table.
_BYTES_PER_BITMAP_WORD = 128


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` by broadcast if its measured size allows, else with a salted join.

    `how` is `inner`, `left`, `semi` or `anti`.
    """
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `rows` to spread them across all tasks.

    A frequent-items sketch finds the hot keys, and only their rows in `lookup` are replicated.
    The salt is derived from the input partition ID, so it is stable across task retries.
    """
    key_hash = F.xxhash64(*on)
    hot_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salts_per_key = F.when(key_hash.isin(hot_hashes), n_salts).otherwise(1)
    salted = rows.withColumn("_salt", F.spark_partition_id() % salts_per_key)
    cast_df = lookup.withColumns(
        {key: lookup[key].cast(rows.schema[key].dataType) for key in on}
    )
    replicated = cast_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def among(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Approximate a semi-join with `listed` on an integer `key`, without shuffling `rows`.

    The keys are broadcast as a bitmap of bounded size. All matching rows are kept, but the false
    positive rate grows as the bitmap fills.
    """
    return _filter_by_bitmap(rows, listed, key, "semi")


def surely_not_among(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Return the complement of `among`: rows whose `key` is definitely not in `listed`."""
    return _filter_by_bitmap(rows, listed, key, "anti")


def filter_unseen_rows(rows: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` is not in `history`, which may be much larger.

    The history is prefiltered map-side by the new keys to avoid shuffling it in full. When keys
    increase over time, Parquet statistics also let the scan skip most of it.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    in_range = history.select(key).filter(F.col(key).between(min_key, max_key))
    return rows.join(among(in_range, rows, key), key, "anti")


def _filter_by_bitmap(
    rows: DataFrame, listed: DataFrame, key: str, how: str
) -> DataFrame:
    n_words = max(
        1, get_max_broadcast_bytes(rows.sparkSession) // _BYTES_PER_BITMAP_WORD
    )

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        int_key = value.cast("bigint")
        word = F.pmod(F.xxhash64(F.shiftright(int_key, 6)), F.lit(n_words))
        return word, int_key.bitwiseAND(63).cast("int")

    word, bit = get_bit_position(F.col(key))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = listed.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    word, bit = get_bit_position(rows[key])
    is_set = (word == bitmap["word"]) & (F.bit_get(bitmap["bits"], bit) == 1)
    return rows.join(F.broadcast(bitmap), is_set, how)
