"""Joins between a large, skewed table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from chartloom.operators.sizes import fits_broadcast, fits_hash_join, is_plain_scan
from chartloom.runtime.scratch import materialize

# Maximum number of 64-bit words (one per row) in a key bitmap, regardless of key cardinality.
_BITMAP_WORDS = 2**20


def _check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame, possibly materialized, and whether it is small enough to broadcast.

    A small table derived from large ones can have an inflated size estimate, so a derived table that is
    not clearly small is materialized to get its actual size.
    """
    if fits_broadcast(df):
        return df, True
    materialized_df = df if is_plain_scan(df) else materialize(df, "lookup")
    return materialized_df, fits_broadcast(materialized_df)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    prefer_hash: bool = False,
) -> DataFrame:
    """Join `df` with `lookup_df` without sending all rows of a skewed key to one task.

    A lookup table known to be small is broadcast, so `df` is not shuffled. Otherwise, skewed keys are
    salted. `how` is inner, left, left_semi or left_anti. `keys_like` is an optional DataFrame with roughly
    the same key distribution as `df` that is cheaper to count. Set `prefer_hash` for a narrow lookup table
    with one row per key: if it passes `fits_hash_join`, a shuffle hash join avoids sorting `df`.
    """
    lookup_df, can_broadcast = _check_broadcastable(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), list(keys), how)
    skewed_keys_df = _find_skewed_keys(df if keys_like is None else keys_like, keys)
    return _salted_join(
        df,
        lookup_df,
        keys,
        how,
        skewed_keys_df,
        by_hash=prefer_hash and fits_hash_join(lookup_df),
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in `keys_df` if the keys can be broadcast; otherwise return `df` unchanged.

    Use this before an aggregation when a downstream join would drop those rows anyway.
    """
    distinct_keys_df, can_broadcast = _check_broadcastable(
        keys_df.select(*keys).distinct()
    )
    return (
        df.join(broadcast(distinct_keys_df), list(keys), "left_semi")
        if can_broadcast
        else df
    )


def in_use(lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prune a `lookup_df` too large to broadcast to the keys referenced by `df`, which often makes it fit."""
    if fits_broadcast(lookup_df):
        return lookup_df
    return lookup_df.join(
        materialize(df.select(*keys).distinct(), "keys-in-use"), list(keys), "left_semi"
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    Rows are tested at scan time against a bounded bitmap (a single-hash Bloom filter), so false positives
    increase as the bitmap fills. Nulls compare as equal.
    """

    def hash_to_word_and_bit(input_df: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(*(input_df[key].cast("string") for key in keys))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)), bit_mask

    word_index, bit_mask = hash_to_word_and_bit(keys_df)
    bitmap_df = broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("word")).agg(
                bit_or(bit_mask).alias("bits")
            ),
            "bitmap",
        )
    )
    word_index, bit_mask = hash_to_word_and_bit(df)
    is_set = (bitmap_df["word"] == word_index) & (
        bitmap_df["bits"].bitwiseAND(bit_mask) != 0
    )
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )


def among(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `df` with `keys_df`. If the keys cannot be broadcast, a bitmap prefilter limits the shuffle."""
    distinct_keys_df, can_broadcast = _check_broadcastable(
        keys_df.select(*keys).dropna().distinct()
    )
    if can_broadcast:
        return df.join(broadcast(distinct_keys_df), list(keys), "left_semi")
    candidates_df, _ = split_by_keys(df, distinct_keys_df, keys)
    return _salted_join(
        candidates_df,
        distinct_keys_df,
        keys,
        "left_semi",
        _find_skewed_keys(candidates_df, keys),
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (key_hash, pieces) for the most frequent keys, with at most as many rows as shuffle partitions.

    `pieces` is the number of salt buckets. Each bucket and each omitted key has less than one partition's share of rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys_df = (
        df.groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    num_buckets_sql = (
        f"int(ceil({num_partitions} * count / sum(count) OVER ())) AS pieces"
    )
    return materialize(
        top_keys_df.selectExpr("key_hash", num_buckets_sql), "frequent-keys"
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_keys_df: DataFrame,
    by_hash: bool = False,
) -> DataFrame:
    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        # Cast to common types, since equal keys of different types (e.g. int and bigint) hash differently.
        cast_keys = (col(key).try_cast(dtype) for key, dtype in df.select(*keys).dtypes)
        hashed_df = input_df.withColumn("key_hash", xxhash64(*cast_keys))
        bucket_counts_df = hashed_df.join(broadcast(skewed_keys_df), "key_hash", "left")
        return bucket_counts_df.selectExpr("*", f"{salt_sql} AS salt").drop(
            "key_hash", "pieces"
        )

    # Salting by partition ID spreads even identical rows and, unlike a random salt, is deterministic
    # across task retries.
    salted_df = add_salt(df, "pmod(spark_partition_id(), coalesce(pieces, 1))")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(pieces, 1) - 1))")
    return salted_df.join(
        replicated_df.hint("shuffle_hash") if by_hash else replicated_df,
        [*keys, "salt"],
        how,
    ).drop("salt")
