"""Prefilter wide rows by key on the map side, so that only candidate matches are shuffled.

Key sets within Spark's broadcast threshold are joined directly. Larger sets use a Bloom filter,
stored as a table of 64-bit words. It has at most 2 ** 22 rows, so it can always be broadcast. The
false positive rate is under 1% for up to about 20 million keys. Beyond that the filter is less
selective, but final results remain exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from statmirror.functions.rowwise import with_pushdown_barrier
from statmirror.sources.task_sizes import bounded_tasks
from statmirror.sources.workspace import materialize

WORD_BITS = 22
_BITS_PER_KEY = 4


def _is_broadcastable(keys: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `keys` is within the broadcast threshold."""
    size_bytes = keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= keys.sparkSession._jconf.autoBroadcastJoinThreshold()


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    conditions = [col(name).eqNullSafe(col(f"_key_{name}")) for name in keys.columns]
    return df.join(
        keys.toDF(*(f"_key_{name}" for name in keys.columns)), conditions, how
    )


def _join_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    if _is_broadcastable(keys):
        return _join_on_keys(df, keys, how)
    key_hash = xxhash64(*keys.columns)
    word_index = shiftrightunsigned(key_hash, 64 - WORD_BITS)
    one, mask = lit(1).cast("bigint"), lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    bloom_filter_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter_df), might_contain, how)


def prefilter_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match `keys`, plus possible false positives.

    Matching is null-safe, and key columns must have the same types on both sides.
    """
    return _join_bloom_filter(df, keys, "left_semi")


def prefilter_non_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `prefilter_matches` excludes, none of which match `keys`."""
    return _join_bloom_filter(df, keys, "left_anti")


def prefilter_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus possible false positives.

    The input is scanned twice. Only key hashes are shuffled, once per task that contains them.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    duplicates_df = (
        df.groupBy(key_hash).count().filter(col("count") > 1).select("_hash")
    )
    with bounded_tasks(duplicates_df):
        duplicates_df = materialize(duplicates_df)
    return prefilter_matches(
        df.select("*", with_pushdown_barrier(key_hash)), duplicates_df
    ).drop("_hash")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join with `keys`, filtering out almost all non-matching rows before the shuffle."""
    return prefilter_matches(df, keys).join(keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join with `keys`, shuffling full rows only for Bloom filter false positives.

    As in a standard anti join, rows with a null key are retained.
    """
    if _is_broadcastable(keys):
        return df.join(keys, keys.columns, "left_anti")
    unmatched_df = prefilter_non_matches(df, keys)
    candidates_df = prefilter_matches(df.select(*keys.columns), keys).distinct()
    false_positives_df = materialize(
        candidates_df.join(keys, keys.columns, "left_anti")
    )
    if false_positives_df.isEmpty():
        return unmatched_df
    return unmatched_df.unionByName(
        _join_on_keys(
            prefilter_matches(df, false_positives_df), false_positives_df, "left_semi"
        )
    )
