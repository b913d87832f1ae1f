"""Join helpers for tables that are too large to shuffle in full or have skewed join keys.

The prefilters drop rows at scan time. They allow false positives but no false negatives, so the subsequent join
determines the exact matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import get_shuffle_partitions

# A prefilter holds at most about 2^22 64-bit values: 32 MB.
DEFAULT_FILTER_BITS = 22
# A Bloom filter has at most 2^21 64-bit blocks regardless of input size: 32 MB, or about 130 MB as a hash table.
BLOCK_BITS = 21
_NUM_HASHES = 3


def _broadcast_semi_join(
    df: DataFrame, keys_df: DataFrame, key_expr: Column
) -> DataFrame:
    distinct_keys = keys_df.select(key_expr.alias("_number")).distinct()
    return df.join(
        F.broadcast(distinct_keys), key_expr == F.col("_number"), "left_semi"
    )


def prefilter_by_id_range(
    df: DataFrame, keys_df: DataFrame, filter_bits: int = DEFAULT_FILTER_BITS
) -> DataFrame:
    """Keep rows whose ``id`` shares a range bucket with an id in ``keys_df``, which may be arbitrarily large.

    Ids increase over time, so a min/max filter lets Parquet skip old files. A single outlier can widen that
    range arbitrarily, so it is also split into a bounded number of buckets and only occupied buckets are kept.
    """
    min_id, max_id = keys_df.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return df.limit(0)
    bucket = F.shiftright("id", max(0, (max_id - min_id).bit_length() - filter_bits))
    return _broadcast_semi_join(
        df.filter(F.col("id").between(min_id, max_id)), keys_df, bucket
    )


def prefilter_by_key_hash(
    df: DataFrame,
    keys_df: DataFrame,
    join_key: str,
    filter_bits: int = DEFAULT_FILTER_BITS,
) -> DataFrame:
    """Keep rows whose ``join_key`` hash matches one in ``keys_df``, or all rows if it is too large to broadcast."""
    return (
        _broadcast_semi_join(df, keys_df, F.xxhash64(join_key))
        if keys_df.count() <= 2**filter_bits
        else df
    )


def _block_index(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - BLOCK_BITS)


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_NUM_HASHES)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b), (bit_mask(position) for position in positions)
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose ``join_key`` may occur in ``keys_df``, using a Bloom filter to avoid shuffling ``df``.

    The false positive rate climbs once ``keys_df`` exceeds a few tens of millions of distinct keys.
    """
    key_hash = F.xxhash64(join_key)
    blocks = keys_df.groupBy(_block_index(key_hash).alias("_block")).agg(
        F.bit_or(_bits(key_hash)).alias("_bits")
    )
    may_match = (_block_index(key_hash) == F.col("_block")) & (
        _bits(key_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(blocks), may_match, "semi")


def find_count_threshold(
    counts: DataFrame, capacity: int, row_size: Column | int = 1
) -> int:
    """Return a power-of-two threshold such that rows with ``c >= threshold`` fit in ``capacity``, or 0 if all fit."""
    histogram = (
        counts.groupBy(F.length(F.bin("c"))).agg(F.sum(F.lit(row_size))).collect()
    )
    total_size = 0
    for n_bits, bucket_size in sorted(histogram, reverse=True):
        total_size += bucket_size
        if total_size > capacity:
            return 2**n_bits
    return 0


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting ``join_key`` with a hash of the ``salt`` column to mitigate skew.

    Lookup rows are replicated only to the salt buckets that contain their key, so rare keys add little overhead.
    """
    salted = df.withColumn(
        "_piece",
        F.pmod(F.xxhash64(salt), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup = (
        salted.select(join_key, "_piece").distinct().join(lookup_df, join_key)
    )
    return salted.join(salted_lookup, [join_key, "_piece"], how).drop("_piece")
