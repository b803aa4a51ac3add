"""Distinct counts: exact bitmaps, HLL sketches, Bloom-filter counting and bucketed exact counts.

All of them aggregate in two levels so that a hot group is spread over many
tasks before its partial results meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap_sets(df: DataFrame, keys: list[str], ids: str) -> DataFrame:
    """Exact distinct sets of 64-bit ids as bitmaps, one row per key and id bucket.

    Columns: keys, ``bucket``, ``bitmap``. Sets for disjoint rows merge with
    ``bitmap_or_agg`` per bucket, so partial results combine exactly.
    """
    return (df.where(F.col(ids).isNotNull())
            .groupBy(*keys, F.bitmap_bucket_number(ids).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(ids)).alias("bitmap")))


def bitmap_count(sets: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct count per key from bitmap sets (merging sets of the same bucket first)."""
    merged = sets.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    return merged.groupBy(*keys).agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("n"))


def exact_distinct_bitmap(df: DataFrame, keys: list[str], ids: str) -> DataFrame:
    """Exact distinct count of 64-bit ids per key, through bitmap sets (column ``n``)."""
    return bitmap_count(bitmap_sets(df, keys, ids), keys)


def hll_sketches(df: DataFrame, keys: list[str], value: str, lg_k: int = 14) -> DataFrame:
    """Mergeable HLL sketches (2^lg_k registers) per key; values are hashed by the sketch."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def hll_estimate(sketches: DataFrame, keys: list[str], name: str = "estimate") -> DataFrame:
    """Estimate per key after merging every sketch of the key."""
    merged = sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select(*keys, F.hll_sketch_estimate("sketch").cast("bigint").alias(name))


def bloom_size(capacity: int, fpp: float) -> tuple[int, int]:
    """Bit count and hash count of a Bloom filter for ``capacity`` values at false-positive rate ``fpp``."""
    bits = int(-capacity * math.log(fpp) / (math.log(2) ** 2))
    hashes = max(1, round(bits / capacity * math.log(2)))
    return bits, hashes


def bloom_first_sightings(df: DataFrame, keys: list[str], value: str, capacity: int = 10_000_000, fpp: float = 0.03,
                          block_bits: int = 4096) -> DataFrame:
    """Count the values that a per-key Bloom filter had not seen, fed in ascending order (column ``n``).

    The filter is blocked: a value's bits all lie in one block, chosen by its hash.
    So each different value is shuffled once, to its block, and the blocks of a hot
    key are filled by many tasks. A value is new exactly when it is the first to set
    at least one of its bits, so the earliest value per bit is found and the
    different ones among these are counted, as a sequential filter would. It can
    only undercount: a value whose bits were all set by earlier ones is missed.
    """
    bits, hashes = bloom_size(capacity, fpp)
    block = F.pmod(F.xxhash64(F.col(value)), F.lit(-(-bits // block_bits)))
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, block.alias("_block")).agg(F.collect_set(value).alias("_values"))

    def bits_of(v: Column) -> Column:
        # Double hashing within the block; a second step that is odd reaches every bit.
        h = F.xxhash64(v, F.lit("bits"))
        start, step = F.pmod(h, F.lit(block_bits)), F.pmod(F.shiftright(h, 20), F.lit(block_bits // 2)) * 2 + 1
        return F.array(*[F.struct(F.pmod(start + i * step, F.lit(block_bits)).alias("bit"), v.alias("value")) for i in range(hashes)])

    def new(by_bit: Column) -> Column:
        first = F.filter(by_bit, lambda x, i: (i == 0) | (F.get(by_bit, i - 1)["bit"] != x["bit"]))
        return F.size(F.array_distinct(F.transform(first, lambda x: x["value"])))

    # A block is small, so it is worked out in its own row; the array of one keeps the sorted bits from being made anew.
    by_bit = F.array(F.array_sort(F.flatten(F.transform("_values", bits_of))))
    return values.select(*keys, F.transform(by_bit, new)[0].cast("bigint").alias("_n")).groupBy(*keys).agg(F.sum("_n").alias("n"))


def bucketed_distinct(df: DataFrame, keys: list[str], ids: Column, buckets: int = 1024) -> DataFrame:
    """Exact distinct count in two stages: per key and id bucket, then summed per key.

    Every id falls in exactly one bucket, so the bucket counts add up exactly,
    and a hot key is spread over ``buckets`` groups.
    """
    b = F.pmod(F.xxhash64(ids), F.lit(buckets))
    per = df.groupBy(*keys, b.alias("_b")).agg(F.count_distinct(ids).alias("_n"))
    return per.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("n"))


def salted_agg(df: DataFrame, keys: list[str], partial: dict[str, Column], salt_cols: list[str],
               salts: int = 64) -> DataFrame:
    """Two-stage aggregation with a salt, so a hot key is summed by many tasks first.

    Stage one groups by key and a salt taken from a hash of ``salt_cols``
    (deterministic, so a retried task computes the same partials); stage two
    sums the partials per key. ``partial`` maps names to additive aggregates.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
    first = df.groupBy(*keys, salt.alias("_salt")).agg(*[v.alias(n) for n, v in partial.items()])
    return first.groupBy(*keys).agg(*[F.sum(n).cast("bigint").alias(n) for n in partial])
