"""A blocked Bloom filter as a small table, to pass over rows that no listed entry matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_BITS = 4  # set by each entry
MAX_BLOOM_BLOCKS = 1 << 17  # of 64 bits: bounds what is broadcast to a few megabytes


def _bloom_bits(columns: list[str]) -> Column:
    """An entry's bits within its block, each from 6 bits of a hash."""
    code = F.xxhash64(F.lit("bits"), *columns)
    bits = F.lit(0).cast("long")
    for i in range(BLOOM_BITS):
        place = F.shiftrightunsigned(code, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_blocks(entries: DataFrame, columns: list[str], count: int) -> DataFrame:
    """A blocked Bloom filter of ``entries`` by ``columns``: one row per 64-bit block.

    Sized for ``count`` entries up to ``MAX_BLOOM_BLOCKS``; beyond, it lets more through.
    """
    blocks = min(MAX_BLOOM_BLOCKS, max(64, count // 4))
    return entries.groupBy(
        F.pmod(F.xxhash64(*columns), F.lit(blocks)).alias("_block")).agg(F.bit_or(_bloom_bits(columns)).alias("_mask"))


def maybe_listed(rows: DataFrame, columns: list[str], bloom: DataFrame, count: int) -> DataFrame:
    """The ``rows`` whose ``columns`` may be entries of ``bloom``, built for ``count``; all that
    are entries stay, and few others."""
    blocks = min(MAX_BLOOM_BLOCKS, max(64, count // 4))
    asked = rows.withColumn("_block", F.pmod(F.xxhash64(*columns), F.lit(blocks)))
    bits = _bloom_bits(columns)
    return asked.join(F.broadcast(bloom), "_block").where(
        F.col("_mask").bitwiseAND(bits) == bits).select(rows.columns)
