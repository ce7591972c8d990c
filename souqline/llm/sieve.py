"""Keep rows out of a shuffle when their id is surely not wanted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the filter, at most 8 MB in all.
SIEVE_BITS = 1 << 26


def may_be_wanted(rows: DataFrame, wanted: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: false where ``key`` surely does not occur in ``wanted``.

    The wanted keys become a bitmap of ``SIEVE_BITS`` bits, so what is broadcast
    has a fixed size.  Keys that share a bit are marked as well; the join that
    follows sorts them out.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(SIEVE_BITS))
    bits = (wanted.select(slot.alias("_slot"))
            .groupBy(F.bitmap_bucket_number("_slot").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(slot))
            .join(F.broadcast(bits), "_bucket", "left")
            .withColumn(name, F.coalesce(F.floor(byte / F.pow(F.lit(2), at % 8)).cast("int") % 2 == 1, F.lit(False)))
            .drop("_bucket", "_bits"))


def packed(documents: DataFrame) -> DataFrame:
    """All columns in one, ``document``, beside which helper columns may have any name."""
    return documents.select(F.expr("struct(*)").alias("document"))


def sieve(rows: DataFrame, wanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``rows`` whose ``key`` may occur in ``wanted``; never loses one that does."""
    return may_be_wanted(rows, wanted, key, "_wanted").filter("_wanted").drop("_wanted")
