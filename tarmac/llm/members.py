"""Telling apart the few rows of a large table whose ids are listed, before rows are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map of listed ids, which is sent to every executor (4 MB at most).
BITS = 1 << 25


def _bit(value: str) -> Column:
    return F.pmod(F.xxhash64(F.col(value).cast("long")), F.lit(BITS))


def split_by_listing(rows: DataFrame, id_col: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ids may be in the only column of ``listed``, and those whose ids certainly are not.

    Every listed row is in the first part, with a few others whose hashes meet a listed one. An
    exact join then moves this part alone, not the whole table.
    """
    bit = _bit(listed.columns[0])
    maps = (listed.groupBy(F.bitmap_bucket_number(bit).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")))
    place = F.bitmap_bit_position(_bit(id_col))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0, F.lit(False))
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(_bit(id_col))).join(F.broadcast(maps), "_bucket", "left")
    return found.where(marked).select(rows.columns), found.where(~marked).select(rows.columns)
