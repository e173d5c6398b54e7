"""Joining a large table with a small one whose size is checked first, and
finding the rows of a large table that a join can match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a side is broadcast to every task (a few tens of MB).
MAX_BROADCAST_ROWS = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    *,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Joins ``big`` with ``small``, broadcasting ``small`` when it is proven
    to hold at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of ``small``, which is
    meant to be an aggregated table (groups x partitions, positions). Beyond
    the bound the join is a shuffle join; adaptive execution then splits
    skewed partitions, so a hot key does not land in one task.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


# Bits of the largest set of marks that is broadcast (32 MB).
MAX_MARKS = 1 << 28


def may_match(big: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Adds ``listed`` to ``big``: true where ``column`` is among ``keys`` (a table
    with that column), and for a few other rows; never null.

    Each key marks one bit, and the marks are broadcast. So the rows without a match
    need not be moved for a join. ``keys`` is read twice."""
    places = min(MAX_MARKS, 1 << (16 * keys.count() + (1 << 15)).bit_length())
    place = F.pmod(F.xxhash64(column), F.lit(places)) + 1
    numbered = keys.where(F.col(column).isNotNull()).select(place.alias("_place"))
    marks = (
        numbered.select(F.expr("bitmap_bucket_number(_place)").alias("_part"), F.expr("bitmap_bit_position(_place)").alias("_bit"))
        .repartition("_part")
        .groupBy("_part")
        .agg(F.expr("bitmap_construct_agg(_bit)").alias("_marks"))
    )
    byte = "cast(conv(hex(substring(_marks, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)"
    listed = F.expr(f"coalesce((shiftright({byte}, cast(_bit % 8 as int)) & 1) = 1, false)")
    sought = big.withColumn("_place", F.when(F.col(column).isNotNull(), place)).withColumns(
        {"_part": F.expr("bitmap_bucket_number(_place)"), "_bit": F.expr("bitmap_bit_position(_place)")}
    )
    return sought.join(F.broadcast(marks), "_part", "left").select(*big.columns, listed.alias("listed"))
