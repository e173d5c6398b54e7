"""Combining word-count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: one row per word of either table, count = stored + new (an
    absent side counts 0). Words not in ``new`` keep their stored count."""
    s = stored.select("word", F.col("count").alias("_old"))
    n = new.select("word", F.col("count").alias("_new"))
    return s.join(n, "word", "full_outer").select(
        "word",
        (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0)))
        .cast("long")
        .alias("count"),
    )


def changed_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The updates a resumed count sends: each word of ``new`` with its new
    total (stored count, 0 if absent, plus the new occurrences)."""
    s = stored.select("word", F.col("count").alias("_old"))
    return new.join(s, "word", "left").select(
        "word",
        (F.coalesce("_old", F.lit(0)) + F.col("count")).cast("long").alias("count"),
    )
