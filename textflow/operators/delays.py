"""How long records wait until a consumer group has processed them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textflow.operators.joins import join_small
from textflow.operators.offsets import group_positions
from textflow.operators.ordered import with_running_max_before
from textflow.schemas import RECORD_ID
from textflow.session import scratch_path
from textflow.sources.topic import distinct_records

_GROUP = ["group_id", "topic", "partition"]


def middle_values(df: DataFrame, by: Sequence[str], value: str, *, bits: int = 20) -> DataFrame:
    """Per group the two middle values of a BIGINT column, ``low`` and ``high``
    (the same one if their number is odd); their mean is the exact median.

    No group is gathered. Counts per range of 2**bits values tell which ranges
    hold the middle, and only these are counted value by value. Nulls and
    groups without a value are left out.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    rows = rows.withColumn("_range", F.shiftright("_v", bits))
    in_order = Window.partitionBy(*by).orderBy("_range")
    counts = (
        rows.groupBy(*by, "_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(in_order) - F.col("_n"))
        .withColumn("_all", F.sum("_n").over(Window.partitionBy(*by)))
    )
    # Places of the middle values, from 1.
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    holds = ((F.col("_before") < low) & (low <= F.col("_before") + F.col("_n"))) | (
        (F.col("_before") < high) & (high <= F.col("_before") + F.col("_n"))
    )
    ranges = counts.where(holds).drop("_n")
    in_range = Window.partitionBy(*by, "_range").orderBy("_v")
    single = (
        join_small(rows, ranges, [*by, "_range"])
        .groupBy(*by, "_range", "_v", "_before", "_all")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.col("_before") + F.sum("_n").over(in_range) - F.col("_n"))
    )
    return single.where(holds).groupBy(*by).agg(F.min("_v").alias("low"), F.max("_v").alias("high"))


def processing_delays(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and topic partition: ``records``, ``processed_records``, and the
    median and greatest delay of the processed ones in seconds.

    A commit covers the records below its offset; one beyond the log end covers
    none. A record is processed at the earliest commit that covers it, whatever
    rewinds follow. Its delay is that time minus its timestamp.

    Commits and records go through one order per group and partition, from the
    greatest offset down, where each record takes the earliest commit before it.
    Blocks keep a large partition out of a single task.
    """
    positions = group_positions(commits, records).select(*_GROUP, "log_end_offset")
    ids = distinct_records(records.select(*RECORD_ID, "timestamp"))
    end = F.col("log_end_offset")
    # A commit of offset c lies just before the record with offset c - 1.
    waiting = join_small(ids, positions, ["topic", "partition"]).select(
        *_GROUP, (2 * (end - F.col("offset"))).alias("order"), F.unix_micros("timestamp").alias("sent"), F.lit(None).cast("long").alias("earlier")
    )
    covering = (
        join_small(commits.select(*_GROUP, "committed_offset", "commit_time").distinct(), positions, _GROUP)
        .where(F.col("committed_offset") <= end)
        .select(
            *_GROUP,
            (2 * (end - F.col("committed_offset")) + 1).alias("order"),
            F.lit(None).cast("long").alias("sent"),
            (-F.unix_micros("commit_time")).alias("earlier"),
        )
    )
    matched = with_running_max_before(waiting.unionAll(covering), _GROUP, "order", "earlier", "processed")
    path = scratch_path(records.sparkSession, "delays")
    matched.where("sent IS NOT NULL").select(*_GROUP, (-F.col("processed") - F.col("sent")).alias("delay")).write.parquet(path)
    delays = records.sparkSession.read.parquet(path)
    totals = delays.groupBy(*_GROUP).agg(
        F.count(F.lit(1)).alias("records"), F.count("delay").alias("processed_records"), F.max("delay").alias("_max")
    )
    return totals.join(middle_values(delays, _GROUP, "delay"), _GROUP, "left").select(
        *_GROUP,
        "records",
        "processed_records",
        ((F.col("low") + F.col("high")) / F.lit(2e6)).alias("median_delay"),
        (F.col("_max") / F.lit(1e6)).alias("max_delay"),
    )
