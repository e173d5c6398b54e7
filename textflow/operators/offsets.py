"""Consumer-group positions: current commits, rewinds, lag and replay.

A group's position in a topic partition is its commit with the latest
``commit_time`` (ties: the larger offset). A position above the log end is out
of range and resets to the earliest offset, as does a missing commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textflow.operators.joins import join_small
from textflow.schemas import RECORD_ID
from textflow.session import checkpoint_root
from textflow.sources.topic import distinct_records

_POSITION_KEY = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """One row per (group_id, topic, partition): the current commit."""
    latest = commits.groupBy(*_POSITION_KEY).agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("_c")
    )
    return latest.select(
        *_POSITION_KEY,
        F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.commit_time").alias("commit_time"),
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, with the offset before.

    Identical commit rows count once; commits are ordered by time, then offset.
    """
    w = Window.partitionBy(*_POSITION_KEY).orderBy("commit_time", "committed_offset")
    return (
        commits.select(*_POSITION_KEY, "commit_time", "committed_offset")
        .distinct()
        .withColumn("previous_offset", F.lag("committed_offset").over(w))
        .where(F.col("committed_offset") < F.col("previous_offset"))
    )


def log_end_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: the greatest offset + 1 (the next offset to write)."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end_offset")
    )


def next_commits(records: DataFrame, group_id: str) -> DataFrame:
    """The positions a group commits after reading every record."""
    return log_end_offsets(records).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.col("log_end_offset").alias("committed_offset"),
    )


def group_positions(
    commits: DataFrame, records: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Per group and per topic partition of the records: the committed offset
    (null if none), the log end, whether the commit is out of range, and
    ``start_offset``, where reading resumes (null: from the earliest).

    ``groups`` (one column, group_id) defaults to every group in ``commits``.
    Every group gets a row for every partition, so the pairs come from a
    product of the group list with the partition list; both are small
    aggregated tables, not record-level data.

    The result is checkpointed: it is small, and the size check and the joins
    that use it then read it instead of scanning the topic's offsets again.
    """
    if groups is None:
        groups = commits.select("group_id").distinct()
    ends = log_end_offsets(records)
    current = latest_commits(commits).select(*_POSITION_KEY, "committed_offset")
    pairs = groups.crossJoin(ends)
    pos = pairs.join(current, _POSITION_KEY, "left")
    out_of_range = F.coalesce(
        F.col("committed_offset") > F.col("log_end_offset"), F.lit(False)
    )
    checkpoint_root(records.sparkSession)
    return pos.withColumns(
        {
            "out_of_range": out_of_range,
            "start_offset": F.when(~out_of_range, F.col("committed_offset")),
        }
    ).checkpoint()


def replay_records(
    positions: DataFrame, records: DataFrame
) -> DataFrame:
    """(group_id, topic, partition, offset) of each record a group reads on
    restart: offsets at or above its start, all of them when it has none.

    The positions table (groups x partitions) is broadcast when its size is
    within the bound, so a large topic partition is never gathered in one task.
    """
    keys = distinct_records(records.select(*RECORD_ID))
    pos = positions.select(*_POSITION_KEY, "start_offset")
    joined = join_small(keys, pos, ["topic", "partition"])
    return joined.where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    ).select(*_POSITION_KEY, "offset")


def pending_records(
    positions: DataFrame, records: DataFrame, *, block: int = 1 << 16
) -> DataFrame:
    """(group_id, topic, partition, pending_records): distinct records at or
    above each position's start (all of the partition when it has none).

    The records are counted once into a histogram of offset blocks. A group's
    count is the sum of the blocks above its start, plus the records of the
    one block that holds the start, compared offset by offset. The work grows
    with records plus groups x blocks, not with groups x records.
    """
    # Record ids are never null; saying so once keeps both uses of ``keys``
    # identical, so they share one shuffle.
    ids = records.select(*RECORD_ID).withColumn("_block", F.expr(f"offset div {int(block)}"))
    present = F.lit(True)
    for c in [*RECORD_ID, "_block"]:
        present = present & F.col(c).isNotNull()
    keys = distinct_records(ids.where(present))
    hist = keys.groupBy("topic", "partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    pos = positions.select(
        *_POSITION_KEY,
        "start_offset",
        F.expr(f"start_offset div {int(block)}").alias("_start_block"),
    )
    above = (
        join_small(hist, pos, ["topic", "partition"])
        .where(F.col("_start_block").isNull() | (F.col("_block") > F.col("_start_block")))
        .groupBy(*_POSITION_KEY)
        .agg(F.sum("_n").alias("_above"))
    )
    starts = pos.where(F.col("start_offset").isNotNull()).withColumnRenamed(
        "_start_block", "_block"
    )
    boundary = (
        join_small(keys, starts, ["topic", "partition", "_block"])
        .where(F.col("offset") >= F.col("start_offset"))
        .groupBy(*_POSITION_KEY)
        .agg(F.count(F.lit(1)).alias("_within"))
    )
    return (
        positions.select(*_POSITION_KEY)
        .join(above, _POSITION_KEY, "left")
        .join(boundary, _POSITION_KEY, "left")
        .select(
            *_POSITION_KEY,
            (F.coalesce("_above", F.lit(0)) + F.coalesce("_within", F.lit(0)))
            .cast("long")
            .alias("pending_records"),
        )
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and topic partition: committed offset, log end, records still
    to read and whether the commit is out of range."""
    positions = group_positions(commits, records)
    pending = pending_records(positions, records)
    return positions.join(pending, _POSITION_KEY, "left").select(
        *_POSITION_KEY,
        "committed_offset",
        "log_end_offset",
        F.coalesce("pending_records", F.lit(0)).cast("long").alias("pending_records"),
        "out_of_range",
    )


def group_summary(commits: DataFrame, records: DataFrame) -> DataFrame:
    """One row per consumer group: how many partitions it has committed, how
    many of those commits are out of range, how many records it still has to
    read in all, and when it last committed (a stopped group stands out)."""
    lag = consumer_lag(commits, records)
    last = commits.groupBy("group_id").agg(F.max("commit_time").alias("last_commit_time"))
    per_group = lag.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.count("committed_offset").alias("committed_partitions"),
        F.count(F.when(F.col("out_of_range"), True)).alias("out_of_range_partitions"),
        F.sum("pending_records").cast("long").alias("pending_records"),
    )
    return per_group.join(last, "group_id", "left")


def moved_commits(commits: DataFrame, restored: DataFrame) -> DataFrame:
    """The current position of each group in a renumbered log: (group_id, topic,
    partition, committed_offset).

    ``restored`` holds each record with its ``offset``, gapless from 0, and its
    ``old_offset``. A group gets the number of records below its old position, so
    it next reads the same record. A position out of range becomes 0.
    """
    old = restored.select("topic", "partition", F.col("old_offset").alias("offset"))
    current = latest_commits(commits).select(*_POSITION_KEY)
    left = pending_records(group_positions(commits, old), old)
    # A group without a valid position has all records before it.
    return (
        current.join(left, _POSITION_KEY, "left")
        .join(log_end_offsets(restored), ["topic", "partition"], "left")
        .select(*_POSITION_KEY, F.coalesce(F.col("log_end_offset") - F.col("pending_records"), F.lit(0)).alias("committed_offset"))
    )
