"""Reading a count changelog topic back: decode, classify, audit, materialize.

An update is a record with a non-null well-formed UTF-8 key (the word; the
empty key is the empty word) and an 8-byte value whose big-endian signed
integer is at least 1. A tombstone has a well-formed non-null key and a null
value. Anything else on the topic (text of other applications, truncated
values) is invalid and ignored by the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.functions.codec import LONG_BYTES, bytes_to_long
from textflow.functions.text import decode_text, is_utf8
from textflow.operators.ordered import DEFAULT_BLOCK, with_previous

# Quarantine reasons of changelog records, in the order they are checked.
OUTPUT_QUARANTINE_REASONS = ("null_key", "invalid_key", "wrong_length", "not_positive")


def decode_changelog(log: DataFrame) -> DataFrame:
    """Adds ``word`` (decoded key), ``count`` (any 8-byte value, else null) and
    ``kind``: update, tombstone or invalid."""
    key_ok = F.col("key").isNotNull() & is_utf8("key")
    count = bytes_to_long("value")
    kind = (
        F.when(key_ok & F.col("value").isNull(), F.lit("tombstone"))
        .when(key_ok & (count >= 1), F.lit("update"))
        .otherwise(F.lit("invalid"))
    )
    return log.withColumns({"word": decode_text("key"), "count": count, "kind": kind})


def changelog_quarantine(log: DataFrame) -> DataFrame:
    """Adds ``reason`` for records that are neither updates nor tombstones
    (null for those that are)."""
    length_ok = F.octet_length("value") == LONG_BYTES
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(~is_utf8("key"), F.lit("invalid_key"))
        .when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(~length_ok, F.lit("wrong_length"))
        .when(bytes_to_long("value") < 1, F.lit("not_positive"))
    )
    return log.withColumn("reason", reason)


def latest_in_partition(events: DataFrame) -> DataFrame:
    """Per (word, topic, partition): the offset, timestamp, count and deleted
    flag of the latest update or tombstone (greatest offset).

    Fixed-width ``max`` / ``max_by`` aggregates, so this runs as a hash
    aggregation with a partial step before the shuffle.
    """
    latest = F.col("offset")
    return events.groupBy("word", "topic", "partition").agg(
        F.max("offset").alias("offset"),
        F.max_by("timestamp", latest).alias("timestamp"),
        F.max_by("count", latest).alias("count"),
        F.max_by(F.col("kind") == "tombstone", latest).alias("deleted"),
    )


def compact_changelog(log: DataFrame) -> DataFrame:
    """The log without superseded updates and tombstones: per word and topic
    partition only the one with the greatest offset stays. Records that are
    neither belong to other applications and all stay.

    The latest offsets come from a partially aggregated table of one
    row per word and partition, and meet the records by their unique position,
    so a hot word is spread over all tasks.
    """
    decoded = decode_changelog(log)
    events = decoded.where("kind <> 'invalid'")
    latest = events.groupBy("topic", "partition", "word").agg(F.max("offset").alias("offset")).drop("word")
    newest = events.join(latest, ["topic", "partition", "offset"], "left_semi")
    return decoded.where("kind = 'invalid'").unionByName(newest).select(log.columns)


def latest_per_word(decoded: DataFrame) -> DataFrame:
    """The table the changelog describes: per word, its latest update or
    tombstone wins; words whose latest is a tombstone are absent.

    Within a topic partition the greater offset is later; across partitions
    the later timestamp, then the greater partition. The first step reduces
    the log to one row per word and partition; only that small table is
    compared across partitions.
    """
    events = decoded.where(F.col("kind").isin("update", "tombstone"))
    return resolve_partitions(latest_in_partition(events))


def resolve_partitions(per_partition: DataFrame) -> DataFrame:
    """From per-partition latest events to one row per word (see
    ``latest_per_word``)."""
    per_word = per_partition.groupBy("word").agg(
        F.max(
            F.struct("timestamp", "partition", "offset", "count", "deleted")
        ).alias("_w")
    )
    return per_word.where(~F.col("_w.deleted")).select(
        "word",
        F.col("_w.count").alias("count"),
        F.col("_w.partition").alias("partition"),
        F.col("_w.offset").alias("offset"),
    )


def count_regressions(decoded: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Updates whose count is not above the word's previous update in the same
    partition: ``repeat`` when equal, ``drop`` when lower."""
    updates = decoded.where(F.col("kind") == "update").select(
        "topic", "partition", "offset", "word", "count"
    )
    prev = with_previous(
        updates,
        by=["topic", "partition", "word"],
        order="offset",
        cols=["count"],
        block=block,
    )
    return (
        prev.where(F.col("count") <= F.col("prev_count"))
        .withColumn(
            "kind",
            F.when(F.col("count") == F.col("prev_count"), F.lit("repeat")).otherwise(
                F.lit("drop")
            ),
        )
        .withColumnRenamed("prev_count", "previous_count")
    )


def reconcile_counts(store: DataFrame, topic_counts: DataFrame) -> DataFrame:
    """Words whose stored count and topic count differ (an absent side is null)."""
    s = store.select("word", F.col("count").alias("store_count"))
    t = topic_counts.select("word", F.col("count").alias("topic_count"))
    return s.join(t, "word", "full_outer").where(
        ~F.col("store_count").eqNullSafe(F.col("topic_count"))
    )


# Keys that the word count can have written; the topic's other keys are not its own.
COUNTED_WORD = r"\A[a-z0-9_]*\z"


def count_corrections(log: DataFrame, exact: DataFrame) -> DataFrame:
    """(word, published_count, count) of each word whose latest count in the
    changelog ``log`` differs from ``exact`` (word, count); an absent or deleted
    word counts 0."""
    published = latest_per_word(decode_changelog(log).where(F.col("word").rlike(COUNTED_WORD)))
    both = reconcile_counts(published, exact)
    return both.select(
        "word",
        F.coalesce("store_count", F.lit(0)).cast("long").alias("published_count"),
        F.coalesce("topic_count", F.lit(0)).cast("long").alias("count"),
    )
