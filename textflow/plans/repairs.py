"""Batch jobs that mend topics: erase keys, correct counts, restore a log.

A count goes out as an update with its 8-byte total, and as a delete (a null
value) when it is 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.functions.codec import long_to_bytes
from textflow.functions.text import encode_text
from textflow.operators.changelog import count_corrections
from textflow.operators.joins import join_small
from textflow.operators.offsets import log_end_offsets, moved_commits
from textflow.operators.ordered import with_running_count
from textflow.operators.words import decode_records, lowercase_words
from textflow.plans.jobs import version_read, word_counts
from textflow.schemas import ENVELOPE, RECORD_ID
from textflow.sources.sinks import append_commits, replace_table, write_records
from textflow.sources.topic import distinct_records

# Blocks of word hashes that number new records side by side.
_HASH_BLOCK = 1 << 48


def update_or_delete(count: Column | str) -> Column:
    """The value of a count record: 8 bytes, or null (a delete) for 0."""
    count = F.col(count) if isinstance(count, str) else count
    return F.when(count > 0, long_to_bytes(count))


def erased_words(records: DataFrame, keys: Iterable[str]) -> DataFrame:
    """(word, erased_count, count) of each word in the records with one of
    ``keys``: its occurrences there, and in all other records.

    Keys are compared byte by byte; a null key matches none.
    """
    wanted = [F.lit(bytearray(k.encode())) for k in keys]
    erased = F.coalesce(F.col("key").isin(wanted), F.lit(False)) if wanted else F.lit(False)
    flagged = distinct_records(records.select(*RECORD_ID, erased.alias("erased"), "value"))
    found = lowercase_words(decode_records(flagged), keep=["erased"])
    counts = found.groupBy("word").agg(
        F.count_if("erased").alias("erased_count"), F.count_if(~F.col("erased")).alias("count")
    )
    return counts.where("erased_count > 0")


def erase_keys(
    records: DataFrame,
    keys: Iterable[str],
    log_path: str,
    updates_path: str | None = None,
    *,
    kafka: dict[str, str] | None = None,
) -> int:
    """Erases every record with one of ``keys``, re-delivered copies included,
    and sends the new count of each word they held. Returns the log's version.

    The remaining records become the next version of the versioned log at
    ``log_path``, so readers see the old or the new log. Updates go out first: a
    run that died in between is simply repeated. If ``records`` are a version of
    that log and it has moved on since, it stays as it is (``StoreChanged``).
    Earlier versions keep the erased records until their folders are removed.
    """
    keys = list(keys)
    read = version_read(records, log_path)
    updates = erased_words(records, keys).withColumns({"key": encode_text("word"), "value": update_or_delete("count")})
    write_records(updates, updates_path, kafka=kafka)
    wanted = [F.lit(bytearray(k.encode())) for k in keys]
    kept = records.where(F.col("key").isNull() | ~F.col("key").isin(wanted)) if wanted else records
    return replace_table(kept, log_path, after=read)


def addressed_updates(updates: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """Gives (word, key, value) rows a place at the end of a stored topic.

    Words are dealt over the topic's partitions. Offsets go on without gaps, and
    the timestamp is later than any in the log, so these records win over all
    earlier ones. ``topic`` names the topic of an empty log.
    """
    last = log.agg(F.max("topic"), F.max("partition"), F.unix_micros(F.max("timestamp"))).first()
    name, partitions, newest = (last[0] or topic), (last[1] or 0) + 1, (last[2] or 0)
    word_hash = F.xxhash64("word")
    placed = updates.withColumns(
        {
            "topic": F.lit(name),
            "partition": F.pmod(word_hash, F.lit(partitions)).cast("int"),
            "_hash": F.shiftrightunsigned(word_hash, 1),
        }
    )
    numbered = with_running_count(
        placed, by=["topic", "partition"], major=[], order="_hash", minor=["word"], out_col="_n", block=_HASH_BLOCK
    )
    now = F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit(newest + 1000)))
    ends = join_small(numbered, log_end_offsets(log), ["topic", "partition"], "left")
    return ends.withColumns(
        {
            "offset": F.coalesce("log_end_offset", F.lit(0)) + F.col("_n") - 1,
            "timestamp": now,
            "timestampType": F.lit(0),
        }
    ).drop("_hash", "_n", "log_end_offset")


def correct_counts(
    records: DataFrame,
    log: DataFrame,
    updates_path: str | None = None,
    *,
    kafka: dict[str, str] | None = None,
    topic: str = "word-counts",
) -> None:
    """Recounts the input topic and appends the exact total of every word whose
    count in the output topic ``log`` is wrong.

    In a folder the new records carry ``word``, ``published_count`` and ``count``
    beside the envelope. A second run over the log with them finds nothing.
    """
    wrong = count_corrections(log, word_counts(records))
    updates = wrong.withColumns({"key": encode_text("word"), "value": update_or_delete("count")})
    write_records(updates if kafka is not None else addressed_updates(updates, log, topic), updates_path, kafka=kafka)


def renumbered_records(records: DataFrame) -> DataFrame:
    """Each record once, with offsets 0, 1, 2, ... in each topic partition, in
    the order of the old ones, which stay as ``old_offset``."""
    once = distinct_records(records).withColumnRenamed("offset", "old_offset")
    numbered = with_running_count(
        once, by=["topic", "partition"], major=[], order="old_offset", minor=[], out_col="offset"
    )
    return numbered.withColumn("offset", F.col("offset") - 1).select(*ENVELOPE.fieldNames(), "old_offset")


def restore_topic(
    records: DataFrame,
    commits: DataFrame,
    log_path: str,
    commit_log: str,
    *,
    commit_time: dt.datetime | None = None,
) -> None:
    """Writes a saved topic to a new log whose offsets start at 0, and commits
    for each consumer group the place of the record it would have read next.

    Each file holds a range of offsets in order, so a large partition becomes
    many files. ``log_path`` must be new.
    """
    order = ["topic", "partition", "offset"]
    ranged = renumbered_records(records).repartitionByRange(*order).sortWithinPartitions(*order)
    write_records(ranged, log_path, mode="errorifexists")
    restored = records.sparkSession.read.parquet(log_path)
    append_commits(moved_commits(commits, restored), commit_log, commit_time=commit_time)
