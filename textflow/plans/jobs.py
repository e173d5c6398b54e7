"""Batch jobs that write their results: stores, commit logs, record sinks.

Each job takes its inputs as DataFrames and its outputs as paths, so it runs
the same over parquet archives or bounded Kafka reads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.codec import long_to_bytes
from textflow.operators.changelog import changelog_quarantine
from textflow.operators.inspect import quarantine_reason
from textflow.operators.joins import join_small
from textflow.operators.offsets import group_positions, next_commits
from textflow.operators.store import changed_totals, merge_counts
from textflow.operators.words import count_words, decode_records, lowercase_words
from textflow.schemas import OFFSET_COMMITS, RECORD_ID
from textflow.session import checkpoint_root
from textflow.sources.sinks import (
    append_commits,
    committed_versions,
    count_update_records,
    discard,
    folder_exists,
    publish,
    read_companion,
    replace_table,
    stage,
    write_records,
)
from textflow.sources.topic import distinct_records


def word_counts(records: DataFrame, *, on_null: str = "skip") -> DataFrame:
    """Lower-case word counts over the distinct records of a topic."""
    recs = distinct_records(records.select(*RECORD_ID, "value"))
    return count_words(lowercase_words(decode_records(recs), on_null=on_null))


def write_count_updates(
    counts: DataFrame, path: str | None = None, *, kafka: dict[str, str] | None = None
) -> DataFrame:
    """Writes (word, count) as count-sink records; returns what was written."""
    out = count_update_records(counts)
    write_records(out if kafka is None else out.select("key", "value"), path, kafka=kafka)
    return out


def split_by_reason(flagged: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes rows with a null ``reason`` to ``clean_path`` and the others, with
    their reason, to ``quarantine_path``: every row lands in exactly one.

    Both folders must be new; the job refuses existing ones before it starts.
    The input is computed once: both tables come from one write, partitioned
    by an accepted flag, and are then renamed, without overwriting, to their
    own names.
    """
    spark = flagged.sparkSession
    for path in (clean_path, quarantine_path):
        if folder_exists(spark, path):
            raise FileExistsError(f"{path} exists already; each run writes new tables")
    staged = f"{clean_path.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"
    (
        flagged.withColumn("accepted", F.col("reason").isNull())
        .write.mode("errorifexists")
        .partitionBy("accepted")
        .parquet(staged)
    )
    for flag, target in (("true", clean_path), ("false", quarantine_path)):
        part = f"{staged}/accepted={flag}"
        if not folder_exists(spark, part):  # no row of this kind: an empty table with the same columns
            part = stage(flagged.limit(0), target)
        if not publish(spark, part, target):
            raise FileExistsError(f"{target} was written by another run; this run's rows are in {staged}")
    discard(spark, staged)


def quarantine_records(records: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Splits the distinct records of a topic into clean ones and a quarantine
    of those the text jobs cannot take (null value, ill-formed value or key)."""
    split_by_reason(quarantine_reason(distinct_records(records)), clean_path, quarantine_path)


def quarantine_changelog(log: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Splits a count changelog into valid updates and tombstones, and a
    quarantine of the other records with the reason."""
    split_by_reason(changelog_quarantine(log), valid_path, quarantine_path)


def commit_log_end(
    records: DataFrame,
    group_id: str,
    commit_log: str,
    *,
    commit_time: dt.datetime | None = None,
) -> DataFrame:
    """Commits, per partition, the log end (greatest offset + 1) for a group."""
    positions = next_commits(records, group_id)
    now = commit_time or dt.datetime.now(dt.timezone.utc)
    time = time_after(_logged(records.sparkSession, commit_log), group_id, now)
    append_commits(positions, commit_log, commit_time=time)
    return positions


def merge_into_store(
    records: DataFrame, stored: DataFrame, store_path: str
) -> int:
    """Adds the word counts of all records to the stored totals and writes the
    merged table as the store's next version (readers see old or new).

    ``stored`` is a version of the store, or any table if the store is still
    empty. Fails with ``StoreChanged``, and writes nothing, if another job has
    published a version since that one: its counts would be lost."""
    read = version_read(stored, store_path)
    return replace_table(merge_counts(stored, word_counts(records)), store_path, after=read)


def version_read(stored: DataFrame, store_path: str) -> int:
    """The version of a store that the rows of ``stored`` are read from, by their
    files; -1 if they come from elsewhere."""
    folder = f"/{store_path.rstrip('/').rpartition('/')[2]}/version="
    versions = {int(file.rpartition(folder)[2].partition("/")[0]) for file in stored.inputFiles() if folder in file}
    return min(versions, default=-1)


def time_after(commits: DataFrame | None, group_id: str, now: dt.datetime) -> dt.datetime:
    """The time for a new commit of a group: now, or just after the group's
    newest commit if the clock is behind, so that the new one always counts."""
    if commits is None:
        return now
    newest = commits.where(F.col("group_id") == group_id).agg(F.unix_micros(F.max("commit_time"))).first()[0]
    if newest is None:
        return now
    now = now if now.tzinfo else now.astimezone()
    return max(now, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=newest + 1))


def _logged(spark: SparkSession, commit_log: str) -> DataFrame | None:
    return spark.read.schema(OFFSET_COMMITS).parquet(commit_log) if folder_exists(spark, commit_log) else None


# Name of the positions kept with each version of a count store.
STORE_POSITIONS = "positions"


def _positions(records: DataFrame, group_id: str, commit_time: dt.datetime) -> DataFrame:
    # Small (one row per partition); checkpointed so that the store and the
    # commit log get the very same rows.
    checkpoint_root(records.sparkSession)
    return (
        next_commits(records, group_id)
        .withColumn("commit_time", F.lit(commit_time).cast("timestamp"))
        .select([f.name for f in OFFSET_COMMITS.fields])
        .checkpoint()
    )


def stored_positions(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The commits kept with the current version of a count store, if any."""
    versions = committed_versions(spark, store_path)
    if not versions:
        return None
    return read_companion(spark, store_path, STORE_POSITIONS, versions[-1])


def rebuild_store(
    records: DataFrame,
    store_path: str,
    group_id: str,
    commit_log: str,
    *,
    commit_time: dt.datetime | None = None,
) -> int:
    """Recounts every record from the earliest offset, replaces the store as a
    whole, then commits the log end of every partition for the group.

    The positions are also kept with the new store version (see
    ``resume_count``)."""
    now = commit_time or dt.datetime.now(dt.timezone.utc)
    t = time_after(_logged(records.sparkSession, commit_log), group_id, now)
    positions = _positions(records, group_id, t)
    version = replace_table(
        word_counts(records), store_path, companions={STORE_POSITIONS: positions}
    )
    positions.write.mode("append").parquet(commit_log)
    return version


@dataclass
class ResumeResult:
    """What a resumed count wrote: the store version and its update rows."""

    version: int
    updates: DataFrame


def replayed_records(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """The distinct records a group reads when it restarts from its commits."""
    spark = records.sparkSession
    groups = spark.createDataFrame([(group_id,)], "group_id string")
    positions = group_positions(commits, records, groups).select(
        "topic", "partition", "start_offset"
    )
    # Copies of a record share its offset, so the position filter may run
    # before de-duplication; only replayed rows are shuffled.
    joined = join_small(records, positions, ["topic", "partition"])
    replayed = joined.where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    ).drop("start_offset")
    return distinct_records(replayed)


def resume_count(
    records: DataFrame,
    commits: DataFrame,
    stored: DataFrame,
    group_id: str,
    store_path: str,
    commit_log: str,
    *,
    updates_path: str | None = None,
    kafka: dict[str, str] | None = None,
    commit_time: dt.datetime | None = None,
) -> ResumeResult:
    """Restarts a counting group: counts the records after its committed
    positions, writes the merged store as a new version, sends an update per
    changed word, and commits the log end for the group.

    The new positions are written with the store version, in the same
    version folder set, before the version is published; the commit log then
    gets the same rows. The group's position is the newest of the commit log
    and the positions kept with the current store version, so a crash after
    the store is written but before the commit log is appended does not count
    those records again, and a later reset in the commit log still wins. A
    second run on the new commits finds no records and leaves the totals
    unchanged. ``stored`` is a version of the store, or any table if the store is
    still empty; if another job has published a version since, nothing is written
    (``StoreChanged``). ``records`` must be a fixed snapshot (a file listing, or Kafka
    with explicit ending offsets), as it is read more than once.
    """
    spark = records.sparkSession
    read = version_read(stored, store_path)
    kept = stored_positions(spark, store_path)
    if kept is not None:
        commits = commits.select(kept.columns).unionByName(kept)
    t = time_after(commits, group_id, commit_time or dt.datetime.now(dt.timezone.utc))
    checkpoint_root(spark)
    # The new counts feed both the store and the updates: compute them once.
    new = word_counts(replayed_records(records, commits, group_id)).checkpoint()
    positions = _positions(records, group_id, t)
    version = replace_table(
        merge_counts(stored, new), store_path, companions={STORE_POSITIONS: positions}, after=read
    )
    updates = changed_totals(stored, new).withColumn("value", long_to_bytes("count"))
    if updates_path is not None or kafka is not None:
        write_count_updates(updates.select("word", "count"), updates_path, kafka=kafka)
    positions.write.mode("append").parquet(commit_log)
    return ResumeResult(version, updates)
