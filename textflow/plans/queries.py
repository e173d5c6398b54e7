"""Ready-made batch queries over a folder of topic archives and tables.

Each function takes a session and a folder holding ``text_log.parquet`` (the
input topic), ``offset_commits.parquet`` (the commit log of consumer groups),
``output_log.parquet`` (the shared output topic) and ``count_store.parquet``
(a snapshot of the word-count store), and returns a DataFrame. Queries whose
job writes (sinks, stores, commits) run the job into a new folder under the
session's checkpoint root and return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textflow.functions.text import encode_text
from textflow.operators import changelog as changelog_ops
from textflow.operators import delays, inspect, offsets, sketches, vocabulary, words
from textflow.plans import jobs, repairs
from textflow.schemas import ENVELOPE, RECORD_ID
from textflow.session import scratch_path
from textflow.sources.sinks import read_table, replace_table
from textflow.sources.topic import (
    distinct_records,
    read_count_table,
    read_offset_commits,
    read_records,
)

# The counting group whose store snapshot and commits the store queries use.
COUNTING_GROUP = "counter-v2"


def text_log(spark: SparkSession, folder: str) -> DataFrame:
    """The input topic's archive, every row as delivered (copies included)."""
    return read_records(spark, f"{folder}/text_log.parquet")


def output_log(spark: SparkSession, folder: str) -> DataFrame:
    """The shared output topic: count updates and other applications' text."""
    return read_records(spark, f"{folder}/output_log.parquet")


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The log of consumer groups' committed positions."""
    return read_offset_commits(spark, f"{folder}/offset_commits.parquet")


def count_store(spark: SparkSession, folder: str) -> DataFrame:
    """A snapshot of the counting group's word-count store."""
    return read_count_table(spark, f"{folder}/count_store.parquet")


def _decoded(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    recs = distinct_records(text_log(spark, folder).select(*RECORD_ID, *cols))
    return words.decode_records(recs)


def _lower_words(spark: SparkSession, folder: str, with_key: bool = False, dealt: bool = False) -> DataFrame:
    cols = ("key", "value") if with_key else ("value",)
    decoded = _decoded(spark, folder, *cols)
    return words.lowercase_words(words.deal_records(decoded) if dealt else decoded)


# --- reading and decoding records -------------------------------------------


def read_text_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each record once, all seven envelope columns unchanged."""
    return distinct_records(text_log(spark, folder)).select(
        [f.name for f in ENVELOPE.fields]
    )


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value of each record decoded as UTF-8."""
    return _decoded(spark, folder, "key", "value").select(
        "partition", "offset", "key", "value"
    )


def encode_text_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records encoded again for a text sink, appended to a folder."""
    out = _decoded(spark, folder, "key", "value").select(
        "partition", "offset", encode_text("key").alias("key"), encode_text("value").alias("value")
    )
    sink = scratch_path(spark, "text-sink")
    jobs.write_records(out, sink)
    return spark.read.parquet(sink)


def prefix_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with the fixed prefix before its value."""
    return words.prefix_records(_decoded(spark, folder, "key", "value")).select(
        "partition", "offset", "key", "value"
    )


# --- words -------------------------------------------------------------------


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of each value, case kept."""
    return words.split_words(_decoded(spark, folder, "key", "value")).select(
        "partition", "offset", "pos", "key", "word"
    )


def lowercase_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of each lower-cased value."""
    return _lower_words(spark, folder, with_key=True).select(
        "partition", "offset", "pos", "key", "word"
    )


def rekey_by_word(spark: SparkSession, folder: str) -> DataFrame:
    """Each lower-case word occurrence keyed by the word."""
    return words.rekey_by_word(_lower_words(spark, folder)).select(
        "partition", "offset", "pos", "key", "value"
    )


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-case word over the whole topic."""
    return words.count_words(_lower_words(spark, folder))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, the words used notably more than in the week before."""
    decoded = _decoded(spark, folder, "value", "timestamp")
    return vocabulary.trending_words(words.lowercase_words(decoded, keep=["timestamp"]))


def broken_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the word count cuts apart or loses, and what it counts."""
    return vocabulary.broken_words(_decoded(spark, folder, "value"))


def phrase_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring words that occur together more often than by chance."""
    return vocabulary.phrase_candidates(_decoded(spark, folder, "value"))


def likely_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    """Words one edit away from a far more frequent word, with that word."""
    return vocabulary.likely_misspellings(_decoded(spark, folder, "value"))


def word_count_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-case word in each topic partition."""
    return words.count_words(_lower_words(spark, folder), "topic", "partition")


def distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size and word total."""
    return words.vocabulary(word_count(spark, folder))


def count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """One update per occurrence carrying the word's running total."""
    return words.count_changelog(_lower_words(spark, folder, dealt=True)).select(
        "partition", "offset", "pos", "word", "count"
    )


def trace_words(spark: SparkSession, folder: str) -> DataFrame:
    """The trace line of each word entering the count."""
    return words.trace_words(_lower_words(spark, folder, with_key=True)).select(
        "partition", "offset", "pos", "line"
    )


def trace_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The trace line of each update of the finest changelog."""
    changelog = words.count_changelog(_lower_words(spark, folder, dealt=True))
    return words.trace_updates(changelog).select("partition", "offset", "pos", "line")


def encode_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word totals as count-sink records, written to a count sink folder."""
    sink = scratch_path(spark, "count-sink")
    jobs.write_count_updates(word_count(spark, folder), sink)
    return spark.read.parquet(sink).select("word", "key", "value")


def records_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records per decoded key (null keys not counted)."""
    return words.count_by_key(_decoded(spark, folder, "key"))


# --- approximate word statistics --------------------------------------------


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog).

    Copies of a record hold the same words, so the set of words needs no
    de-duplication of records: each task sketches its rows as they are read
    and only the small sketches are merged.
    """
    all_rows = text_log(spark, folder).select("value")
    return sketches.approx_distinct_words(
        words.lowercase_words(words.decode_records(all_rows))
    )


def approx_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count-Min estimates of every word's count."""
    occurrences = _lower_words(spark, folder).select("word")
    sketch = sketches.count_min_sketch(occurrences)
    vocabulary = occurrences.distinct()
    return sketches.estimate_counts(sketch, vocabulary)


def approx_heavy_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of at least 0.1% of all occurrences (Misra-Gries, error 0.01%)."""
    return sketches.heavy_words(
        _lower_words(spark, folder).select("word"), share=1e-3, error=1e-4
    )


# --- checks of the input topic ----------------------------------------------


def null_value_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a null value."""
    return inspect.null_value_records(text_log(spark, folder)).select(
        "partition", "offset", "key", "timestamp"
    )


def malformed_text_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose key or value is not well-formed UTF-8."""
    return inspect.malformed_records(text_log(spark, folder)).select(
        "partition", "offset", "bad_key", "bad_value"
    )


def quarantine_text_log(spark: SparkSession, folder: str) -> DataFrame:
    """Writes clean and quarantined records to two tables; returns the quarantine."""
    base = scratch_path(spark, "text-log-quarantine")
    jobs.quarantine_records(text_log(spark, folder), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select(
        "partition", "offset", "key", "value", "reason"
    )


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids delivered more than once, with the number of copies."""
    return inspect.repeated_deliveries(text_log(spark, folder))


def producer_retry_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records repeating the previous record of their partition."""
    return inspect.producer_retries(text_log(spark, folder)).select(
        "partition", "offset", "prev_offset"
    )


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets, gaps, times and late records per input partition."""
    return inspect.partition_offset_ranges(text_log(spark, folder))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records arriving out of time order, with how late they are."""
    return inspect.late_records(text_log(spark, folder)).select(
        "partition", "offset", "timestamp", "latest_before", "lateness_ms"
    )


# --- mending topics -----------------------------------------------------------


def erase_record_keys(spark: SparkSession, folder: str, keys: Sequence[str] = ("sess-00000000c0",)) -> DataFrame:
    """Erases the records of some keys from the stored log; returns the count
    updates and deletes sent for the words they held."""
    base = scratch_path(spark, "erased-keys")
    repairs.erase_keys(text_log(spark, folder), keys, f"{base}/log", f"{base}/updates")
    return spark.read.parquet(f"{base}/updates").select("word", "erased_count", "count", "value")


def repair_published_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recounts the input and appends a correction to the output topic for every
    word whose published count is wrong; returns the corrections."""
    sink = scratch_path(spark, "count-corrections")
    repairs.correct_counts(text_log(spark, folder), output_log(spark, folder), sink)
    return spark.read.parquet(sink).select("word", "published_count", "count", "value")


def restore_text_log(spark: SparkSession, folder: str) -> DataFrame:
    """The input topic written to a new log with offsets from 0, and every group's
    position moved along; returns the new log."""
    base = scratch_path(spark, "restored-log")
    repairs.restore_topic(text_log(spark, folder), offset_commits(spark, folder), f"{base}/log", f"{base}/commits")
    return spark.read.parquet(f"{base}/log")


# --- consumer positions -------------------------------------------------------


def latest_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Current commit of each group in each partition."""
    return offsets.latest_commits(offset_commits(spark, folder))


def offset_commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a position backwards."""
    return offsets.commit_rewinds(offset_commits(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Committed offset, log end and pending records per group and partition."""
    return offsets.consumer_lag(offset_commits(spark, folder), text_log(spark, folder))


def processing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How long records waited until each consumer group had committed them."""
    return delays.processing_delays(offset_commits(spark, folder), text_log(spark, folder))


def consumer_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group: committed and out-of-range partitions, records still
    to read and the last commit time."""
    return offsets.group_summary(offset_commits(spark, folder), text_log(spark, folder))


def records_to_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The records each group reads on restart."""
    positions = offsets.group_positions(
        offset_commits(spark, folder), text_log(spark, folder)
    )
    return offsets.replay_records(positions, text_log(spark, folder))


def next_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Log-end positions of the counting group, appended to a commit log."""
    commit_log = scratch_path(spark, "commit-log")
    jobs.commit_log_end(text_log(spark, folder), COUNTING_GROUP, commit_log)
    return spark.read.parquet(commit_log).select(
        "group_id", "topic", "partition", "committed_offset"
    )


# --- the output topic (count changelog) -------------------------------------


def decode_output_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each output record decoded and classified."""
    return changelog_ops.decode_changelog(output_log(spark, folder)).select(
        "partition", "offset", "word", "count", "kind"
    )


def output_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes valid and quarantined output records to two tables; returns the
    quarantine."""
    base = scratch_path(spark, "output-log-quarantine")
    jobs.quarantine_changelog(output_log(spark, folder), f"{base}/valid", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select(
        "partition", "offset", "key", "value", "reason"
    )


def _topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    return changelog_ops.latest_per_word(
        changelog_ops.decode_changelog(output_log(spark, folder))
    )


def changelog_latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The output topic materialized as the latest count per word."""
    return _topic_counts(spark, folder)


def compact_output_log(spark: SparkSession, folder: str) -> DataFrame:
    """The output topic without superseded updates, stored as a new version."""
    store = scratch_path(spark, "compacted-log")
    replace_table(changelog_ops.compact_changelog(output_log(spark, folder)), store)
    return read_table(spark, store)


def changelog_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that do not raise their word's total."""
    return changelog_ops.count_regressions(
        changelog_ops.decode_changelog(output_log(spark, folder))
    ).select("partition", "offset", "word", "previous_count", "count", "kind")


def store_changelog_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Words where the store snapshot and the output topic disagree."""
    return changelog_ops.reconcile_counts(
        count_store(spark, folder), _topic_counts(spark, folder)
    )


# --- the count store ------------------------------------------------------------


def merge_counts_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals plus the counts of all records, written as a new store."""
    store = scratch_path(spark, "count-store")
    jobs.merge_into_store(text_log(spark, folder), count_store(spark, folder), store)
    return read_table(spark, store)


def rebuild_count_store(spark: SparkSession, folder: str) -> DataFrame:
    """A recount of all records, replacing the store; commits the log end."""
    base = scratch_path(spark, "rebuild")
    jobs.rebuild_store(
        text_log(spark, folder), f"{base}/store", COUNTING_GROUP, f"{base}/commits"
    )
    return read_table(spark, f"{base}/store")


def _resume(spark: SparkSession, folder: str) -> tuple[jobs.ResumeResult, str]:
    base = scratch_path(spark, "resume")
    result = jobs.resume_count(
        text_log(spark, folder),
        offset_commits(spark, folder),
        count_store(spark, folder),
        COUNTING_GROUP,
        f"{base}/store",
        f"{base}/commits",
        updates_path=f"{base}/updates",
    )
    return result, base


def resume_counts_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the counting group resumes from its commits."""
    _, base = _resume(spark, folder)
    return read_table(spark, f"{base}/store")


def resume_update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The count updates the resumed counting group sends."""
    _, base = _resume(spark, folder)
    return spark.read.parquet(f"{base}/updates").select("word", "count", "value")
