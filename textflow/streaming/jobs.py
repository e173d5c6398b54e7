"""Structured Streaming jobs over a topic of text records.

Every job takes a streaming source DataFrame (``read_record_stream`` over
files, or ``read_kafka_stream``), a sink (a folder, or Kafka writer options),
a checkpoint folder and a trigger, and returns the started query. Progress
and state live in the checkpoint: a stopped job resumes where it stopped, and
a micro-batch replayed after a crash finds its output already written.

Re-delivered copies of a record (same topic, partition and offset) are
dropped with a state entry per record id, so results do not depend on how the
input is cut into micro-batches. That state grows with the topic; a source
that never delivers a record twice, such as Spark's Kafka source within one
query, can be read with ``dedupe=False`` and keeps no such state. Records with a null value cannot be split:
they are counted in the ``input`` observed metric of each micro-batch (see
``report_null_values``) and skipped, or stop the job with ``on_null="fail"``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from textflow.functions.codec import long_to_bytes
from textflow.functions.text import PREFIX, encode_text
from textflow.operators import changelog as changelog_ops
from textflow.operators.sketches import (
    DEFAULT_ERROR,
    counters_for_error,
    frequency_summary,
)
from textflow.operators.words import (
    count_words,
    decode_records,
    lowercase_words,
    prefix_records,
    split_words,
    trace_words,
    trace_updates,
)
from textflow.schemas import RECORD_ID
from textflow.session import ROCKSDB_CONF, ROCKSDB_PROVIDER
from textflow.sources.sinks import completed_batches, folder_exists, write_batch_once
from textflow.sources.topic import distinct_records
from textflow.streaming.state import read_changelog_entries

Trigger = dict[str, object]

# Names of the observed metrics of each micro-batch: its input records, and
# the lines the word trace wrote.
INPUT_METRICS = "input"
WORD_TRACE_METRICS = "word_trace"


@dataclass
class Sink:
    """Where a job writes: a folder (parquet) or a Kafka topic."""

    path: str | None = None
    kafka: dict[str, str] | None = None

    def __post_init__(self) -> None:
        if (self.path is None) == (self.kafka is None):
            raise ValueError("a sink is either a folder path or kafka options")


def _as_sink(sink: Sink | str) -> Sink:
    return sink if isinstance(sink, Sink) else Sink(path=sink)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB unless another store is configured.

    The state of a new checkpoint is created with the session's provider and
    stays with it on restart. ``ROCKSDB_CONF`` fills in what the session leaves open.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for key, value in ROCKSDB_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def _start_settings(spark: SparkSession, state_partitions: int | None):
    """Settings a new query captures when it starts: the number of state
    partitions is fixed by the first run of a checkpoint. The session's own
    value is restored once the query has started."""
    key = "spark.sql.shuffle.partitions"
    if state_partitions is None:
        yield
        return
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class NullValueReport(StreamingQueryListener):
    """Listens to the progress of the text jobs and reports micro-batches that
    held records with a null value (from the ``input`` observed metrics).

    Each report is logged as a warning and kept in ``reports`` as
    (query name or id, batch id, null values, records).
    """

    def __init__(self, logger: logging.Logger | None = None) -> None:
        self.logger = logger or logging.getLogger("textflow.streaming")
        self.reports: list[tuple[str, int, int, int]] = []

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        row = progress.observedMetrics.get(INPUT_METRICS)
        if row is None or not row["null_values"]:
            return
        name = progress.name or str(progress.id)
        report = (name, progress.batchId, int(row["null_values"]), int(row["records"]))
        self.reports.append(report)
        self.logger.warning(
            "query %s, micro-batch %d: %d of %d records have a null value and add no words",
            *report,
        )

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def report_null_values(spark: SparkSession, logger: logging.Logger | None = None) -> NullValueReport:
    """Registers a ``NullValueReport`` with the session's streams and returns it."""
    listener = NullValueReport(logger)
    spark.streams.addListener(listener)
    return listener


def _records(source: DataFrame, cols: list[str], dedupe: bool = True) -> DataFrame:
    recs = source.select(*RECORD_ID, *cols)
    if dedupe:
        recs = distinct_records(recs)
    if "value" not in cols:
        return recs
    return recs.observe(
        INPUT_METRICS,
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), True)).alias("null_values"),
    )


def _start_append(
    out: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger: Trigger | None,
    name: str,
    state_partitions: int | None,
) -> StreamingQuery:
    if sink.kafka is not None:
        out = out.select("key", "value")
    w = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    with _start_settings(out.sparkSession, state_partitions):
        if sink.kafka is not None:
            return w.format("kafka").options(**sink.kafka).start()
        return w.format("parquet").start(sink.path)


def prefix_stream(
    source: DataFrame,
    sink: Sink | str,
    checkpoint: str,
    trigger: Trigger | None = None,
    *,
    prefix: str = PREFIX,
    query_name: str = "",
    state_partitions: int | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """Appends each record with its key and the prefixed value, as UTF-8
    bytes; a folder sink also keeps the record's partition and offset."""
    spark = source.sparkSession
    use_rocksdb_state(spark)
    recs = decode_records(_records(source, ["key", "value"], dedupe))
    out = prefix_records(recs, prefix).select(
        "partition", "offset", encode_text("key").alias("key"), encode_text("value").alias("value")
    )
    return _start_append(
        out, _as_sink(sink), checkpoint, trigger, query_name, state_partitions
    )


def split_stream(
    source: DataFrame,
    sink: Sink | str,
    checkpoint: str,
    trigger: Trigger | None = None,
    *,
    on_null: str = "skip",
    query_name: str = "",
    state_partitions: int | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """Appends one record per word of each value (key, case, repeats and word
    order kept); a folder sink also keeps partition, offset and pos."""
    use_rocksdb_state(source.sparkSession)
    recs = decode_records(_records(source, ["key", "value"], dedupe))
    out = split_words(recs, on_null=on_null).select(
        "partition", "offset", "pos", encode_text("key").alias("key"), encode_text("word").alias("value")
    )
    return _start_append(
        out, _as_sink(sink), checkpoint, trigger, query_name, state_partitions
    )


def null_value_stream(
    source: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    *,
    query_name: str = "",
    state_partitions: int | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """Appends the records whose value is null (partition, offset, key bytes,
    timestamp): the report of what the splitting and counting jobs cannot
    split. Run it beside them on the same source; it keeps its own state."""
    use_rocksdb_state(source.sparkSession)
    recs = source.where(F.col("value").isNull())
    if dedupe:
        recs = distinct_records(recs)
    out = recs.select("topic", "partition", "offset", "key", "timestamp")
    return _start_append(
        out, Sink(path=sink), checkpoint, trigger, query_name, state_partitions
    )


def _word_rows(
    source: DataFrame, on_null: str, with_key: bool, dedupe: bool = True
) -> DataFrame:
    cols = ["key", "value"] if with_key else ["value"]
    return lowercase_words(decode_records(_records(source, cols, dedupe)), on_null=on_null)


def _update_writer(
    sink: Sink,
    trace_path: str | None,
) -> Callable[[DataFrame, int], None]:
    def write(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        try:
            if updates.isEmpty():
                return
            out = updates.select(
                F.lit(batch_id).cast("long").alias("batch_id"),
                "word",
                "count",
                encode_text("word").alias("key"),
                long_to_bytes("count").alias("value"),
            )
            if sink.kafka is not None:
                out.select("key", "value").write.format("kafka").options(**sink.kafka).save()
            else:
                # One folder per micro-batch, written once even if replayed.
                write_batch_once(out.drop("batch_id"), f"{sink.path}/batch_id={batch_id}")
            if trace_path is not None:
                write_batch_once(
                    trace_updates(updates).select("word", "count", "line"),
                    f"{trace_path}/batch_id={batch_id}",
                )
        finally:
            updates.unpersist()

    return write


def _start_word_count(
    source: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger: Trigger | None,
    on_null: str,
    query_name: str,
    update_trace: str | None,
    state_partitions: int | None,
    dedupe: bool,
) -> StreamingQuery:
    use_rocksdb_state(source.sparkSession)
    counts = count_words(_word_rows(source, on_null, with_key=False, dedupe=dedupe))
    w = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_update_writer(sink, update_trace))
    )
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    with _start_settings(source.sparkSession, state_partitions):
        return w.start()


def word_count_stream(
    source: DataFrame,
    sink: Sink | str,
    checkpoint: str,
    trigger: Trigger | None = None,
    *,
    on_null: str = "skip",
    query_name: str = "",
    state_partitions: int | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """Keeps an all-time count per lower-case word and emits, per micro-batch,
    each changed word with its new total as an 8-byte big-endian value.

    Totals are state of a streaming aggregation (nothing expires, no
    watermark: a late record still counts). A folder sink gets one
    ``batch_id=N`` folder of (word, count, key, value) per micro-batch that
    changed a count; a replayed micro-batch finds its folder complete. A
    Kafka sink gets (key, value) records, at least once.
    """
    return _start_word_count(
        source,
        _as_sink(sink),
        checkpoint,
        trigger,
        on_null,
        query_name,
        None,
        state_partitions,
        dedupe,
    )


@dataclass
class TracedCount:
    """The two queries of a traced word count."""

    counts: StreamingQuery
    word_trace: StreamingQuery

    def await_termination(self) -> None:
        self.counts.awaitTermination()
        self.word_trace.awaitTermination()

    def stop(self) -> None:
        self.counts.stop()
        self.word_trace.stop()


def traced_word_count_stream(
    source: DataFrame,
    sink: Sink | str,
    checkpoint: str,
    trigger: Trigger | None = None,
    *,
    word_trace: str,
    update_trace: str,
    on_null: str = "skip",
    state_partitions: int | None = None,
    dedupe: bool = True,
) -> TracedCount:
    """The streaming word count, plus a trace line per word entering the count
    (``Word: (KEY, WORD)``) and per update leaving it
    (``Outgoing record (WORD, TOTAL)``).

    The word trace is a second, stateless query with an exactly-once file sink
    (its checkpoint is ``checkpoint + "/word-trace"``); the update trace is
    written by the count query next to its updates, per micro-batch. Neither
    repeats lines after a restart or a retried micro-batch, and the counts are
    the same as those of ``word_count_stream``.
    """
    counts = _start_word_count(
        source,
        _as_sink(sink),
        f"{checkpoint}/counts",
        trigger,
        on_null,
        "",
        update_trace,
        state_partitions,
        dedupe,
    )
    traced = (
        trace_words(_word_rows(source, on_null, with_key=True, dedupe=dedupe))
        .select("partition", "offset", "pos", "key", "word", "line")
        .observe(WORD_TRACE_METRICS, F.count(F.lit(1)).alias("lines"))
    )
    w = traced.writeStream.outputMode("append").option(
        "checkpointLocation", f"{checkpoint}/word-trace"
    )
    if trigger:
        w = w.trigger(**trigger)
    with _start_settings(source.sparkSession, state_partitions):
        return TracedCount(counts, w.format("parquet").start(word_trace))


def changelog_table_stream(
    source: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    *,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Follows a count changelog topic and keeps, in checkpointed state, the
    latest update or tombstone of each word in each topic partition.

    Each micro-batch writes the (word, partition) entries it changed to
    ``sink/batch_id=N``; ``read_changelog_table`` resolves them into the
    table (across partitions the later timestamp wins, then the greater
    partition; tombstones delete). Re-delivered copies change nothing, since
    the state keeps a maximum.
    """
    use_rocksdb_state(source.sparkSession)
    events = changelog_ops.decode_changelog(source).where(
        F.col("kind").isin("update", "tombstone")
    )
    latest = changelog_ops.latest_in_partition(events)

    def write(changed: DataFrame, batch_id: int) -> None:
        write_batch_once(changed, f"{sink}/batch_id={batch_id}")

    w = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if trigger:
        w = w.trigger(**trigger)
    with _start_settings(source.sparkSession, state_partitions):
        return w.start()


def changelog_updates_stream(
    source: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    *,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Follows a count changelog topic and writes what each micro-batch changed
    in the table of latest counts, to ``sink/batch_id=N``.

    One row (word, topic, partition, count, deleted) per entry that is not as it
    was before the micro-batch: added, removed (``deleted``, with a null count)
    or with another count. Repeated totals, and entries that come and go within
    a micro-batch, give no row. The table before is read from the checkpointed
    state of the micro-batch before, so a replayed micro-batch finds the same.
    """
    use_rocksdb_state(source.sparkSession)
    events = changelog_ops.decode_changelog(source).where("kind <> 'invalid'")
    latest = changelog_ops.latest_in_partition(events)
    key = ["word", "topic", "partition"]

    def write(touched: DataFrame, batch_id: int) -> None:
        # Evaluated once: it is the step that moves the state on.
        touched = touched.select(*key, "deleted", F.when(~F.col("deleted"), F.col("count")).alias("count")).persist()
        try:
            if batch_id:
                state = read_changelog_entries(touched.sparkSession, checkpoint, batch_id=batch_id - 1)
                # Only touched entries matter, and they are the smaller side.
                known = state.where("NOT deleted").join(touched.select(*key), key, "left_semi")
                before = known.select(*key, F.col("count").alias("before"))
            else:
                before = touched.limit(0).select(*key, F.col("count").alias("before"))
            changed = touched.join(before, key, "left").where(~F.col("count").eqNullSafe(F.col("before")))
            write_batch_once(changed.select(*key, "count", "deleted"), f"{sink}/batch_id={batch_id}")
        finally:
            touched.unpersist()

    w = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if trigger:
        w = w.trigger(**trigger)
    with _start_settings(source.sparkSession, state_partitions):
        return w.start()


def read_changelog_table(spark: SparkSession, sink: str) -> DataFrame:
    """The table kept by ``changelog_table_stream``: (word, count, partition,
    offset) per word whose latest event is an update."""
    entries = spark.read.parquet(sink).drop("batch_id")
    # Each emitted entry is the newest of its (word, partition) so far.
    current = changelog_ops.latest_in_partition(
        entries.withColumn(
            "kind", F.when(F.col("deleted"), F.lit("tombstone")).otherwise(F.lit("update"))
        )
    )
    return changelog_ops.resolve_partitions(current)


def approx_word_count_stream(
    source: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    *,
    error: float = DEFAULT_ERROR,
    top: int = 100,
    on_null: str = "skip",
    state_partitions: int | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """Keeps approximate word counts in a fixed-size Misra-Gries summary of
    ``1/error`` counters and emits the ``top`` heaviest words per micro-batch.

    Each micro-batch summarizes its words in its tasks, merges them with the
    summary of the previous micro-batch and writes ``sink/summary/batch_id=N``
    (at most k rows) and ``sink/top/batch_id=N``. A replayed micro-batch
    reads the same previous summary and finds its folders already written.
    Estimates undercount each word by at most ``error`` times the words seen
    so far.
    """
    use_rocksdb_state(source.sparkSession)
    k = counters_for_error(error)
    word_rows = _word_rows(source, on_null, with_key=False, dedupe=dedupe).select("word")

    def write(words: DataFrame, batch_id: int) -> None:
        spark = words.sparkSession
        previous = _previous_summary(spark, f"{sink}/summary", batch_id)
        parts = frequency_summary(words, k=k)
        if previous is not None:
            parts = parts.unionByName(previous)
        merged = parts.groupBy("word").agg(F.sum("count").cast("long").alias("count"))
        # At most (tasks x k) rows, read three times below; a lost copy is
        # recomputed from this micro-batch's input.
        merged = merged.persist()
        try:
            counters = merged.where(F.col("word").isNotNull())
            top_k1 = counters.orderBy(F.desc("count")).limit(k + 1)
            stats = top_k1.agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("m")).first()
            kth = stats["m"] if stats["n"] > k else 0
            kept = counters.select(
                "word", (F.col("count") - F.lit(kth)).alias("count")
            ).where(F.col("count") > 0)
            summary = kept.unionByName(merged.where(F.col("word").isNull()))
            write_batch_once(summary, f"{sink}/summary/batch_id={batch_id}")
            n = merged.where(F.col("word").isNull()).agg(F.sum("count")).first()[0] or 0
            write_batch_once(
                kept.orderBy(F.desc("count"), "word")
                .limit(top)
                .withColumn("total_words", F.lit(n).cast("long")),
                f"{sink}/top/batch_id={batch_id}",
            )
        finally:
            merged.unpersist()

    w = (
        word_rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if trigger:
        w = w.trigger(**trigger)
    with _start_settings(source.sparkSession, state_partitions):
        return w.start()


def read_top_words(spark: SparkSession, sink: str) -> DataFrame:
    """(word, count, total_words): the heaviest words of an
    ``approx_word_count_stream`` as of its last completed micro-batch."""
    done = completed_batches(spark, f"{sink}/top")
    if not done:
        raise FileNotFoundError(f"no completed micro-batch under {sink}/top")
    return spark.read.parquet(f"{sink}/top/batch_id={done[-1]}").select(
        "word", "count", "total_words"
    )


def _previous_summary(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    # Batches are numbered in turn, so the folder before is looked up by name;
    # only if it is missing are all of them listed.
    before = f"{path}/batch_id={batch_id - 1}"
    if folder_exists(spark, before):
        return spark.read.parquet(before).select("word", "count")
    done = [b for b in completed_batches(spark, path) if b < batch_id]
    if not done:
        return None
    return spark.read.parquet(f"{path}/batch_id={max(done)}").select("word", "count")
