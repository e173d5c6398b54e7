"""Ready-made streaming queries over a folder of topic archives.

Each function streams ``text_log.parquet`` (or ``output_log.parquet``) of the
folder through one streaming job until all available input is processed
(``availableNow``), with its sink and checkpoint in a new folder under the
session's checkpoint root, and returns the job's output read back as a batch
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.codec import long_to_bytes
from textflow.session import scratch_path
from textflow.sources.sinks import is_folder
from textflow.sources.topic import read_record_stream
from textflow.streaming import jobs
from textflow.streaming.state import read_changelog_state
from textflow.streaming.state import read_count_state as read_state

ALL_AVAILABLE = {"availableNow": True}


def _state_partitions(spark: SparkSession) -> int:
    # One state partition per core of the cluster, fixed by the first run.
    return max(1, spark.sparkContext.defaultParallelism)


def _input(spark: SparkSession, folder: str, table: str = "text_log") -> DataFrame:
    # An archive is one parquet file or, as Spark writes it, a folder of them. A
    # stream starts from a folder, so a single file is picked out by its name.
    path = f"{folder}/{table}.parquet"
    if is_folder(spark, path):
        return read_record_stream(spark, path)
    return read_record_stream(spark, folder, file_glob=f"{table}.parquet")


def final_counts(spark: SparkSession, sink: str) -> DataFrame:
    """(word, count, value): the last total of each word in a count sink folder.

    Totals of a word rise strictly, so its last total is its greatest.
    """
    updates = spark.read.parquet(sink)
    return updates.groupBy("word").agg(F.max("count").alias("count")).withColumn(
        "value", long_to_bytes("count")
    )


def prefix_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix job's output records."""
    base = scratch_path(spark, "prefix-stream")
    jobs.prefix_stream(
        _input(spark, folder), f"{base}/out",
        f"{base}/checkpoint",
        ALL_AVAILABLE,
        state_partitions=_state_partitions(spark),
    ).awaitTermination()
    return spark.read.parquet(f"{base}/out").select("partition", "offset", "key", "value")


def split_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The split job's output records, one per word."""
    base = scratch_path(spark, "split-stream")
    jobs.split_stream(
        _input(spark, folder), f"{base}/out",
        f"{base}/checkpoint",
        ALL_AVAILABLE,
        state_partitions=_state_partitions(spark),
    ).awaitTermination()
    return spark.read.parquet(f"{base}/out").select(
        "partition", "offset", "pos", "key", "value"
    )


def null_value_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The records with a null value, reported by a stream over the topic."""
    base = scratch_path(spark, "null-value-stream")
    jobs.null_value_stream(
        _input(spark, folder), f"{base}/out",
        f"{base}/checkpoint",
        ALL_AVAILABLE,
        state_partitions=_state_partitions(spark),
    ).awaitTermination()
    return spark.read.parquet(f"{base}/out").select("partition", "offset", "key", "timestamp")


def _run_word_count(spark: SparkSession, folder: str) -> str:
    base = scratch_path(spark, "word-count-stream")
    jobs.word_count_stream(
        _input(spark, folder), f"{base}/out",
        f"{base}/checkpoint",
        ALL_AVAILABLE,
        state_partitions=_state_partitions(spark),
    ).awaitTermination()
    return base


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The final total of every word emitted by the streaming word count."""
    base = _run_word_count(spark, folder)
    return final_counts(spark, f"{base}/out")


def read_count_state(spark: SparkSession, folder: str) -> DataFrame:
    """The count table read from the streaming word count's state."""
    base = _run_word_count(spark, folder)
    return read_state(spark, f"{base}/checkpoint")


def traced_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final totals of the traced word count, with its word-trace lines per word."""
    base = scratch_path(spark, "traced-word-count")
    job = jobs.traced_word_count_stream(
        _input(spark, folder),
        f"{base}/out",
        f"{base}/checkpoint",
        ALL_AVAILABLE,
        word_trace=f"{base}/word-trace",
        update_trace=f"{base}/update-trace",
        state_partitions=_state_partitions(spark),
    )
    job.await_termination()
    counts = final_counts(spark, f"{base}/out").select("word", "count")
    lines = (
        spark.read.parquet(f"{base}/word-trace")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.join(lines, "word", "full_outer").select(
        "word",
        F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
    )


def changelog_stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The output topic followed as a stream into a latest-count table."""
    base = scratch_path(spark, "changelog-table")
    jobs.changelog_table_stream(
        _input(spark, folder, "output_log"), f"{base}/out",
        f"{base}/checkpoint",
        ALL_AVAILABLE,
        state_partitions=_state_partitions(spark),
    ).awaitTermination()
    # The table as the stream's state holds it.
    return read_changelog_state(spark, f"{base}/checkpoint").select("word", "count")
