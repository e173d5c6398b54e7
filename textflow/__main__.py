"""Command-line entry point for the streaming and batch jobs.

    spark-submit textflow/__main__.py word-count \
        --source /data/text-in --sink /data/counts --checkpoint /ckpt/word-count \
        --trigger "30 seconds"

    python -m textflow prefix --kafka-bootstrap host:9092 --topic text-in \
        --sink-topic text-out --checkpoint /ckpt/prefix --trigger available-now

Batch jobs over a topic archive run the same way:

    python -m textflow rebuild-store --source /data/text-in --store /data/store \
        --group counter-v2 --commit-log /data/commits
    python -m textflow resume-count --source /data/text-in --store /data/store \
        --group counter-v2 --commit-log /data/commits
    python -m textflow quarantine --source /data/text-in --clean /data/clean \
        --quarantined /data/quarantine

A streaming job reads a topic from a parquet folder (``--source``) or from Kafka
(``--kafka-bootstrap`` and ``--topic``, with ``--kafka-option key=value`` for
settings such as the security protocol), writes to a folder (``--sink``) or a
Kafka topic (``--sink-topic``), keeps its progress in ``--checkpoint`` and runs
on ``--trigger``: ``available-now`` (process what is there, then stop),
``once``, or a processing-time interval such as ``"30 seconds"``.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.sql import DataFrame, SparkSession

from textflow.plans import jobs as batch_jobs
from textflow.schemas import COUNTS, OFFSET_COMMITS
from textflow.session import builder
from textflow.sources.sinks import committed_versions, read_count_store
from textflow.sources.topic import (
    read_count_table,
    read_kafka_stream,
    read_offset_commits,
    read_record_stream,
    read_records,
)
from textflow.streaming import jobs

JOBS = ("prefix", "split", "word-count", "traced-word-count", "null-values", "changelog-table")
BATCH_JOBS = ("quarantine", "rebuild-store", "resume-count", "merge-store")


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="textflow", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=JOBS)
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--source", help="folder of parquet files with the record columns")
    src.add_argument("--kafka-bootstrap", help="Kafka bootstrap servers of the source")
    p.add_argument("--source-glob", help="only the files of --source matching this pattern")
    p.add_argument("--topic", help="Kafka topic(s) to read, with --kafka-bootstrap")
    p.add_argument("--kafka-option", action="append", default=[], metavar="KEY=VALUE")
    out = p.add_mutually_exclusive_group(required=True)
    out.add_argument("--sink", help="output folder")
    out.add_argument("--sink-topic", help="output Kafka topic (same bootstrap servers)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="available-now")
    p.add_argument("--on-null", choices=("skip", "fail"), default="skip")
    p.add_argument("--state-partitions", type=int)
    p.add_argument("--word-trace", help="folder of the word trace (traced-word-count)")
    p.add_argument("--update-trace", help="folder of the update trace (traced-word-count)")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--explain", action="store_true", help="print the query plan once started")
    p.add_argument(
        "--dedupe",
        action=argparse.BooleanOptionalAction,
        help="count re-delivered records once, with state per record (default: only for --source)",
    )
    args = p.parse_args(argv)
    if args.dedupe is None:
        # Kafka delivers a record once within a query, so its state would be wasted.
        args.dedupe = bool(args.source)
    if args.kafka_bootstrap and not args.topic:
        p.error("--kafka-bootstrap needs --topic")
    if args.sink_topic and not args.kafka_bootstrap:
        p.error("--sink-topic needs --kafka-bootstrap")
    if args.job == "traced-word-count" and not (args.word_trace and args.update_trace):
        p.error("traced-word-count needs --word-trace and --update-trace")
    if args.job in ("null-values", "changelog-table", "traced-word-count") and args.sink_topic:
        p.error(f"{args.job} writes to a folder")
    return args


def trigger_of(text: str) -> dict[str, object]:
    """``available-now``, ``once`` or a processing-time interval."""
    if text == "available-now":
        return {"availableNow": True}
    if text == "once":
        return {"once": True}
    return {"processingTime": text}


def _kafka_settings(args: argparse.Namespace) -> dict[str, str]:
    settings = {}
    for item in args.kafka_option:
        key, _, value = item.partition("=")
        settings[key] = value
    return settings


def _source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source:
        return read_record_stream(
            spark,
            args.source,
            file_glob=args.source_glob,
            max_files_per_trigger=args.max_files_per_trigger,
        )
    return read_kafka_stream(spark, args.kafka_bootstrap, args.topic, **_kafka_settings(args))


def _sink(args: argparse.Namespace) -> jobs.Sink:
    if args.sink:
        return jobs.Sink(path=args.sink)
    options = {
        "kafka.bootstrap.servers": args.kafka_bootstrap,
        "topic": args.sink_topic,
        **{k: v for k, v in _kafka_settings(args).items() if k.startswith("kafka.")},
    }
    return jobs.Sink(kafka=options)


def run(spark: SparkSession, args: argparse.Namespace):
    """Starts the job; returns its query (or the two queries of a traced count)."""
    source, sink, trigger = _source(spark, args), _sink(args), trigger_of(args.trigger)
    common = {"state_partitions": args.state_partitions}
    if args.job != "changelog-table":
        common["dedupe"] = args.dedupe
    if args.job == "prefix":
        return jobs.prefix_stream(source, sink, args.checkpoint, trigger, **common)
    if args.job == "split":
        return jobs.split_stream(
            source, sink, args.checkpoint, trigger, on_null=args.on_null, **common
        )
    if args.job == "word-count":
        return jobs.word_count_stream(
            source, sink, args.checkpoint, trigger, on_null=args.on_null, **common
        )
    if args.job == "traced-word-count":
        return jobs.traced_word_count_stream(
            source,
            sink,
            args.checkpoint,
            trigger,
            word_trace=args.word_trace,
            update_trace=args.update_trace,
            on_null=args.on_null,
            **common,
        )
    if args.job == "null-values":
        return jobs.null_value_stream(source, sink.path, args.checkpoint, trigger, **common)
    return jobs.changelog_table_stream(source, sink.path, args.checkpoint, trigger, **common)


def parse_batch_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="textflow", description="batch jobs over a topic archive")
    p.add_argument("job", choices=BATCH_JOBS)
    p.add_argument("--source", required=True, help="folder of parquet files with the record columns")
    p.add_argument("--clean", help="table of clean records (quarantine)")
    p.add_argument("--quarantined", help="table of quarantined records (quarantine)")
    p.add_argument("--store", help="versioned count store folder")
    p.add_argument("--initial-store", help="count table to start from when the store is empty")
    p.add_argument("--group", help="consumer group of the count")
    p.add_argument("--commit-log", help="commit log folder, read and appended to")
    p.add_argument("--updates", help="folder for the count updates of resume-count")
    args = p.parse_args(argv)
    needs = {
        "quarantine": ("clean", "quarantined"),
        "rebuild-store": ("store", "group", "commit_log"),
        "resume-count": ("store", "group", "commit_log"),
        "merge-store": ("store",),
    }[args.job]
    missing = [f"--{n.replace('_', '-')}" for n in needs if not getattr(args, n)]
    if missing:
        p.error(f"{args.job} needs " + ", ".join(missing))
    return args


def _stored_counts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if committed_versions(spark, args.store):
        return read_count_store(spark, args.store)
    if args.initial_store:
        return read_count_table(spark, args.initial_store)
    return spark.createDataFrame([], COUNTS)


def run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Runs one batch job to completion."""
    records = read_records(spark, args.source)
    if args.job == "quarantine":
        batch_jobs.quarantine_records(records, args.clean, args.quarantined)
    elif args.job == "rebuild-store":
        batch_jobs.rebuild_store(records, args.store, args.group, args.commit_log)
    elif args.job == "merge-store":
        batch_jobs.merge_into_store(records, _stored_counts(spark, args), args.store)
    else:
        commits = (
            read_offset_commits(spark, args.commit_log)
            if _exists(spark, args.commit_log)
            else spark.createDataFrame([], OFFSET_COMMITS)
        )
        batch_jobs.resume_count(
            records,
            commits,
            _stored_counts(spark, args),
            args.group,
            args.store,
            args.commit_log,
            updates_path=args.updates,
        )


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in BATCH_JOBS:
        args = parse_batch_args(argv)
        spark = builder(app_name=f"textflow-{args.job}").getOrCreate()
        run_batch(spark, args)
        return 0
    args = parse_args(argv)
    spark = builder(app_name=f"textflow-{args.job}").getOrCreate()
    logging.basicConfig(level=logging.INFO)
    listener = jobs.report_null_values(spark)
    started = run(spark, args)
    queries = (
        [started.counts, started.word_trace]
        if isinstance(started, jobs.TracedCount)
        else [started]
    )
    if args.explain:
        for query in queries:
            # The plan exists once the first micro-batch has run.
            while query.isActive and query.lastProgress is None:
                time.sleep(0.5)
            query.explain()
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        spark.streams.removeListener(listener)
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
