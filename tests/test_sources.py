"""Source and sink settings: Kafka options, sink choice, stream schema checks."""

import pytest

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from textflow.schemas import ENVELOPE
from textflow.sources.topic import SchemaMismatch, kafka_options, read_record_stream, read_records
from textflow.streaming.jobs import Sink


def test_kafka_reader_starts_at_earliest_and_passes_settings():
    # Made-up broker addresses and settings, for the test only.
    opts = kafka_options(
        "broker-1:9092,broker-2:9092",
        "text-in",
        **{"kafka.security.protocol": "SASL_PLAINTEXT"},
    )
    assert opts["subscribe"] == "text-in"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"
    assert opts["kafka.security.protocol"] == "SASL_PLAINTEXT"
    # Auto-commit settings are not forwarded: progress lives in the checkpoint.
    assert not any("auto.commit" in k for k in opts)


def test_sink_is_a_folder_or_kafka():
    assert Sink(path="/out").path == "/out"
    assert Sink(kafka={"topic": "t"}).kafka == {"topic": "t"}
    with pytest.raises(ValueError):
        Sink()
    with pytest.raises(ValueError):
        Sink(path="/out", kafka={"topic": "t"})


def test_stream_rejects_wrong_schema(spark, workdir):
    spark.createDataFrame([(1, "v")], "key int, value string").write.parquet(f"{workdir}/in")
    with pytest.raises(SchemaMismatch):
        read_record_stream(spark, f"{workdir}/in")


def test_stream_on_empty_folder_uses_declared_schema(spark, workdir):
    import os

    os.makedirs(f"{workdir}/empty")
    df = read_record_stream(spark, f"{workdir}/empty")
    assert df.isStreaming
    assert df.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


@pytest.fixture
def archive(spark, workdir):
    # Made up for the test: good files with nulls and bytes that are not UTF-8.
    rows = [(b"k", None, "t", 0, 1, None, 0), (None, b"\xff\xfe", "t", 0, 2, None, 0)]
    good = spark.createDataFrame(rows, ENVELOPE).withColumn("timestamp", F.lit("2026-03-02").cast("timestamp"))
    for _ in range(2):
        good.write.mode("append").parquet(f"{workdir}/in")
    return good, f"{workdir}/in"


def test_good_files_are_read_unchanged(spark, archive, workdir):
    good, path = archive
    assert sorted(read_records(spark, path).collect(), key=str) == sorted([*good.collect()] * 2, key=str)
    query = read_record_stream(spark, path).writeStream.option("checkpointLocation", f"{workdir}/checkpoint")
    query.trigger(availableNow=True).format("parquet").start(f"{workdir}/out").awaitTermination()
    assert sorted(spark.read.parquet(f"{workdir}/out").collect(), key=str) == sorted([*good.collect()] * 2, key=str)


@pytest.mark.parametrize("column", ["key", "value", "partition", "offset", "timestamp"])
def test_one_file_without_a_column_fails(spark, archive, column):
    good, path = archive
    good.drop(column).write.mode("append").parquet(path)
    for read in (read_records, read_record_stream):
        with pytest.raises(SchemaMismatch, match=column):
            read(spark, path)


def test_one_file_with_another_type_fails(spark, archive):
    good, path = archive
    good.withColumn("offset", F.col("offset").cast("string")).write.mode("append").parquet(path)
    for read in (read_records, read_record_stream):
        with pytest.raises(SchemaMismatch):
            read(spark, path)


def test_a_stream_fails_on_a_later_file_without_a_column(spark, archive, workdir):
    good, path = archive
    stream = read_record_stream(spark, path).writeStream.option("checkpointLocation", f"{workdir}/checkpoint")
    good.drop("value").write.mode("append").parquet(path)
    with pytest.raises(StreamingQueryException, match="missing column value"):
        stream.trigger(availableNow=True).format("parquet").start(f"{workdir}/out").awaitTermination()
