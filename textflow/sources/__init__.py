"""Sources and sinks: topic archives, Kafka, commit logs and count tables."""

from textflow.sources.topic import (
    SchemaMismatch,
    check_schema,
    distinct_records,
    read_count_table,
    read_kafka,
    read_kafka_stream,
    read_offset_commits,
    read_record_stream,
    read_records,
)

__all__ = [
    "SchemaMismatch",
    "check_schema",
    "distinct_records",
    "read_count_table",
    "read_kafka",
    "read_kafka_stream",
    "read_offset_commits",
    "read_record_stream",
    "read_records",
]
