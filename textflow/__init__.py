"""textflow: keyed text records on Spark, in tables or in streams.

Reads records from Kafka topics or parquet archives, decodes and splits their
text into words, keeps exact running word counts that survive restarts, and
publishes them as a stream of count updates, with optional traces. It also
audits the topics around such jobs: bad and repeated records, consumer-group
positions and lag, and the changelog of counts.

The most used entry points are importable from here; the subpackages hold the
rest (``functions``, ``sources``, ``operators``, ``plans``, ``streaming``).
"""

from textflow.operators.words import (
    count_changelog,
    count_words,
    decode_records,
    lowercase_words,
    prefix_records,
    rekey_by_word,
    split_words,
    trace_updates,
    trace_words,
)
from textflow.session import builder
from textflow.sources.topic import (
    distinct_records,
    read_kafka,
    read_kafka_stream,
    read_record_stream,
    read_records,
)
from textflow.streaming.jobs import (
    Sink,
    approx_word_count_stream,
    changelog_table_stream,
    null_value_stream,
    prefix_stream,
    read_top_words,
    report_null_values,
    split_stream,
    traced_word_count_stream,
    word_count_stream,
)
from textflow.streaming.state import read_changelog_state, read_count_state

__version__ = "0.1.0"

__all__ = [
    "Sink",
    "approx_word_count_stream",
    "builder",
    "changelog_table_stream",
    "count_changelog",
    "count_words",
    "decode_records",
    "distinct_records",
    "lowercase_words",
    "null_value_stream",
    "prefix_records",
    "prefix_stream",
    "read_changelog_state",
    "read_count_state",
    "read_kafka",
    "read_kafka_stream",
    "read_record_stream",
    "read_records",
    "read_top_words",
    "rekey_by_word",
    "report_null_values",
    "split_stream",
    "split_words",
    "trace_updates",
    "trace_words",
    "traced_word_count_stream",
    "word_count_stream",
]
