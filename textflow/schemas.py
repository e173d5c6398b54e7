"""Declared schemas of the topics and tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# A record of a topic as a reader receives it (the same columns as Spark's
# Kafka source).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Identity of one record: re-delivered copies share it.
RECORD_ID = ["topic", "partition", "offset"]

# The log of committed read positions of consumer groups.
OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
    ]
)

# The word-count table: one row per word.
COUNTS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
