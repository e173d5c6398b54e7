"""Checks of an input topic: bad records, copies, retries and offset ranges.

Rows of the topic that share (topic, partition, offset) are re-delivered
copies of one record and equal in every column. So a row-level filter may run
before de-duplication, and only the rows that pass it are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.functions.text import is_utf8
from textflow.operators.joins import join_small
from textflow.operators.ordered import (
    DEFAULT_BLOCK,
    with_previous,
    with_running_max_before,
)
from textflow.schemas import RECORD_ID
from textflow.session import checkpoint_root
from textflow.sources.topic import distinct_records

# Quarantine reasons of input records, in the order they are checked.
QUARANTINE_REASONS = ("null_value", "invalid_value", "invalid_key")


def _ill_formed(c: str):
    return F.col(c).isNotNull() & ~is_utf8(c)


def malformed_records(records: DataFrame) -> DataFrame:
    """Records whose key or value is non-null and not well-formed UTF-8."""
    flagged = records.withColumns(
        {"bad_key": _ill_formed("key"), "bad_value": _ill_formed("value")}
    ).where(F.col("bad_key") | F.col("bad_value"))
    return distinct_records(flagged)


def null_value_records(records: DataFrame) -> DataFrame:
    """Records whose value is null (an empty value is not null)."""
    return distinct_records(records.where(F.col("value").isNull()))


def quarantine_reason(records: DataFrame) -> DataFrame:
    """Adds ``reason``: why the text jobs cannot take the record as it is,
    the first of null_value, invalid_value, invalid_key; null when clean."""
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~is_utf8("value"), F.lit("invalid_value"))
        .when(_ill_formed("key"), F.lit("invalid_key"))
    )
    return records.withColumn("reason", reason)


def repeated_deliveries(records: DataFrame) -> DataFrame:
    """Record ids that occur in more than one row, with the number of copies."""
    return (
        records.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def producer_retries(records: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records equal in key, value and timestamp to the record with the next
    lower offset of their topic partition (two nulls are equal).

    Adds ``prev_offset``. Chains of retries list every later record.
    """
    checkpoint_root(records.sparkSession)
    content = ["key", "value", "timestamp"]
    prints = distinct_records(records.select(*RECORD_ID, F.xxhash64(*content).alias("print")))
    prev = with_previous(
        prints, by=["topic", "partition"], order="offset", cols=["print"], block=block
    )
    alike = (
        prev.where(F.col("prev_offset").isNotNull() & (F.col("print") == F.col("prev_print")))
        .select(*RECORD_ID, "prev_offset")
        .checkpoint()
    )
    # Hashes choose the pairs, so only their keys and values are read and compared.
    wanted = alike.select(
        "topic", "partition", F.explode(F.array("offset", "prev_offset")).alias("offset")
    ).distinct()
    found = distinct_records(
        join_small(records.select(*RECORD_ID, *content), wanted, RECORD_ID, "left_semi")
    )
    earlier = found.withColumnsRenamed({c: f"prev_{c}" for c in ["offset", *content]})
    pairs = alike.join(found, RECORD_ID).join(earlier, ["topic", "partition", "prev_offset"])
    for c in content:
        pairs = pairs.where(F.col(c).eqNullSafe(F.col(f"prev_{c}")))
    return pairs.select(*RECORD_ID, "prev_offset")


def late_records(records: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records whose timestamp is earlier than that of a record of lower offset
    in the same topic partition, with ``latest_before`` (the greatest such
    timestamp) and ``lateness_ms`` (how far behind it they are)."""
    recs = distinct_records(records.select(*RECORD_ID, "timestamp"))
    marked = with_running_max_before(
        recs,
        by=["topic", "partition"],
        order="offset",
        value="timestamp",
        out_col="latest_before",
        block=block,
    )
    lateness = F.unix_millis("latest_before") - F.unix_millis("timestamp")
    return marked.where(F.col("timestamp") < F.col("latest_before")).withColumn(
        "lateness_ms", lateness
    )


def partition_offset_ranges(
    records: DataFrame, *, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets, time range
    and late records (a timestamp earlier than the greatest timestamp of the
    lower offsets)."""
    recs = distinct_records(records.select(*RECORD_ID, "timestamp"))
    marked = with_running_max_before(
        recs,
        by=["topic", "partition"],
        order="offset",
        value="timestamp",
        out_col="_max_before",
        block=block,
    )
    late = F.col("timestamp") < F.col("_max_before")
    return marked.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias(
            "missing_offsets"
        ),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count(F.when(late, True)).alias("late_records"),
    )
