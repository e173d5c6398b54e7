"""Reading the tables streaming jobs keep in their checkpoints.

``read_count_state`` gives the word count's totals; ``read_changelog_state``
the latest count per word of a changelog followed as a table.

Spark's state data source reads the state store files of a checkpoint as a
batch DataFrame, without replaying the input and without touching the
running (or stopped) query: it only reads the files of a committed
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.operators.changelog import resolve_partitions

# Name of the state operator that holds the aggregation's totals.
AGGREGATION_OPERATOR = "stateStoreSave"


def _aggregation_operator(spark: SparkSession, checkpoint: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    rows = meta.where(F.col("operatorName") == AGGREGATION_OPERATOR).select("operatorId").collect()
    if not rows:
        raise ValueError(f"no aggregation state in the checkpoint {checkpoint}")
    return int(rows[0]["operatorId"])


def read_count_state(
    spark: SparkSession, checkpoint: str, *, batch_id: int | None = None
) -> DataFrame:
    """(word, count) held in the state of a streaming word count.

    Reads the last committed micro-batch, or ``batch_id``. ``checkpoint`` is
    the counting query's checkpoint folder.
    """
    reader = spark.read.format("statestore").option(
        "operatorId", str(_aggregation_operator(spark, checkpoint))
    )
    if batch_id is not None:
        reader = reader.option("batchId", str(batch_id))
    state = reader.load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


# Buffer of the changelog aggregation per (word, topic, partition): the
# greatest offset, then value and ordering of each max_by (timestamp, count,
# deleted), in that order.
_CHANGELOG_BUFFER = (
    "struct<offset:bigint,timestamp:timestamp,timestamp_at:bigint,count:bigint,"
    "count_at:bigint,deleted:boolean,deleted_at:bigint>"
)


def read_changelog_entries(
    spark: SparkSession, checkpoint: str, *, batch_id: int | None = None
) -> DataFrame:
    """(word, topic, partition, offset, timestamp, count, deleted): the latest
    update or tombstone of each word in each topic partition, as the state of a
    stream over a count changelog holds it after the last committed micro-batch,
    or after ``batch_id``.
    """
    reader = spark.read.format("statestore").option(
        "operatorId", str(_aggregation_operator(spark, checkpoint))
    )
    if batch_id is not None:
        reader = reader.option("batchId", str(batch_id))
    state = reader.load(checkpoint)
    fields = state.schema["value"].dataType.fields
    if [f.dataType.simpleString() for f in fields] != [
        "bigint", "timestamp", "bigint", "bigint", "bigint", "boolean", "bigint"
    ]:
        raise ValueError(f"unexpected changelog state layout in {checkpoint}")
    return state.select(
        "key.word", "key.topic", "key.partition", F.col("value").cast(_CHANGELOG_BUFFER).alias("v")
    ).select(
        "word", "topic", "partition", "v.offset", "v.timestamp", "v.count", "v.deleted"
    )


def read_changelog_state(
    spark: SparkSession, checkpoint: str, *, batch_id: int | None = None
) -> DataFrame:
    """(word, count, partition, offset): the table a ``changelog_table_stream``
    holds in its state, read from its checkpoint without the emitted batches.
    """
    return resolve_partitions(read_changelog_entries(spark, checkpoint, batch_id=batch_id))
