"""Reading topics and tables.

A topic is read either from Kafka (``format("kafka")``, which needs the
``spark-sql-kafka-0-10`` package on the cluster) or from parquet files holding
the same seven columns, as an archive or a test would. Both give the
``ENVELOPE`` schema; every operator downstream works on that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.schemas import COUNTS, ENVELOPE, OFFSET_COMMITS, RECORD_ID


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fails when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


# What a reader puts in place of a column that a file lacks, by type; null could
# not be told from a null in the file. Bytes are read as strings for this.
_ABSENT = {
    "string": "'\uffff absent column'",
    "int": "-2147483648",
    "bigint": "-9223372036854775808L",
    "timestamp": "TIMESTAMP '0001-01-01 00:00:00'",
}


def _marked_schema(declared: T.StructType) -> T.StructType:
    """The declared columns, with the marks of ``_ABSENT`` as defaults."""
    fields = []
    for f in declared.fields:
        kind = T.StringType() if f.dataType == T.BinaryType() else f.dataType
        mark = _ABSENT[kind.simpleString()]
        fields.append(T.StructField(f.name, kind, True, {"EXISTS_DEFAULT": mark, "CURRENT_DEFAULT": mark}))
    return T.StructType(fields)


def _is_absent(field: T.StructField) -> Column:
    return F.col(field.name) == F.expr(field.metadata["EXISTS_DEFAULT"])


def check_files(spark: SparkSession, path: str, declared: T.StructType, what: str, file_glob: str | None = None) -> None:
    """Fails when a declared column is missing, or has another type, in any
    parquet file of a folder.

    Spark merges the schemas of all files in tasks, which shows other types. A
    missing column shows as its mark; as the marks lie outside the files' column
    statistics, this reads little more than footers. A single file needs
    neither step."""

    def reader():
        return spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read

    first = reader().parquet(path)
    check_schema(first.schema, declared, what)
    if len(first.inputFiles()) < 2:
        return
    try:
        check_schema(reader().option("mergeSchema", "true").parquet(path).schema, declared, what)
    except Exception as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
        raise SchemaMismatch(f"{what}: the files hold a column with different types") from e
    marked = _marked_schema(declared)
    absent = [_is_absent(f) for f in marked.fields]
    names = F.array_compact(F.array(*[F.when(a, F.lit(f.name)) for a, f in zip(absent, marked.fields)]))
    found = reader().schema(marked).parquet(path).where(reduce(Column.__or__, absent))
    row = found.select(F.input_file_name().alias("file"), names.alias("columns")).first()
    if row is not None:
        raise SchemaMismatch(f"{what}: missing column {', '.join(row['columns'])} in {row['file']}")


def _read_checked(
    spark: SparkSession, path: str, declared: T.StructType, what: str
) -> DataFrame:
    # Parquet footers carry the schema; compare before trusting it, because an
    # explicit read schema would silently fill a missing column with nulls.
    check_files(spark, path, declared, what)
    return spark.read.parquet(path).select([f.name for f in declared.fields])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a topic archive in parquet, checked against ``ENVELOPE``.

    Re-delivered copies of a record are still present; see
    ``distinct_records``.
    """
    return _read_checked(spark, path, ENVELOPE, f"records at {path}")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows sharing (topic, partition, offset) are copies.

    Records with equal content at different offsets stay distinct.

    Copies of a record are equal in every column, so on a table this is a
    ``distinct()`` over the selected columns: a hash aggregation that also
    lets filters on any column run before the shuffle. Select only the columns a job needs first.
    On a stream it keeps one state entry per record id, which is exact
    whatever the micro-batch cuts are.
    """
    if records.isStreaming:
        return records.dropDuplicates(RECORD_ID)
    return records.distinct()


def read_record_stream(
    spark: SparkSession,
    path: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic archive folder as an unbounded stream with the envelope schema.

    New files are picked up as they arrive, oldest first; a new query starts
    with the earliest file. ``file_glob`` limits the files read from the folder.
    Files that are there are checked first; a job fails when a later one lacks
    a column that it uses.
    """
    what = f"record stream at {path}"
    try:
        check_files(spark, path, ENVELOPE, what, file_glob)
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" not in str(e):  # an empty folder has no files to check yet
            raise
    marked = _marked_schema(ENVELOPE)
    reader = spark.readStream.schema(marked)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def present(f: T.StructField) -> Column:
        problem = F.raise_error(F.lit(f"{what}: missing column {f.name} in a file"))
        return F.when(_is_absent(f), problem).otherwise(F.col(f.name)).cast(ENVELOPE[f.name].dataType).alias(f.name)

    return reader.parquet(path).select(*[present(f) for f in marked.fields])


def kafka_options(
    bootstrap_servers: str, topics: str, **options: str
) -> dict[str, str]:
    """Reader options for Kafka: subscribe, start at the earliest offset.

    Extra ``kafka.*`` settings (security protocol, SASL login) pass through.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    opts.update(options)
    return opts


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: str, **options: str
) -> DataFrame:
    """A Kafka topic as a stream of envelope rows (headers dropped)."""
    df = (
        spark.readStream.format("kafka")
        .options(**kafka_options(bootstrap_servers, topics, **options))
        .load()
    )
    return df.select([f.name for f in ENVELOPE.fields])


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topics: str, **options: str
) -> DataFrame:
    """A bounded read of a Kafka topic, from the earliest to the latest offset."""
    opts = kafka_options(bootstrap_servers, topics, **options)
    opts.setdefault("endingOffsets", "latest")
    df = spark.read.format("kafka").options(**opts).load()
    return df.select([f.name for f in ENVELOPE.fields])


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """The log of committed read positions, one row per commit."""
    return _read_checked(spark, path, OFFSET_COMMITS, f"offset commits at {path}")


def read_count_table(spark: SparkSession, path: str) -> DataFrame:
    """A word-count table (word, count)."""
    return _read_checked(spark, path, COUNTS, f"count table at {path}")
