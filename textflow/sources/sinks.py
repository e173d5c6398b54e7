"""Sinks: text and count records, commit logs, and atomically replaced tables.

Record sinks take either a folder (parquet, with the record's partition and
offset kept so a reader can restore order) or Kafka. Tables that must be
replaced as a whole are written as numbered versions. Every folder is written
under a hidden name of its own and then renamed in one step that never
overwrites, so readers see the old or the new table, never a mix.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.codec import long_to_bytes
from textflow.functions.text import encode_text
from textflow.schemas import COUNTS, OFFSET_COMMITS

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def count_update_records(counts: DataFrame) -> DataFrame:
    """(word, count) as count-sink records: UTF-8 word key, 8-byte value."""
    return counts.withColumns(
        {"key": encode_text("word"), "value": long_to_bytes("count")}
    )


def write_records(
    records: DataFrame,
    path: str | None = None,
    *,
    kafka: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Appends (key, value) records to a folder, or to a Kafka topic.

    ``kafka`` holds the writer options, at least ``kafka.bootstrap.servers``
    and ``topic``. Only key and value go to Kafka; a folder keeps all columns.
    """
    if kafka is not None:
        records.select("key", "value").write.format("kafka").options(**kafka).save()
        return
    if path is None:
        raise ValueError("write_records needs a path or kafka options")
    records.write.mode(mode).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder, and not a file, at ``path``."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stage(df: DataFrame, path: str) -> str:
    """Writes ``df`` to a new hidden folder beside ``path``; returns the folder.

    A writer that dies leaves at most this folder, which readers skip."""
    parent, _, name = path.rstrip("/").rpartition("/")
    staged = f"{parent}/_staged-{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staged)
    return staged


def publish(spark: SparkSession, staged: str, path: str) -> bool:
    """Renames a staged folder to ``path``; False if ``path`` exists already.

    The rename never overwrites, so of several writers exactly one succeeds on
    file systems with an atomic rename."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    source = jvm.org.apache.hadoop.fs.Path(staged)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark._jsc.hadoopConfiguration())
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    try:
        context.rename(source, target, spark.sparkContext._gateway.new_array(option, 0))
    except Py4JJavaError:
        fs, hpath = _fs(spark, path)
        if fs.exists(hpath):
            return False
        raise
    return True


def discard(spark: SparkSession, staged: str) -> None:
    """Removes a folder that ``stage`` made in this run and nobody published."""
    fs, hpath = _fs(spark, staged)
    fs.delete(hpath, True)


def write_batch_once(df: DataFrame, path: str) -> bool:
    """Writes the rows of one micro-batch to its own folder, once.

    A micro-batch replayed after a crash recomputes the same rows from the
    same input and state; when its folder is there already, it is left as it
    is. Returns whether rows were written. A folder without ``_SUCCESS`` was
    not written by this function and is an error.
    """
    spark = df.sparkSession
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        staged = stage(df, path)
        if publish(spark, staged, path):
            return True
        discard(spark, staged)
    if not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")):
        raise FileExistsError(f"{path} exists but is not a complete micro-batch")
    return False


def completed_batches(spark: SparkSession, path: str) -> list[int]:
    """Micro-batch ids whose ``batch_id=N`` folder under ``path`` is complete."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark._jvm
    done = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        ):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers of a versioned table whose write has completed."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    versions = []
    jvm = spark._jvm
    for st in fs.listStatus(hpath):
        m = _VERSION_DIR.match(st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            versions.append(int(m.group(1)))
    return sorted(versions)


def _version_numbers(fs, hpath) -> list[int]:
    found = []
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            m = _VERSION_DIR.match(st.getPath().getName())
            if m:
                found.append(int(m.group(1)))
    return found


class StoreChanged(RuntimeError):
    """Another writer has published a version since the table was read."""


def replace_table(
    df: DataFrame,
    path: str,
    *,
    companions: dict[str, DataFrame] | None = None,
    after: int | None = None,
) -> int:
    """Writes ``df`` as the next version of the table at ``path``.

    Returns the new version number. ``companions`` (name -> DataFrame) are
    written into the version's folder under hidden names and published with it.
    The data is computed once; if another writer takes the number first, the
    next one is used. A table that was derived from version ``after`` (-1: from
    none) is published only if that is still the newest, and fails with
    ``StoreChanged`` otherwise.
    """
    spark = df.sparkSession
    fs, hpath = _fs(spark, path)
    staged = stage(df, f"{path.rstrip('/')}/version")
    for name, companion in (companions or {}).items():
        companion.write.mode("errorifexists").parquet(f"{staged}/_{name}")
    while True:
        version = max(_version_numbers(fs, hpath), default=-1) + 1
        if after is not None and max(committed_versions(spark, path), default=-1) != after:
            discard(spark, staged)
            raise StoreChanged(f"{path} has moved on from version {after}")
        if publish(spark, staged, f"{path}/version={version:010d}"):
            return version


def read_companion(
    spark: SparkSession, path: str, name: str, version: int
) -> DataFrame | None:
    """The companion ``name`` written with version ``version`` of a table, if any."""
    folder = f"{path}/version={version:010d}/_{name}"
    fs, hpath = _fs(spark, folder)
    if not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")):
        return None
    return spark.read.parquet(folder)


def read_table(spark: SparkSession, path: str, *, version: int | None = None) -> DataFrame:
    """The newest completed version of a versioned table (or a given one)."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no completed version of the table at {path}")
    v = versions[-1] if version is None else version
    if v not in versions:
        raise FileNotFoundError(f"version {v} of {path} is not complete")
    return spark.read.parquet(f"{path}/version={v:010d}")


def read_count_store(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a versioned word-count store."""
    return read_table(spark, path).select([f.name for f in COUNTS.fields])


def append_commits(
    positions: DataFrame,
    commit_log: str,
    *,
    commit_time: dt.datetime | None = None,
) -> None:
    """Appends (group_id, topic, partition, committed_offset) rows to a commit log.

    All rows get the same commit time (now, unless given).
    """
    ts = commit_time or dt.datetime.now(dt.timezone.utc)
    rows = positions.withColumn("commit_time", F.lit(ts).cast("timestamp"))
    rows.select([f.name for f in OFFSET_COMMITS.fields]).write.mode("append").parquet(
        commit_log
    )
