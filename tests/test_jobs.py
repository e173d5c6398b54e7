"""Batch jobs: atomic store versions, two-table splits, commits and resumes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textflow.plans import jobs
from textflow.plans import queries as Q
from textflow.schemas import COUNTS, OFFSET_COMMITS
from textflow.sources.sinks import committed_versions, read_table, replace_table
from textflow.sources.topic import SchemaMismatch, read_records


def test_replace_table_versions(spark, workdir):
    store = f"{workdir}/store"
    v0 = replace_table(spark.createDataFrame([("a", 1)], "word string, count long"), store)
    v1 = replace_table(spark.createDataFrame([("b", 2)], "word string, count long"), store)
    assert (v0, v1) == (0, 1)
    assert committed_versions(spark, store) == [0, 1]
    assert read_table(spark, store).collect() == [("b", 2)]
    assert read_table(spark, store, version=0).collect() == [("a", 1)]


def test_incomplete_version_is_invisible(spark, workdir):
    store = f"{workdir}/store"
    replace_table(spark.createDataFrame([("a", 1)], "word string, count long"), store)
    # A writer that died before its commit leaves a folder without _SUCCESS.
    spark.createDataFrame([("z", 9)], "word string, count long").write.parquet(
        f"{store}/version=0000000001/_temporary/0"
    )
    assert committed_versions(spark, store) == [0]
    assert read_table(spark, store).collect() == [("a", 1)]


def test_quarantine_puts_every_record_in_one_table(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    records = read_records(spark, f"{folder}/text_log.parquet")
    jobs.quarantine_records(records, f"{workdir}/clean", f"{workdir}/bad")
    clean = spark.read.parquet(f"{workdir}/clean")
    bad = spark.read.parquet(f"{workdir}/bad")
    ids = ["topic", "partition", "offset"]
    distinct = records.select(*ids).distinct()
    assert clean.count() + bad.count() == distinct.count()
    assert clean.select(*ids).intersect(bad.select(*ids)).count() == 0
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "null_value",
        "invalid_value",
        "invalid_key",
    }


def test_resume_twice_leaves_totals_unchanged(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    records = Q.text_log(spark, folder)
    commit_log = f"{workdir}/commits"
    # The commit log starts as a copy of the given one.
    Q.offset_commits(spark, folder).write.parquet(commit_log)
    t1 = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    first = jobs.resume_count(
        records,
        spark.read.parquet(commit_log),
        Q.count_store(spark, folder),
        "counter-v2",
        f"{workdir}/store",
        commit_log,
        commit_time=t1,
    )
    after_first = read_table(spark, f"{workdir}/store")
    expected = Q.resume_counts_from_store(spark, folder)
    assert sorted(after_first.collect()) == sorted(expected.collect())
    second = jobs.resume_count(
        records,
        spark.read.parquet(commit_log),
        after_first,
        "counter-v2",
        f"{workdir}/store",
        commit_log,
        commit_time=t1 + dt.timedelta(hours=1),
    )
    assert second.version == first.version + 1
    assert second.updates.count() == 0
    assert sorted(read_table(spark, f"{workdir}/store").collect()) == sorted(after_first.collect())


def test_rebuild_commits_log_end(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    records = Q.text_log(spark, folder)
    jobs.rebuild_store(records, f"{workdir}/store", "g", f"{workdir}/commits")
    commits = spark.read.parquet(f"{workdir}/commits")
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("e"))
    joined = commits.join(ends, ["topic", "partition"])
    assert joined.where("committed_offset != e").count() == 0
    assert commits.count() == ends.count()
    assert read_table(spark, f"{workdir}/store").count() == Q.word_count(spark, folder).count()


def test_missing_or_mistyped_column_fails(spark, workdir):
    spark.createDataFrame([(b"k", "v")], "key binary, value string").write.parquet(f"{workdir}/bad")
    with pytest.raises(SchemaMismatch, match="value is string"):
        read_records(spark, f"{workdir}/bad")
    with pytest.raises(SchemaMismatch, match="missing column topic"):
        read_records(spark, f"{workdir}/bad")


def test_strict_null_mode_fails_batch(spark):
    from textflow.operators import words

    df = spark.createDataFrame(
        [("t", 0, 0, b"k", None)], "topic string, partition int, offset long, key binary, value binary"
    )
    with pytest.raises(Exception, match="null value"):
        words.split_words(words.decode_records(df), on_null="fail").collect()
    assert words.split_words(words.decode_records(df)).count() == 0


def test_resume_after_a_crash_before_the_commit_counts_once(spark, workdir):
    """A crash between the store write and the commit-log append: the next
    resume starts from the positions kept with the store version."""
    from textflow.sources.topic import read_records

    src, store, log = f"{workdir}/in", f"{workdir}/store", f"{workdir}/commits"
    rows1 = [("text-in", 0, o, b"k", f"alpha beta {o}".encode()) for o in range(5)]
    rows2 = [("text-in", 0, o, b"k", b"alpha gamma") for o in range(5, 8)]
    schema = "topic string, partition int, offset long, key binary, value binary"

    def add(rows, name):
        df = spark.createDataFrame(rows, schema).select(
            "key", "value", "topic", "partition", "offset",
            F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        df.coalesce(1).write.parquet(f"{workdir}/stage-{name}")
        import os
        (part,) = [n for n in os.listdir(f"{workdir}/stage-{name}") if n.endswith(".parquet")]
        os.makedirs(src, exist_ok=True)
        os.rename(f"{workdir}/stage-{name}/{part}", f"{src}/{name}.parquet")

    add(rows1, "a")
    jobs.rebuild_store(read_records(spark, src), store, "g", log)
    add(rows2, "b")
    # The commit log path is a plain file, so the append fails after the new
    # store version is published: the job stops as if it had crashed there.
    with open(f"{workdir}/not-a-folder", "w") as f:
        f.write("x")
    with pytest.raises(Exception):
        jobs.resume_count(
            read_records(spark, src), spark.read.parquet(log), read_table(spark, store),
            "g", store, f"{workdir}/not-a-folder",
        )
    assert committed_versions(spark, store) == [0, 1]
    jobs.resume_count(
        read_records(spark, src), spark.read.parquet(log), read_table(spark, store),
        "g", store, log,
    )
    totals = {r.word: r["count"] for r in read_table(spark, store).collect()}
    assert totals["alpha"] == 8 and totals["gamma"] == 3 and totals["beta"] == 5


def test_batch_folders_are_written_once(spark, workdir):
    from textflow.sources.sinks import completed_batches, write_batch_once

    one = spark.createDataFrame([("a", 1)], "word string, count long")
    two = spark.createDataFrame([("b", 2)], "word string, count long")
    assert write_batch_once(one, f"{workdir}/out/batch_id=0") is True
    # A replayed micro-batch finds its folder complete and writes nothing.
    assert write_batch_once(two, f"{workdir}/out/batch_id=0") is False
    assert write_batch_once(two, f"{workdir}/out/batch_id=1") is True
    assert completed_batches(spark, f"{workdir}/out") == [0, 1]
    rows = sorted(spark.read.parquet(f"{workdir}/out").collect())
    assert [(r.word, r["count"], r.batch_id) for r in rows] == [("a", 1, 0), ("b", 2, 1)]


def test_companions_are_published_with_their_version(spark, workdir):
    from textflow.sources.sinks import read_companion

    store = f"{workdir}/store"
    counts = spark.createDataFrame([("a", 1)], "word string, count long")
    side = spark.createDataFrame([(7,)], "n long")
    v = replace_table(counts, store, companions={"side": side})
    assert read_companion(spark, store, "side", v).collect() == [(7,)]
    assert read_companion(spark, store, "side", v + 1) is None
    # A writer that died before publishing leaves a hidden folder only.
    side.write.parquet(f"{store}/_staged-version-dead/_side")
    assert replace_table(counts, store, companions={"side": side}) == v + 1


def test_two_writers_never_mix_their_rows(spark, workdir):
    from concurrent.futures import ThreadPoolExecutor

    store = f"{workdir}/store"

    def write(n):
        return n, replace_table(spark.range(n, n + 40).repartition(4), store)

    with ThreadPoolExecutor(4) as pool:
        versions = dict(pool.map(write, [0, 100, 200, 300]))
    assert sorted(versions.values()) == [0, 1, 2, 3]
    for n, version in versions.items():
        assert sorted(r.id for r in read_table(spark, store, version=version).collect()) == list(range(n, n + 40))


def test_a_table_derived_from_an_old_version_is_refused(spark, workdir):
    from textflow.sources.sinks import StoreChanged

    store = f"{workdir}/store"
    assert replace_table(spark.range(1), store, after=-1) == 0
    assert replace_table(spark.range(2), store, after=0) == 1
    with pytest.raises(StoreChanged):
        replace_table(spark.range(3), store, after=0)
    assert read_table(spark, store).count() == 2


def test_counts_published_since_the_store_was_read_are_not_lost(spark, data_dir, workdir):
    from textflow.sources.sinks import StoreChanged, read_count_store

    store = f"{workdir}/store"
    records = read_records(spark, f"{data_dir}/sf0.001/text_log.parquet").limit(5)
    commits = spark.createDataFrame([], OFFSET_COMMITS)
    replace_table(spark.createDataFrame([("a", 1)], COUNTS), store)
    stored = read_count_store(spark, store)
    replace_table(spark.createDataFrame([("a", 100)], COUNTS), store)  # another job
    with pytest.raises(StoreChanged):
        jobs.merge_into_store(records, stored, store)
    with pytest.raises(StoreChanged):
        jobs.resume_count(records, commits, stored, "g", store, f"{workdir}/commits")
    assert read_count_store(spark, store).collect() == [("a", 100)]
    assert jobs.merge_into_store(records, read_count_store(spark, store), store) == 2


def test_half_written_batch_folder_is_refused(spark, workdir):
    from textflow.sources.sinks import write_batch_once

    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{workdir}/batch_id=0")
    with pytest.raises(FileExistsError):
        write_batch_once(spark.range(2), f"{workdir}/batch_id=0")


def test_second_quarantine_run_into_the_same_folders_is_refused(spark, workdir):
    rows = spark.createDataFrame([(1, None), (2, "bad")], "n long, reason string")
    jobs.split_by_reason(rows, f"{workdir}/clean", f"{workdir}/quarantine")
    with pytest.raises(FileExistsError):
        jobs.split_by_reason(rows, f"{workdir}/clean", f"{workdir}/quarantine")
    assert spark.read.parquet(f"{workdir}/clean").collect() == [(1, None)]
    assert spark.read.parquet(f"{workdir}/quarantine").collect() == [(2, "bad")]


def test_new_commit_is_the_latest_even_if_the_clock_is_behind(spark):
    late = dt.datetime(2040, 1, 1, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame([("g", late), ("other", late + dt.timedelta(days=1))], "group_id string, commit_time timestamp")
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    assert jobs.time_after(commits, "g", now) == late + dt.timedelta(microseconds=1)
    assert jobs.time_after(commits, "new", now) == now
