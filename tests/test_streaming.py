"""Streaming jobs on small staged inputs: one parquet file per micro-batch."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from textflow.functions.text import encode_text
from textflow.operators import changelog as changelog_ops
from textflow.operators import words
from textflow.sources.topic import distinct_records, read_record_stream, read_records
from textflow.streaming import jobs
from textflow.streaming.state import read_count_state

ARROW_ENVELOPE = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# (offset, key, value) per micro-batch, all in partition 0 of one topic.
BATCHES = [
    [(0, "a", "red fish blue fish"), (1, None, "Red boat!")],
    [(2, "b", " blue sky"), (3, "a", "fish")],
    [(4, "c", "!!!")],
]

EXPECTED_UPDATES = {
    0: {"blue": 1, "boat": 1, "fish": 2, "red": 2},
    1: {"": 1, "blue": 2, "fish": 3, "sky": 1},
}
FINAL = {"": 1, "blue": 2, "boat": 1, "fish": 3, "red": 2, "sky": 1}


def _enc(s):
    return None if s is None else s.encode("utf-8")


def stage(folder, index, rows, topic="text-in", partition=0):
    """Writes one micro-batch file with a later modification time than the last."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "key": [_enc(k) for _, k, _ in rows],
            "value": [_enc(v) for _, _, v in rows],
            "topic": [topic] * len(rows),
            "partition": [partition] * len(rows),
            "offset": [o for o, _, _ in rows],
            "timestamp": [T0 + dt.timedelta(seconds=o) for o, _, _ in rows],
            "timestampType": [0] * len(rows),
        },
        schema=ARROW_ENVELOPE,
    )
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))
    return path


def _source(spark, folder):
    return read_record_stream(spark, folder, max_files_per_trigger=1)


def _updates(spark, sink):
    rows = spark.read.parquet(sink).select("batch_id", "word", "count").collect()
    out = {}
    for r in rows:
        out.setdefault(r.batch_id, {})[r.word] = r["count"]
    return out


def _run(query):
    query.awaitTermination()
    return query


NOW = {"availableNow": True}


def test_word_count_stream_batches(spark, workdir):
    src = f"{workdir}/in"
    for i, b in enumerate(BATCHES):
        stage(src, i, b)
    _run(jobs.word_count_stream(_source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW))
    assert _updates(spark, f"{workdir}/out") == EXPECTED_UPDATES
    values = spark.read.parquet(f"{workdir}/out").select(
        "word", F.hex("key").alias("k"), F.hex("value").alias("v"), "count"
    ).collect()
    for r in values:
        assert r.k == r.word.encode().hex().upper()
        assert int(r.v, 16) == r["count"] and len(r.v) == 16


def test_restart_continues_and_idle_restart_emits_nothing(spark, workdir):
    src, out, ck = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ck"
    for i, b in enumerate(BATCHES):
        stage(src, i, b)
        _run(jobs.word_count_stream(_source(spark, src), out, ck, NOW))
    _run(jobs.word_count_stream(_source(spark, src), out, ck, NOW))
    assert _updates(spark, out) == EXPECTED_UPDATES
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=1"]


def test_crash_between_write_and_commit_counts_once(spark, workdir):
    src, out, ck = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ck"
    for i, b in enumerate(BATCHES[:2]):
        stage(src, i, b)
    _run(jobs.word_count_stream(_source(spark, src), out, ck, NOW))
    # Batch 1 was written but its commit is lost, as if the driver died there.
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    _run(jobs.word_count_stream(_source(spark, src), out, ck, NOW))
    updates = _updates(spark, out)
    assert updates == EXPECTED_UPDATES
    assert sum(len(v) for v in updates.values()) == 8


def test_redelivered_copy_is_counted_once(spark, workdir):
    src = f"{workdir}/in"
    stage(src, 0, BATCHES[0])
    stage(src, 1, BATCHES[1] + [BATCHES[0][0]])  # offset 0 delivered again
    stage(src, 2, BATCHES[2])
    _run(jobs.word_count_stream(_source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW))
    final = {}
    for r in spark.read.parquet(f"{workdir}/out").collect():
        final[r.word] = max(final.get(r.word, 0), r["count"])
    assert final == FINAL


def test_strict_mode_stops_on_null_value(spark, workdir):
    src = f"{workdir}/in"
    stage(src, 0, [(0, "k", "hi"), (1, "k", None)])
    q = jobs.word_count_stream(
        _source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW, on_null="fail"
    )
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()


def test_null_values_are_reported_and_skipped(spark, workdir):
    src = f"{workdir}/in"
    stage(src, 0, [(0, "k", "hi"), (1, "k", None), (2, None, "")])
    q = _run(jobs.word_count_stream(_source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW))
    metrics = [p["observedMetrics"][jobs.INPUT_METRICS] for p in q.recentProgress if p.get("observedMetrics")]
    assert metrics and metrics[0]["null_values"] == 1 and metrics[0]["records"] == 3
    assert _updates(spark, f"{workdir}/out") == {0: {"hi": 1, "": 1}}


def test_traced_count(spark, workdir):
    src = f"{workdir}/in"
    for i, b in enumerate(BATCHES):
        stage(src, i, b)
    job = jobs.traced_word_count_stream(
        _source(spark, src),
        f"{workdir}/out",
        f"{workdir}/ck",
        NOW,
        word_trace=f"{workdir}/wt",
        update_trace=f"{workdir}/ut",
    )
    job.await_termination()
    assert _updates(spark, f"{workdir}/out") == EXPECTED_UPDATES
    lines = [
        p["observedMetrics"][jobs.WORD_TRACE_METRICS]["lines"]
        for p in job.word_trace.recentProgress
        if p.get("observedMetrics")
    ]
    assert sum(lines) == 10
    wt = spark.read.parquet(f"{workdir}/wt")
    assert wt.count() == 10
    assert "Word: (null, boat)" in {r.line for r in wt.collect()}
    ut = spark.read.parquet(f"{workdir}/ut")
    assert ut.groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 4), (1, 4)]
    assert "Outgoing record (fish, 3)" in {r.line for r in ut.collect()}
    # A restart with no new input writes no trace line again.
    jobs.traced_word_count_stream(
        _source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW,
        word_trace=f"{workdir}/wt", update_trace=f"{workdir}/ut",
    ).await_termination()
    assert spark.read.parquet(f"{workdir}/wt").count() == 10
    assert spark.read.parquet(f"{workdir}/ut").count() == 8


def test_prefix_and_split_streams_equal_batch(spark, workdir):
    src = f"{workdir}/in"
    for i, b in enumerate(BATCHES):
        stage(src, i, b + ([(9, "z", None)] if i == 2 else []))
    _run(jobs.prefix_stream(_source(spark, src), f"{workdir}/p", f"{workdir}/pck", NOW))
    _run(jobs.split_stream(_source(spark, src), f"{workdir}/s", f"{workdir}/sck", NOW))
    decoded = words.decode_records(distinct_records(read_records(spark, src)))
    prefixed = words.prefix_records(decoded).select(
        "partition", "offset", encode_text("key").alias("key"), encode_text("value").alias("value")
    )
    split = words.split_words(decoded).select(
        "partition", "offset", "pos", encode_text("key").alias("key"), encode_text("word").alias("value")
    )
    assert sorted(spark.read.parquet(f"{workdir}/p").collect()) == sorted(prefixed.collect())
    assert sorted(spark.read.parquet(f"{workdir}/s").collect()) == sorted(split.collect())
    assert spark.read.parquet(f"{workdir}/p").where("offset = 9").first().value == (
        b"Transformed in Kafka Streams: null"
    )


def test_read_count_state(spark, workdir):
    src, ck = f"{workdir}/in", f"{workdir}/ck"
    for i, b in enumerate(BATCHES):
        stage(src, i, b)
    _run(jobs.word_count_stream(_source(spark, src), f"{workdir}/out", ck, NOW))
    before = sorted(os.path.join(d, f) for d, _, fs in os.walk(ck) for f in fs)
    first = {r.word: r["count"] for r in read_count_state(spark, ck).collect()}
    second = {r.word: r["count"] for r in read_count_state(spark, ck).collect()}
    after = sorted(os.path.join(d, f) for d, _, fs in os.walk(ck) for f in fs)
    assert first == FINAL == second
    assert before == after


def test_changelog_table_stream(spark, workdir):
    src = f"{workdir}/in"

    def le(n):
        return n.to_bytes(8, "big", signed=True)

    # Made-up count changelog: two partitions, a tombstone, a replayed lower total.
    p0 = [(0, "a", le(1)), (1, "b", le(1)), (2, "a", le(2))]
    p1 = [(0, "b", le(5)), (1, "c", le(1)), (2, "c", None)]
    later = [(3, "a", le(1)), (4, "x", b"text"), (5, None, le(3))]

    def stage_raw(i, rows, partition):
        table = pa.table(
            {
                "key": [None if k is None else k.encode() for _, k, _ in rows],
                "value": [v for _, _, v in rows],
                "topic": ["text-out"] * len(rows),
                "partition": [partition] * len(rows),
                "offset": [o for o, _, _ in rows],
                "timestamp": [T0 + dt.timedelta(minutes=10 * partition + o) for o, _, _ in rows],
                "timestampType": [0] * len(rows),
            },
            schema=ARROW_ENVELOPE,
        )
        path = os.path.join(src, f"part-{i:04d}.parquet")
        os.makedirs(src, exist_ok=True)
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10,) * 2)

    stage_raw(0, p0, 0)
    stage_raw(1, p1, 1)
    stage_raw(2, later, 0)
    _run(jobs.changelog_table_stream(_source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW))
    got = {r.word: r["count"] for r in jobs.read_changelog_table(spark, f"{workdir}/out").collect()}
    batch = changelog_ops.latest_per_word(changelog_ops.decode_changelog(read_records(spark, src)))
    assert got == {r.word: r["count"] for r in batch.collect()}
    # b: partition 1 is later in time; c: deleted; a: the later, lower total wins.
    assert got == {"a": 1, "b": 5}


def test_stream_over_real_topic_equals_batch_count(spark, data_dir, workdir):
    """The topic cut into one file per Kafka partition, one micro-batch each:
    totals rise strictly per word and end at the batch word count."""
    from textflow.plans import queries as Q

    folder = f"{data_dir}/sf0.01"
    src = f"{workdir}/in"
    records = read_records(spark, f"{folder}/text_log.parquet")
    parts = sorted(r.partition for r in records.select("partition").distinct().collect())
    for i, p in enumerate(parts):
        out = f"{workdir}/stage-{p}"
        records.where(F.col("partition") == p).coalesce(1).write.parquet(out)
        (name,) = [n for n in os.listdir(out) if n.endswith(".parquet")]
        os.makedirs(src, exist_ok=True)
        os.rename(f"{out}/{name}", f"{src}/part-{i:04d}.parquet")
        os.utime(f"{src}/part-{i:04d}.parquet", (1_700_000_000 + i * 10,) * 2)
    _run(jobs.word_count_stream(_source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW))
    updates = spark.read.parquet(f"{workdir}/out").select("batch_id", "word", "count")
    assert updates.select("batch_id").distinct().count() == len(parts)
    per_word = {}
    for r in updates.orderBy("batch_id").collect():
        per_word.setdefault(r.word, []).append(r["count"])
    assert all(all(a < b for a, b in zip(v, v[1:])) for v in per_word.values())
    final = {w: v[-1] for w, v in per_word.items()}
    assert final == {r.word: r["count"] for r in Q.word_count(spark, folder).collect()}


def test_old_timestamps_still_count(spark, workdir):
    src = f"{workdir}/in"
    stage(src, 0, [(10, "k", "late news")])
    # A later micro-batch brings a record stamped years before the others.
    table = pa.table(
        {
            "key": [b"k"],
            "value": [b"news"],
            "topic": ["text-in"],
            "partition": [0],
            "offset": [11],
            "timestamp": [dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)],
            "timestampType": [0],
        },
        schema=ARROW_ENVELOPE,
    )
    pq.write_table(table, f"{src}/part-0001.parquet")
    os.utime(f"{src}/part-0001.parquet", (1_700_000_100,) * 2)
    _run(jobs.word_count_stream(_source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW))
    assert _updates(spark, f"{workdir}/out") == {0: {"late": 1, "news": 1}, 1: {"news": 2}}


def test_approx_stream_bounds(spark, data_dir, workdir):
    """Misra-Gries estimates kept across micro-batches undercount each word by
    at most error x (words so far), and never overcount."""
    from textflow.plans import queries as Q

    folder = f"{data_dir}/sf0.01"
    src = f"{workdir}/in"
    records = read_records(spark, f"{folder}/text_log.parquet")
    for i, p in enumerate(sorted(r.partition for r in records.select("partition").distinct().collect())):
        out = f"{workdir}/stage-{p}"
        records.where(F.col("partition") == p).coalesce(1).write.parquet(out)
        (name,) = [n for n in os.listdir(out) if n.endswith(".parquet")]
        os.makedirs(src, exist_ok=True)
        os.rename(f"{out}/{name}", f"{src}/part-{i:04d}.parquet")
        os.utime(f"{src}/part-{i:04d}.parquet", (1_700_000_000 + i * 10,) * 2)
    error = 1e-3
    _run(jobs.approx_word_count_stream(
        _source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW, error=error, top=50
    ))
    exact = {r.word: r["count"] for r in Q.word_count(spark, folder).collect()}
    n = sum(exact.values())
    rows = jobs.read_top_words(spark, f"{workdir}/out").collect()
    assert len(rows) == 50 and all(r.total_words == n for r in rows)
    for r in rows:
        assert exact[r.word] - error * n <= r["count"] <= exact[r.word]
    heaviest = sorted(exact, key=exact.get, reverse=True)[:10]
    assert set(heaviest) <= {r.word for r in rows}


def test_state_partitions_are_fixed_for_the_checkpoint(spark, workdir):
    src, ck = f"{workdir}/in", f"{workdir}/ck"
    stage(src, 0, BATCHES[0])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    _run(jobs.word_count_stream(_source(spark, src), f"{workdir}/out", ck, NOW, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    meta = spark.read.format("state-metadata").load(ck).collect()
    assert meta and {r.numPartitions for r in meta} == {3}
    assert {r.word: r["count"] for r in read_count_state(spark, ck).collect()} == EXPECTED_UPDATES[0]


def test_changelog_table_stream_resumes(spark, data_dir, workdir):
    """The output topic cut into two files by offset, read in two runs of the
    same checkpoint, gives the table of one batch read over all of it."""
    folder = f"{data_dir}/sf0.01"
    log = read_records(spark, f"{folder}/output_log.parquet")
    src = f"{workdir}/in"
    os.makedirs(src)
    for i, cond in enumerate([F.col("offset") < 400, F.col("offset") >= 400]):
        out = f"{workdir}/stage-{i}"
        log.where(cond).coalesce(1).write.parquet(out)
        (name,) = [n for n in os.listdir(out) if n.endswith(".parquet")]
        os.rename(f"{out}/{name}", f"{src}/part-{i:04d}.parquet")
        os.utime(f"{src}/part-{i:04d}.parquet", (1_700_000_000 + i * 10,) * 2)
        _run(jobs.changelog_table_stream(_source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW))
    assert sorted(os.listdir(f"{workdir}/out")) == ["batch_id=0", "batch_id=1"]
    got = {r.word: r["count"] for r in jobs.read_changelog_table(spark, f"{workdir}/out").collect()}
    expected = changelog_ops.latest_per_word(changelog_ops.decode_changelog(log))
    assert got == {r.word: r["count"] for r in expected.collect()}


def test_without_dedupe_no_record_state_is_kept(spark, workdir):
    src, ck = f"{workdir}/in", f"{workdir}/ck"
    for i, b in enumerate(BATCHES):
        stage(src, i, b)
    _run(jobs.word_count_stream(_source(spark, src), f"{workdir}/out", ck, NOW, dedupe=False))
    assert _updates(spark, f"{workdir}/out") == EXPECTED_UPDATES
    names = {r.operatorName for r in spark.read.format("state-metadata").load(ck).collect()}
    assert names == {"stateStoreSave"}


def test_null_value_report(spark, workdir):
    import time

    src = f"{workdir}/in"
    stage(src, 0, [(0, "k", "hi"), (1, "k", None), (2, None, None)])
    report = jobs.report_null_values(spark)
    try:
        _run(jobs.word_count_stream(
            _source(spark, src), f"{workdir}/out", f"{workdir}/ck", NOW, query_name="nulls_test"
        ))
        deadline = time.time() + 30
        while not report.reports and time.time() < deadline:
            time.sleep(0.2)
        assert report.reports == [("nulls_test", 0, 2, 3)]
    finally:
        spark.streams.removeListener(report)


def test_changelog_state_equals_emitted_table(spark, data_dir, workdir):
    from textflow.streaming.state import read_changelog_state

    src = f"{data_dir}/odd"
    _run(jobs.changelog_table_stream(
        read_record_stream(spark, src, file_glob="output_log.parquet"),
        f"{workdir}/out", f"{workdir}/ck", NOW,
    ))
    from_state = sorted(read_changelog_state(spark, f"{workdir}/ck").collect())
    from_sink = sorted(jobs.read_changelog_table(spark, f"{workdir}/out").collect())
    assert from_state == from_sink and from_state


def test_changelog_updates_are_net_changes_of_each_micro_batch(spark, workdir):
    import struct

    from textflow.schemas import ENVELOPE
    from textflow.sources.topic import read_record_stream

    # Made up for the test: totals, repeats, deletes, and text of other writers.
    batches = [
        [("a", 1), ("a", 2), ("b", 1), ("gone", 5), ("gone", None), ("c", 7)],
        [("a", 2), ("b", None), ("x", "text"), ("c", 8), ("c", 7)],
        [],
        [("b", 3), ("c", None), ("gone", None), ("a", 4)],
    ]
    want = [(0, "a", 2), (0, "b", 1), (0, "c", 7), (1, "b", None), (3, "a", 4), (3, "b", 3), (3, "c", None)]
    offset = 0
    for rows in batches:
        records = []
        for word, count in rows:
            value = struct.pack(">q", count) if isinstance(count, int) else count and count.encode()
            records.append((word.encode(), value, "t", 0, offset, None, 0))
            offset += 1
        spark.createDataFrame(records, ENVELOPE).repartition(2).write.mode("append").parquet(f"{workdir}/in")
        source = read_record_stream(spark, f"{workdir}/in")
        jobs.changelog_updates_stream(
            source, f"{workdir}/out", f"{workdir}/checkpoint", {"availableNow": True}, state_partitions=2
        ).awaitTermination()
    found = spark.read.parquet(f"{workdir}/out").collect()
    assert sorted(((r.batch_id, r.word, r["count"]) for r in found), key=str) == sorted(want, key=str)
    assert all(r.deleted == (r["count"] is None) for r in found)


def test_state_settings_fill_in_only_what_the_session_leaves_open(spark):
    session = spark.newSession()
    name = "spark.sql.streaming.stateStore.rocksdb."
    for key in ("changelogCheckpointing.enabled", "trackTotalNumberOfRows"):
        session.conf.unset(name + key)
    session.conf.set(name + "trackTotalNumberOfRows", "true")
    jobs.use_rocksdb_state(session)
    assert session.conf.get(name + "changelogCheckpointing.enabled") == "true"
    assert session.conf.get(name + "trackTotalNumberOfRows") == "true"
    session.conf.unset(name + "trackTotalNumberOfRows")
    jobs.use_rocksdb_state(session)
    assert session.conf.get(name + "trackTotalNumberOfRows") == "false"
