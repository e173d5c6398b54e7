"""Jobs that mend topics, and word statistics, on small made-up topics."""

import datetime as dt

import pytest

from textflow.operators.vocabulary import likely_misspellings, phrase_candidates
from textflow.plans import repairs
from textflow.plans.jobs import word_counts
from textflow.schemas import ENVELOPE, OFFSET_COMMITS
from textflow.sources.sinks import StoreChanged, read_table, replace_table

T0 = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def topic(spark, rows):
    """Records of (key, value, partition, offset)."""
    full = [(k, v, "t", p, o, T0 + dt.timedelta(seconds=o), 0) for k, v, p, o in rows]
    return spark.createDataFrame(full, ENVELOPE)


def log_rows(spark, path):
    return spark.read.parquet(path).select(*ENVELOPE.fieldNames())


def test_corrected_counts_need_no_second_correction(spark, workdir):
    records = topic(spark, [(None, b"a b a", 0, 3), (None, b"a b a", 0, 3), (None, None, 0, 4), (b"k", b"c", 1, 0)])
    def eight(n):
        return n.to_bytes(8, "big")

    log = topic(
        spark,
        [(b"a", eight(4), 0, 0), (b"b", eight(1), 0, 7), (b"gone", eight(2), 1, 5), (b"c", eight(1), 1, 6), (b"c", None, 1, 9),
         (b"Other app", eight(5), 0, 8), (b"b", b"text", 0, 9), (None, None, 0, 10)],
    )
    repairs.correct_counts(records, log, f"{workdir}/first")
    sent = {r.word: r for r in spark.read.parquet(f"{workdir}/first").collect()}
    assert {w: (r.published_count, r["count"], r.value) for w, r in sent.items()} == {
        "a": (4, 2, eight(2)), "c": (0, 1, eight(1)), "gone": (2, 0, None),
    }
    whole = log.unionByName(log_rows(spark, f"{workdir}/first"))
    assert whole.select("topic", "partition", "offset").distinct().count() == whole.count()
    repairs.correct_counts(records, whole, f"{workdir}/second")
    assert spark.read.parquet(f"{workdir}/second").count() == 0
    # An empty output topic gets every word, from offset 0 on.
    repairs.correct_counts(records, log.limit(0), f"{workdir}/new", topic="counts")
    fresh = spark.read.parquet(f"{workdir}/new").orderBy("offset").collect()
    assert [(r.topic, r.partition, r.offset) for r in fresh] == [("counts", 0, i) for i in range(3)]


def test_erased_keys_leave_the_log_and_the_counts(spark, workdir):
    # "�" decodes like the ill-formed key b"\xff", but is another key.
    records = topic(
        spark,
        [(b"x", b"one two", 0, 0), (b"x", b"one two", 0, 0), (b"X", b"one", 0, 1), (None, b"one", 0, 2), (b"\xff", b"two", 0, 3),
         (b"x", None, 0, 4)],
    )
    store = f"{workdir}/log"
    replace_table(records, store)
    log = read_table(spark, store)
    repairs.erase_keys(log, ["x", "�", "unknown"], store, f"{workdir}/updates")
    sent = {r.word: (r.erased_count, r["count"], r.value) for r in spark.read.parquet(f"{workdir}/updates").collect()}
    assert sent == {"one": (1, 2, (2).to_bytes(8, "big")), "two": (1, 1, (1).to_bytes(8, "big"))}
    kept = read_table(spark, store)
    assert sorted(r.offset for r in kept.collect()) == [1, 2, 3]
    assert {r.word: r["count"] for r in word_counts(kept).collect()} == {"one": 2, "two": 1}
    with pytest.raises(StoreChanged):  # ``log`` is no longer the newest version
        repairs.erase_keys(log, ["X"], store, f"{workdir}/late")
    repairs.erase_keys(kept, [], store, f"{workdir}/none")
    assert read_table(spark, store).count() == 3 and spark.read.parquet(f"{workdir}/none").count() == 0


def test_groups_go_on_at_the_same_record_of_a_restored_topic(spark, workdir):
    old = {0: [5, 6, 9, 300_000, 300_001], 1: [0, 2]}
    rows = [(None, f"{p} {o}".encode(), p, o) for p, offsets in old.items() for o in offsets]
    records = topic(spark, [*rows, rows[2]])
    commits = [("a", 0, 9, 0), ("a", 0, 7, 1), ("a", 1, 3, 0), ("b", 0, 300_002, 0), ("c", 0, 300_003, 0), ("c", 7, 4, 0)]
    commits = spark.createDataFrame([(g, "t", p, o, T0 + dt.timedelta(hours=h)) for g, p, o, h in commits], OFFSET_COMMITS)
    repairs.restore_topic(records, commits, f"{workdir}/log", f"{workdir}/commits")
    restored = spark.read.parquet(f"{workdir}/log")
    found = {(r.partition, r.offset): (r.old_offset, bytes(r.value).decode()) for r in restored.collect()}
    assert found == {(p, i): (o, f"{p} {o}") for p, offsets in old.items() for i, o in enumerate(offsets)}
    moved = {(r.group_id, r.partition): r.committed_offset for r in spark.read.parquet(f"{workdir}/commits").collect()}
    assert moved == {("a", 0): 2, ("a", 1): 2, ("b", 0): 5, ("c", 0): 0, ("c", 7): 0}
    again = repairs.renumbered_records(restored.drop("old_offset"))
    assert again.where("offset <> old_offset").count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    at = [i for i in range(len(a)) if a[i] != b[i]]
    return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])


def test_misspellings_equal_those_of_all_pairs(spark):
    counts = {
        "street": 200, "stret": 3, "streeet": 20, "steret": 21, "strxet": 1, "stxxet": 1, "streets": 200, "treet": 2, "strete": 1,
        "straße": 40, "strasse": 4, "strase": 2, "𝄞word": 1, "words": 30, "wodrs": 3, "sword": 31, "wors": 1, "aaaaa": 50, "aaaaaa": 5,
        "éclair": 10, "eclair": 1, "wor1ds": 1, "заказ": 20, "закас": 2,
    }
    text = [(f"{word} " * n,) for word, n in counts.items()] + [(None,), ("",)]
    part = {w: n for w, n in counts.items() if len(w) >= 5 and w.isalpha()}
    want = set()
    for word, n in part.items():
        better = [(-m, other) for other, m in part.items() if m >= 10 * n and one_edit(word, other)]
        if better:
            want.add((word, n, min(better)[1], -min(better)[0]))
    assert len(want) > 8
    assert set(map(tuple, likely_misspellings(spark.createDataFrame(text, "value string")).collect())) == want


def test_phrases_and_their_lift(spark):
    text = [("New York, new YORK",)] * 3 + [("a new day",), ("york",), ("__ a",), (None,), ("",)]
    # Pairs: new york 6, york new 3, a new 1, new day 1.
    found = phrase_candidates(spark.createDataFrame(text, "value string")).collect()
    assert [tuple(r) for r in found] == [("new", "york", 6, pytest.approx(6 * 11 / (7 * 6)))]
    for empty in (text[-2:], text[4:5]):
        assert phrase_candidates(spark.createDataFrame(empty, "value string")).count() == 0
