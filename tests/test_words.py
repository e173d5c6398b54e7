"""Word operators on a small input built here: the finest changelog, traces
and re-keying."""

from pyspark.sql import functions as F

from textflow.operators import vocabulary, words
from textflow.sources.topic import distinct_records

# (offset, key, value), all in partition 0; offset 1 has a null key.
ROWS = [
    (0, "a", "red fish blue fish"),
    (1, None, "Red boat!"),
    (2, "b", " blue sky"),
    (3, "a", "fish"),
    (4, "c", "!!!"),
]


def _records(spark, rows=ROWS, copies=()):
    data = [("text-in", 0, o, None if k is None else k.encode(), v.encode()) for o, k, v in rows]
    data += [data[i] for i in copies]
    return spark.createDataFrame(
        data, "topic string, partition int, offset long, key binary, value binary"
    )


def test_finest_changelog(spark):
    occ = words.lowercase_words(words.decode_records(distinct_records(_records(spark, copies=(0, 3)))))
    rows = words.count_changelog(occ, block=2).orderBy("partition", "offset", "pos").collect()
    assert len(rows) == 10
    assert [(r.word, r["count"]) for r in rows] == [
        ("red", 1), ("fish", 1), ("blue", 1), ("fish", 2),
        ("red", 2), ("boat", 1),
        ("", 1), ("blue", 2), ("sky", 1),
        ("fish", 3),
    ]


def test_traces_and_rekey(spark):
    occ = words.lowercase_words(words.decode_records(distinct_records(_records(spark))))
    lines = [r.line for r in words.trace_words(occ).orderBy("offset", "pos").collect()]
    assert lines[:6] == [
        "Word: (a, red)", "Word: (a, fish)", "Word: (a, blue)", "Word: (a, fish)",
        "Word: (null, red)", "Word: (null, boat)",
    ]
    assert lines[6] == "Word: (b, )"
    updates = words.trace_updates(words.count_changelog(occ))
    assert updates.where(F.col("line") == "Outgoing record (fish, 3)").count() == 1
    rekeyed = words.rekey_by_word(occ).collect()
    assert all(r.key == r.word == r.value for r in rekeyed)


def test_split_keeps_case_and_counts_by_key(spark):
    decoded = words.decode_records(distinct_records(_records(spark)))
    split = [r.word for r in words.split_words(decoded).where("offset = 1").orderBy("pos").collect()]
    assert split == ["Red", "boat"]
    per_key = {r.key: r.records for r in words.count_by_key(decoded).collect()}
    assert per_key == {"a": 2, "b": 1, "c": 1}


def test_trending_words_skip_rows_without_a_time(spark):
    rows = [("2024-01-01", "a")] * 2 + [("2024-01-08", "a"), ("2024-01-08", "")] + [(None, "a")] * 5
    word_rows = spark.createDataFrame(rows, "day string, word string").selectExpr("cast(day AS timestamp) AS timestamp", "word")
    found = vocabulary.trending_words(word_rows).collect()
    assert [(str(r.week), r["rank"], r.word, r["count"], r.previous_count) for r in found] == [("2024-01-08", 1, "", 1, 0)]
