"""Streaming queries over archives that are folders of several parquet files."""

import datetime as dt

import pytest

from textflow.plans import queries, stream_queries
from textflow.schemas import ENVELOPE

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def record(offset, key, value, topic="t"):
    return (key, value, topic, offset % 2, offset, T0 + dt.timedelta(seconds=offset), 0)


@pytest.fixture
def folder(spark, workdir):
    """Archives of an input and an output topic, made up for the test."""
    texts = [b"Red fish, blue fish", None, b" blue sky", b"", b"red \xff boat", None]
    text_log = [record(n, b"k%d" % n if n % 3 else None, text) for n, text in enumerate(texts)]
    counts = [(b"red", 1), (b"fish", 1), (b"red", 2), (b"fish", None), (b"sky", 4)]
    output_log = [record(n, word, n_words and n_words.to_bytes(8, "big")) for n, (word, n_words) in enumerate(counts)]
    for name, rows in (("text_log", text_log), ("output_log", output_log)):
        spark.createDataFrame(rows, ENVELOPE).repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_changelog_stream_to_table(spark, folder):
    table = stream_queries.changelog_stream_to_table(spark, folder)
    assert rows(table, "word", "count") == [("red", 2), ("sky", 4)]


def test_null_value_stream(spark, folder):
    found = stream_queries.null_value_stream(spark, folder)
    assert rows(found, "partition", "offset", "key") == [(1, 1, b"k1"), (1, 5, b"k5")]


def test_prefix_stream(spark, folder):
    sent = {r.offset: (r.key, r.value) for r in stream_queries.prefix_stream(spark, folder).collect()}
    start = b"Transformed in Kafka Streams: "
    assert len(sent) == 6
    assert sent[0] == (None, start + b"Red fish, blue fish")
    assert sent[1] == (b"k1", start + b"null")
    assert sent[4] == (b"k4", start + "red \ufffd boat".encode())


def test_read_count_state(spark, folder):
    found = stream_queries.read_count_state(spark, folder)
    assert rows(found, "word", "count") == rows(queries.word_count(spark, folder), "word", "count")
    assert ("fish", 2) in rows(found, "word", "count")


def test_split_stream(spark, folder):
    sent = stream_queries.split_stream(spark, folder).where("offset IN (0, 2)")
    words = [(0, b"Red"), (0, b"fish"), (0, b"blue"), (0, b"fish"), (2, b""), (2, b"blue"), (2, b"sky")]
    assert [(r.offset, r.value) for r in sent.orderBy("offset", "pos").collect()] == words


def test_traced_word_count_stream(spark, folder):
    found = rows(stream_queries.traced_word_count_stream(spark, folder), "word", "count", "lines")
    assert found == [("", 2, 2), ("blue", 2, 2), ("boat", 1, 1), ("fish", 2, 2), ("red", 2, 2), ("sky", 1, 1)]


def test_word_count_stream(spark, folder):
    found = {r.word: r.value for r in stream_queries.word_count_stream(spark, folder).collect()}
    assert found == {
        word: n.to_bytes(8, "big") for word, n in {"": 2, "blue": 2, "boat": 1, "fish": 2, "red": 2, "sky": 1}.items()
    }
