"""Word splitting, lower-casing, decoding and count codecs, on examples and on
random input checked against the JVM's own ``String.split`` and Python's
UTF-8 decoder."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textflow.functions import (
    bytes_to_long,
    decode_text,
    is_utf8,
    long_to_bytes,
    lowercase_words,
    prefix_value,
    update_trace_line,
    word_trace_line,
    words,
)

KELVIN = "K"
DOTTED_I = "İ"

# (text, words, lower-case words)
SPLIT_CASES = [
    ("Hello World", ["Hello", "World"], ["hello", "world"]),
    ("Hello, world!", ["Hello", "world"], ["hello", "world"]),
    (" lead", ["", "lead"], ["", "lead"]),
    ("...a..b..", ["", "a", "b"], ["", "a", "b"]),
    ("", [""], [""]),
    (" ", [], []),
    ("!!!", [], []),
    ("a_b 3.14", ["a_b", "3", "14"], ["a_b", "3", "14"]),
    ("don't re-run", ["don", "t", "re", "run"], ["don", "t", "re", "run"]),
    ("a\tb\nc\n", ["a", "b", "c"], ["a", "b", "c"]),
    ("a\r\nb", ["a", "b"], ["a", "b"]),
    ("Grüße aus Köln", ["Gr", "e", "aus", "K", "ln"], ["gr", "e", "aus", "k", "ln"]),
    ("Über", ["", "ber"], ["", "ber"]),
    ("日本語", [], []),
    ("🙂 ok", ["", "ok"], ["", "ok"]),
    (KELVIN + "elvin", ["", "elvin"], ["kelvin"]),
    (DOTTED_I + "x", ["", "x"], ["i", "x"]),
]


def test_split_examples(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in SPLIT_CASES], "v string")
    got = df.select("v", words("v").alias("w"), lowercase_words("v").alias("lw")).collect()
    by_text = {r.v: (r.w, r.lw) for r in got}
    for text, expected, expected_lower in SPLIT_CASES:
        assert by_text[text] == (expected, expected_lower), text


def test_null_text_gives_null_list(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(words("v").alias("w")).first().w is None


def _java_split(spark, texts):
    pattern = spark._jvm.java.util.regex.Pattern.compile("\\W+")
    return [list(pattern.split(t)) for t in texts]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.text(
            alphabet=st.sampled_from(list("aZ9_ .,!-\t\n\r") + ["é", "ß", "日", "🙂", KELVIN]),
            max_size=12,
        ),
        min_size=1,
        max_size=40,
    )
)
def test_split_matches_jvm_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.w for r in df.select("i", words("v").alias("w")).collect()}
    for i, expected in enumerate(_java_split(spark, texts)):
        assert got[i] == expected, repr(texts[i])


def test_lowercase_before_split_matches_jvm(spark):
    rng = random.Random(7)
    alphabet = list("aB3_ .!-") + ["Ä", KELVIN, "Σ", "ǅ"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.w for r in df.select("i", lowercase_words("v").alias("w")).collect()}
    root = spark._jvm.java.util.Locale.ROOT
    pattern = spark._jvm.java.util.regex.Pattern.compile("\\W+")
    for i, t in enumerate(texts):
        lowered = spark._jvm.org.apache.commons.lang3.StringUtils.lowerCase(t, root)
        assert got[i] == list(pattern.split(lowered)), repr(t)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=16), min_size=1, max_size=60))
def test_decode_matches_python_replacement(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    rows = df.select("i", decode_text("b").alias("s"), is_utf8("b").alias("ok")).collect()
    for r in rows:
        raw = blobs[r.i]
        assert r.s == raw.decode("utf-8", "replace")
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.ok == valid


@pytest.mark.parametrize(
    "raw",
    [b"\xed\xa0\x80", b"\xc0\xaf", b"\xe0\x80\xaf", b"\xf4\x90\x80\x80", b"\x80", b"\xe2\x82"],
)
def test_ill_formed_forms(spark, raw):
    # Surrogates, overlong forms, out-of-range, stray continuation, truncation.
    df = spark.createDataFrame([(raw,)], "b binary")
    r = df.select(decode_text("b").alias("s"), is_utf8("b").alias("ok")).first()
    assert r.ok is False
    assert r.s == raw.decode("utf-8", "replace")


def test_decode_keeps_null_and_empty(spark):
    df = spark.createDataFrame([(None,), (b"",), (b"a\xffb",)], "b binary")
    got = [r.s for r in df.select(decode_text("b").alias("s")).collect()]
    assert got == [None, "", "a�b"]


def test_prefix_renders_null(spark):
    df = spark.createDataFrame([("hi",), (None,), ("",)], "v string")
    got = [r.p for r in df.select(prefix_value("v").alias("p")).collect()]
    assert got == [
        "Transformed in Kafka Streams: hi",
        "Transformed in Kafka Streams: null",
        "Transformed in Kafka Streams: ",
    ]


@pytest.mark.parametrize(
    "n,hexed",
    [
        (1, "0000000000000001"),
        (256, "0000000000000100"),
        (4294967296, "0000000100000000"),
        (9223372036854775807, "7FFFFFFFFFFFFFFF"),
        (-1, "FFFFFFFFFFFFFFFF"),
        (-9223372036854775808, "8000000000000000"),
    ],
)
def test_long_codec_round_trip(spark, n, hexed):
    df = spark.createDataFrame([(n,)], "n long")
    r = df.select(long_to_bytes("n").alias("b")).select(
        F.hex("b").alias("h"), bytes_to_long("b").alias("back")
    ).first()
    assert r.h == hexed
    assert r.back == n


def test_bytes_to_long_needs_eight_bytes(spark):
    df = spark.createDataFrame([(b"\x00\x00\x00\x01",), (None,), (b"abcdefghi",)], "b binary")
    assert [r.n for r in df.select(bytes_to_long("b").alias("n")).collect()] == [None, None, None]


def test_trace_lines(spark):
    df = spark.createDataFrame([("k", "hi", 3), (None, "", 10)], "k string, w string, c long")
    got = df.select(
        word_trace_line("k", "w").alias("a"), update_trace_line("w", "c").alias("b")
    ).collect()
    assert [(r.a, r.b) for r in got] == [
        ("Word: (k, hi)", "Outgoing record (hi, 3)"),
        ("Word: (null, )", "Outgoing record (, 10)"),
    ]
