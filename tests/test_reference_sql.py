"""Every query with reference SQL returns exactly the rows of that SQL."""

import os

import pytest

from helpers import bag, duckdb_on, sql_rows
from textflow.plans import queries, stream_queries
from textflow.plans.reference_sql import PHRASE_CANDIDATES_SQL, REFERENCE_SQL, TRENDING_WORDS_SQL

STREAMING = {
    "prefix_stream",
    "split_stream",
    "word_count_stream",
    "read_count_state",
    "traced_word_count_stream",
    "changelog_stream_to_table",
    "null_value_stream",
}


def _query(name):
    module = stream_queries if name in STREAMING else queries
    return getattr(module, name)


def _folders(data_dir):
    folders = [f"{data_dir}/sf0.01"]
    # A small copy of the tables with nulls, repeated rows and repeated keys.
    if os.path.isdir(f"{data_dir}/odd"):
        folders.append(f"{data_dir}/odd")
    return folders


@pytest.fixture(scope="module")
def connections(data_dir):
    return {folder: duckdb_on(folder) for folder in _folders(data_dir)}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference_sql(spark, connections, name):
    for folder, con in connections.items():
        df = _query(name)(spark, folder)
        cols, expected = sql_rows(con, REFERENCE_SQL[name])
        assert df.columns == cols, (folder, name)
        got = bag(df.collect())
        assert got == expected, (folder, name, list((got - expected).items())[:3],
                                 list((expected - got).items())[:3])


def test_trending_words_equal_reference_sql(spark, connections):
    for folder, con in connections.items():
        want = sorted(con.execute(TRENDING_WORDS_SQL).fetchall())
        found = sorted(map(tuple, queries.trending_words(spark, folder).collect()))
        assert want and [r[:5] for r in found] == [r[:5] for r in want]
        assert [r[5] for r in found] == pytest.approx([r[5] for r in want])


def test_phrase_candidates_equal_reference_sql(spark, connections):
    for folder, con in connections.items():
        want = sorted(con.execute(PHRASE_CANDIDATES_SQL).fetchall())
        found = sorted(map(tuple, queries.phrase_candidates(spark, folder).collect()))
        assert want and [r[:3] for r in found] == [r[:3] for r in want]
        assert [r[3] for r in found] == pytest.approx([r[3] for r in want])


def test_duckdb_repair_matches_python_decoder():
    """The DuckDB expression the reference SQL decodes with gives exactly
    Python's U+FFFD replacement, on made-up byte strings of every kind."""
    import random

    import duckdb

    from textflow.plans.reference_sql import repaired_text, well_formed

    rng = random.Random(23)
    pieces = [b"a", b" ", b"\x80", b"\xbf", b"\xc0", b"\xc1\xbf", b"\xc2", b"\xc3\xa9", b"\xe0",
              b"\xe0\xa0", b"\xe2\x82\xac", b"\xe2\x84\xaa", b"\xed\x9f", b"\xed\xa0", b"\xee\x80",
              b"\xef\xbf\xbd", b"\xf0", b"\xf0\x90", b"\xf0\x9f\x98\x80", b"\xf3\xa0\x80", b"\xf4\x8f",
              b"\xf4\x90", b"\xf5", b"\xff"]
    blobs = [b"", None] + [
        b"".join(rng.choice(pieces) for _ in range(rng.randint(1, 9))) for _ in range(3000)
    ]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, b BLOB)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(blobs)))
    rows = con.execute(f"SELECT i, {repaired_text('b')}, {well_formed('b')} FROM t ORDER BY i").fetchall()
    for i, text, ok in rows:
        raw = blobs[i]
        if raw is None:
            assert text is None
            continue
        assert text == raw.decode("utf-8", "replace"), raw
        try:
            raw.decode("utf-8")
            assert ok
        except UnicodeDecodeError:
            assert not ok
