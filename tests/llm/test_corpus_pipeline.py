"""The pipeline's stages on small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    """Documents from (doc_id, text, lang)."""
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], SCHEMA).repartition(3)


def test_near_copies_from_80_percent_on_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    close = " ".join([*words[:94], *[f"x{i}" for i in range(10)]])  # shares 90 of 110
    apart = " ".join([*words[:90], *[f"y{i}" for i in range(14)]])  # shares 86 of 114
    docs = table(spark, [(1, " ".join(words), "en"), (2, close, "en"), (3, apart, "en")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


def test_unlabelled_documents_with_a_letter_stay(spark):
    docs = table(spark, [(1, "some text", None), (2, "é", None), (3, "12 !?", None), (4, "", None), (5, None, None)])
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]


def test_repeated_rows_and_null_ids(spark):
    rows = [
        (1, "one text", "en"), (1, "one text", "en"),  # a repeated row
        (2, "two texts", "en"), (2, "a third text", "en"), (3, "A third text", "en"),  # a repeated id
        (None, "no id here", "en"), (None, "no id here", "en"), (None, "nor here", "en"), (None, "two texts", "en"),
    ]
    docs = table(spark, rows)
    want = ["a third text", "no id here", "nor here", "one text", "two texts"]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r.text.lower() for r in kept.collect()) == want
    # A single source has its own size as its target, so every row is taken once.
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in mixed) == sorted((i or 0, t) for i, t, _ in rows)
    languages = corpus_pipeline.identify_languages(spark, docs, "")
    assert languages.count() == len(rows)


# Columns named like helpers of the operators, and one with a dot.
CLASHES = {"score": -7.0, "lang_pred": "x", "fingerprint": 3, "text_sha256": "y", "_row": 4, "_copies": 5, "_copy": 6, "size": 8, "a.b": 9}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_other_columns_and_take_odd_tables(spark, name, stage):
    # Made up for the test: a very long text, and one word without any space.
    rows = [(1, "word and more " * 40_000, "en"), (2, "x" * 300_000, None), (3, "a few words", "de")]
    docs = table(spark, rows).withColumns({c: F.lit(v) for c, v in CLASHES.items()})
    kept = stage(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    found = kept.collect()
    assert {r.doc_id for r in found} == {1, 2, 3} if name != "mixing" else found
    assert all(r[c] == v for r in found for c, v in CLASHES.items())
    assert {(r.doc_id, r.text) for r in found} <= {(i, t) for i, t, _ in rows}
    assert stage(spark, docs.limit(0), "").collect() == []
