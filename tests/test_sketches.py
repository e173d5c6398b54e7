"""Approximate word statistics meet their error bounds against exact counts."""

import pytest

from textflow.plans import queries as Q


@pytest.fixture(scope="module")
def exact(spark, data_dir):
    rows = Q.word_count(spark, f"{data_dir}/sf0.01").collect()
    return {r.word: r["count"] for r in rows}


def test_approx_distinct_within_five_percent(spark, data_dir, exact):
    est = Q.approx_distinct_words(spark, f"{data_dir}/sf0.01").first().distinct_words
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_count_min_estimates(spark, data_dir, exact):
    n = sum(exact.values())
    est = {r.word: r["count"] for r in Q.approx_word_counts(spark, f"{data_dir}/sf0.01").collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= c for w, c in exact.items())
    within = sum(1 for w, c in exact.items() if est[w] <= c + 1e-4 * n)
    assert within >= 0.99 * len(exact)


def test_heavy_words(spark, data_dir, exact):
    n = sum(exact.values())
    got = {r.word: r["count"] for r in Q.approx_heavy_words(spark, f"{data_dir}/sf0.01").collect()}
    for w, c in exact.items():
        if c >= 1e-3 * n:
            assert w in got, w
        if c < 9e-4 * n:
            assert w not in got, w
    for w, est in got.items():
        assert exact[w] - 1e-4 * n <= est <= exact[w]


def test_sketches_on_built_rows(spark):
    """Skewed made-up words with copies, nulls and empty values, against a
    brute-force count in Python."""
    import collections
    import random
    import re

    from textflow.operators import sketches, words
    from textflow.sources.topic import distinct_records

    rng = random.Random(17)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    rows = []
    for o in range(4000):
        text = " ".join(rng.choices(vocab, weights, k=rng.randint(0, 12)))
        value = rng.choice([text, text, text, "", None, "!!!", " " + text.upper()])
        rows.append(("t", o % 3, o, None if value is None else value.encode()))
    rows += rows[:300]  # re-delivered copies
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    occurrences = words.lowercase_words(words.decode_records(distinct_records(records)))

    exact = collections.Counter()
    for _, _, _, raw in rows[:4000]:
        if raw is None:
            continue
        t = raw.decode().lower()
        ws = re.findall(r"[A-Za-z0-9_]+", t)
        if t == "" or (ws and not re.match(r"[A-Za-z0-9_]", t)):
            ws = [""] + ws
        exact.update(ws)
    n = sum(exact.values())

    heavy = {r.word: r["count"] for r in sketches.heavy_words(occurrences, share=1e-2, error=1e-3).collect()}
    for w, c in exact.items():
        if c >= 1e-2 * n:
            assert w in heavy
        if c < 9e-3 * n:
            assert w not in heavy
    assert all(exact[w] - 1e-3 * n <= e <= exact[w] for w, e in heavy.items())

    sketch = sketches.count_min_sketch(occurrences, eps=1e-3, delta=1e-3)
    est = {r.word: r["count"] for r in sketches.estimate_counts(
        sketch, occurrences.select("word").distinct(), eps=1e-3, delta=1e-3).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= c for w, c in exact.items())
    assert sum(1 for w, c in exact.items() if est[w] <= c + 1e-3 * n) >= 0.99 * len(exact)

    hll = sketches.approx_distinct_words(occurrences).first().distinct_words
    assert abs(hll - len(exact)) <= 0.05 * len(exact)
