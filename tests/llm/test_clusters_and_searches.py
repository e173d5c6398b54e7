"""Clusters, benchmark windows and periodic runs against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from textflow.llm.clusters import cluster_vectors, nearest_centroids
from textflow.llm.decontamination import find_contamination
from textflow.llm.queries import summarise_runs
from textflow.llm.runs import collapse_runs, periodic_runs

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_nearest_centroid_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(1)
    points = rng.integers(-6, 6, (3000, 2))
    centroids = rng.integers(-6, 6, (40, 2))  # with ties and equal centroids
    cluster, gap = nearest_centroids(points, centroids)
    apart = ((points[:, None] - centroids[None]) ** 2).sum(2)
    assert (cluster == apart.argmin(1)).all() and (gap == apart.min(1)).all()


def lloyd(vectors, k, rounds):
    """{id: (cluster, distance)}, the inertia of each cluster, the centroids."""
    points = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items()}
    drawn = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [points[i] for i in drawn[:k]]
    for turn in range(rounds + 1):
        gaps = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for i, p in points.items()}
        own = {i: (g.index(min(g)), min(g)) for i, g in gaps.items()}
        for c in range(len(centroids) if turn < rounds else 0):
            held = [points[i] for i in points if own[i][0] == c]
            if held:
                centroids[c] = [sum(x) // len(held) for x in zip(*held)]
    return own, [sum(d for c, d in own.values() if c == j) for j in range(len(centroids))], centroids


@pytest.mark.parametrize("n", [3, 300])
def test_clusters_equal_plain_k_means(spark, n):
    rng = np.random.default_rng(n)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(n, 4)).round(2).tolist())}
    vectors[n] = vectors[0]
    odd = [(900, None), (901, [1.0]), (902, [None, 1.0, 1.0, 1.0]), (903, [float("inf"), 1.0, 1.0, 1.0]), (904, [1e9] * 4)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    table = table.withColumns({"cluster": F.lit("x"), "v": F.lit(0)}).repartition(3)
    own, inertia, centroids = lloyd(vectors, 5, 4)
    found = cluster_vectors(table, 5, 4, width=4).collect()
    assert len(found) == len(vectors)
    for r in found:
        assert (r.cluster, r.distance) == own[r.vec_id] and r.centroid == centroids[r.cluster]
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia))
    assert cluster_vectors(table.limit(0), 5, 4, width=4).count() == 0


# Made up for the tests: items of all lengths, some alike, and texts around them.
ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (2, "over the lazy dog near the old river bank today and tomorrow"),
    (2, "Short item"), (10, "one"), (11, None), (12, " ... "), (None, "nameless row here"), (13, "a a a a a a a a a a a a"),
    (14, " ".join(f"n{i}" for i in range(60))),
]
CLEAN = " ".join(f"w{i % 97} the lazy dog" for i in range(400))
DOCS = [
    None, "", " .. ", "ONE", "One, two; short ITEM!", CLEAN, f"{CLEAN} {ITEMS[0][1].upper()} {CLEAN}", ITEMS[1][1], "a " * 30,
    "n10 n11 n12 n13 n14 n15 n16 n17 n18 n19", "n10 n11 n12 n13 n14 n15 n16 n17 n18", "the nameless row here", "short\nitem é",
    " ".join(f"n{i}" for i in range(5, 50)) + " x " + ITEMS[0][1], "quick brown fox jumps over the lazy dog near the", "ONE",
]


@pytest.mark.parametrize("search_words", [1 << 20, 30])
def test_benchmark_windows_equal_brute_force(spark, search_words):
    rows = [(i % 14, t, "x", 1) for i, t in enumerate(DOCS)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id int, text string, item_id string, n_words int").repartition(3)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = []
    for doc_id, text, _, _ in rows:
        words = re.findall(WORD, lower(text))
        hit, items = set(), set()
        for item, own in ITEMS:
            own = re.findall(WORD, lower(own))
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items |= {str(item)} if item is not None else set()
        want.append((doc_id, len(words), sorted(hit), sorted(items)))
    found = find_contamination(docs, benchmark, search_words=search_words).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert {tuple(r.hit_words) for r in find_contamination(docs, benchmark.limit(0)).collect()} == {()}


def plain_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start : start + length]
            if length >= max(6, 4 * period) and all(own[q:] != own[:-q] for q in range(1, period)):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for n in range(400):
        words = [rng.randrange(1 + n % 4) for _ in range(rng.randrange(60))]
        part = [rng.randrange(3) for _ in range(rng.randrange(1, 9))] * rng.randrange(3, 9)
        words = words[:30] + part + words[30:]
        assert periodic_runs(words) == plain_runs(words)


def test_collapsed_documents(spark):
    rng = random.Random(5)
    chars = [rng.choice(["ab", "c", "é,"]) for _ in range(3000)]
    texts = [None, "", " \n", "a", "go " * 5, "go " * 6, "x  go\tGO go GO go GO go GO y", " ".join(chars), "a b c " * 3000 + "end a b " * 4]
    texts += [f"t{i} " + "one two three four five\n" * i for i in range(6)] + ["go " * 6]
    rows = [(i % 14, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(2)
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in collapse_runs(docs).collect())
    want, digests = [], []
    for i, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(words) if len(words) < 5000 else [(0, 9000, 3), (9000, 12, 3)]
        if len(words) >= 5000:
            runs = periodic_runs([hash(w) for w in words])
            assert runs[0] == (0, 9000, 3)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, runs, kept))
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        milli = 1000 * best[1] // best[2] if runs else None
        digests.append((i, len(runs), *best, milli, *[hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)]))
    assert found == sorted(want)
    assert sorted(map(str, map(tuple, summarise_runs(docs).collect()))) == sorted(map(str, digests))
    assert summarise_runs(docs.limit(0)).count() == 0
