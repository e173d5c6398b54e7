"""The corpus operators against brute force, on small tables with odd rows."""

import hashlib
import itertools
import os
import re

import numpy as np
import pytest
import tiktoken

from textflow.llm.bpe import decode, encode, piece_starts, read_ranks
from textflow.llm.components import connected_components
from textflow.llm.exact_dedup import exact_duplicates, merge_counts, pack_filter, unpack_filter
from textflow.llm.language import learn_languages, predict_language
from textflow.llm.licences import scan_licences
from textflow.llm.lines import drop_repeated_lines
from textflow.llm.mixing import mix_sources
from textflow.llm.near_dedup import near_duplicates
from textflow.llm.neighbours import nearest_neighbours
from textflow.llm.passages import remove_repeated_passages
from textflow.llm.queries import VOCABULARY, word_count
from textflow.llm.sharding import add_shard, assign_shards, even_tree, shard_of
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, kept string, ids string, _c0 int"
WORDS = [f"w{i:03d}" for i in range(400)]
# Made up for the tests: null, empty, blank, tiny, repeated and very long texts.
LONG = " ".join(WORDS)
TEXTS = [
    None, "", " \n\t", "a", "A", "b c", LONG, LONG.upper(), LONG + " end", "x" * 50_000, "don't  we'll\n\n 12 é中!?",
    "\n".join(["same line of text here", "", "another line", "same line of text here"]), LONG[300:900] + " tail",
    "MIT License; Apache License, the General Public License. mit-license",
]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_tokens_equal_the_library_and_decode_to_the_text(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ranks = read_ranks(path)
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(decode(encode(docs, ranks), ranks))
    for i, text in enumerate(TEXTS):
        assert found[i].ids == known.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
        sizes = [len(known.decode_single_token_bytes(t)) for t in found[i].ids]
        assert found[i].token_offsets == list(itertools.accumulate([0, *sizes]))[:-1]
        assert found[i].kept == "x"
    assert encode(empty, ranks).count() == 0


def test_letters_and_numbers_of_all_scripts_equal_the_library():
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(f"a{c}1{c}" for c in every)
    ranks = {bytes([b]): b for b in range(256)}
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    cuts = np.flatnonzero(piece_starts(chars, np.arange(len(chars)) == 0))
    # The library tells where its pieces start through a pattern for each class.
    letters, numbers = (
        set(bytes(tiktoken.Encoding("test", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary("".join(every))).decode())
        for p in (r"\p{L}", r"\p{N}")
    )
    starts = set(cuts.tolist())
    for i, c in enumerate(every):
        assert (4 * i + 1 not in starts) == (c in letters), hex(ord(c))
        assert (4 * i + 3 not in starts) == (c in numbers), hex(ord(c))


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 58, 3000, np.uint64)
    values = np.append(values, values[:500])
    parts = [np.unique(p, return_counts=True) for p in np.array_split(values, 4)]
    merged = merge_counts([unpack_filter(58, *pack_filter(v, c, 58)) for v, c in parts])
    want = np.unique(values, return_counts=True)
    assert np.array_equal(merged[0], want[0]) and np.array_equal(merged[1], want[1])


def test_exact_duplicates(docs, empty):
    found = by_id(exact_duplicates(docs))
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if lower(other) == lower(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256(lower(text).encode()).hexdigest()
    assert exact_duplicates(empty).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_duplicates(docs, empty):
    found = by_id(near_duplicates(docs))
    sets = [shingles(t) for t in TEXTS]
    reach = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, j in itertools.combinations(range(len(TEXTS)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                reach[i] = reach[j] = min(reach[i], reach[j])
    for i, own in enumerate(sets):
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(own), reach[i], reach[i] == i)
    assert near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (100, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages(spark, docs, empty, keep_first):
    # Made up for the test: passages whose copies start and end at other places.
    parts = ["".join(f"{k}-{i} " for i in range(150)) for k in "abc"]
    more = [parts[0] + parts[1], parts[1] + parts[0][100:], parts[2] * 3, parts[0] + parts[1], "z" + parts[1][50:], parts[0]]
    texts = TEXTS + more
    rows = [(len(TEXTS) + i, t, None, "x", "y", None) for i, t in enumerate(more)]
    table = docs.unionAll(spark.createDataFrame(rows, SCHEMA))
    found = by_id(remove_repeated_passages(table, keep_first=keep_first))
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, text in enumerate(data):
        for p in range(len(text) - 399):
            seen.setdefault(text[p : p + 400], []).append((i, p))
    gone = [np.zeros(len(t), bool) for t in data]
    for places in seen.values():
        for i, p in places[keep_first:] if len(places) > 1 else []:
            gone[i][p : p + 400] = True
    for i, text in enumerate(data):
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[i]])
        spans = int((np.diff(np.append(0, gone[i].astype(int))) == 1).sum())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(text), int(gone[i].sum()), spans)
        assert bytes(found[i].kept_bytes) == kept
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_lines(docs, empty):
    found = by_id(drop_repeated_lines(docs))
    assert found[0].text is None and found[0].n_lines == 0
    assert found[1].text == "" and found[2].text == TEXTS[2]
    assert found[6].text == LONG and found[8].text == ""  # one line apart by a word
    assert found[11].text == "same line of text here\n\nanother line" and found[11].n_removed == 1
    assert drop_repeated_lines(empty).count() == 0


def test_licence_phrases_and_notices(docs, empty):
    found = by_id(scan_licences(docs))
    assert [(p.start, p.label) for p in found[13].phrases] == [(0, "mit"), (2, "apache"), (5, "gpl"), (8, "mit")]
    assert found[13].n_words == 10 and found[13].score == 1.0
    assert found[0].n_words == 0 and found[0].phrases == [] and found[0].score == 0.0
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    notice += " documentation files, to deal in the Software without restriction, including without limitation the rights"
    notice += " to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    held = scan_licences(docs.limit(1).select(F.lit(notice).alias("text"))).first()
    assert [n.label for n in held.notices] == ["mit"] and held.phrases == []
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    names = {
        "": "cc-by", "-NonCommercial": "cc-by-nc", "-ShareAlike": "cc-by-sa", "-NoDerivatives": "cc-by-nd",
        "-NonCommercial-ShareAlike": "cc-by-nc-sa", "-NonCommercial-NoDerivatives": "cc-by-nc-nd", "-Non-Commercial": "cc-by-nc",
    }
    texts = [commons.format(name) for name in names] + [f"{commons.format('-NonCommercial')} x {commons.format('')}"]
    found = scan_licences(docs.limit(1).select(F.explode(F.array(*map(F.lit, texts))).alias("text"))).collect()
    labels = {r.text: sorted({n.label for n in r.notices}) for r in found}
    assert [labels[t] for t in texts] == [*[[label] for label in names.values()], ["cc-by", "cc-by-nc"]]
    word = docs.limit(1).select(F.lit("see gplv3 there").alias("text"))
    assert [tuple(p) for p in scan_licences(word, phrases={"gplv3": "gpl"}).first().phrases] == [(1, "gpl")]
    assert scan_licences(empty).count() == 0


def test_languages_of_held_out_documents(spark, data_dir, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("test", F.col("doc_id") % 3 == 1)
    net = learn_languages(docs.where("NOT test"))
    found = predict_language(docs.where("test"), net)
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    odd = docs.limit(1).select(F.explode(F.array(F.lit(None), F.lit(""), F.lit("12 !?"))).alias("text"))
    assert {tuple(r) for r in predict_language(odd, net).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert learn_languages(empty.withColumn("lang", F.lit("en"))) is None
    assert predict_language(empty, None).count() == 0


def test_shards_are_numbered_and_grow_without_other_moves(spark, docs, empty):
    tree = even_tree(2, 2, 2)
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    found = assign_shards(rows, tree, blocks=8).withColumn("grown", shard_of(F.col("doc_id"), add_shard(tree))).collect()
    for shard in range(8):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own))) and 380 < len(own) < 620
    moved = [r for r in found if r.grown != r.shard]
    assert {r.grown for r in moved} == {8} and 350 < len(moved) < 550
    # Columns named like those of the computation stay.
    named = docs.select("doc_id", *[F.lit(7).alias(c) for c in ("_block", "_base", "_row")])
    kept = assign_shards(named, tree)
    assert {*kept.columns} == {*named.columns, "shard", "slot"} and kept.where("_row = 7 AND _base = 7").count() == len(TEXTS)
    assert assign_shards(docs, tree).count() == len(TEXTS) and assign_shards(empty, tree).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, " ".join(["w"] * (i % 37)), [None, "a", "b", "tiny"][3 if i < 30 else i % 3]) for i in range(3000)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), word_count("text")).collect()
    total = sum(r.size for r in found)
    for source in (None, "a", "b", "tiny"):
        own = [r for r in found if r.source == source]
        assert all(r.source_size == sum(x.size for x in own) and 0 <= r.copies <= 3 for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 37
    assert abs(sum({r.source: r.target for r in found}.values()) - total) < 1
    assert mix_sources(docs, word_count("text")).count() == len(TEXTS)
    assert mix_sources(empty, word_count("text")).count() == 0


def test_neighbours_find_nearly_all_that_brute_force_finds(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 8)).round(3)
    points[100:140] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9100, [0.0] * 8), (9200, [float("nan")] * 8), (9300, [None] + [1.0] * 7), (9400, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 100):
        apart = np.sqrt(((points - points[q]) ** 2).sum(1))
        apart[q] = np.inf
        want = np.lexsort((np.arange(1500), apart))[:10].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(abs(s - apart[v]) < 1e-12 for _, v, s in own)
        hits += len(set(want) & {v for _, v, _ in own})
    # Ids in a row within each group of near vectors.
    centres = np.repeat(rng.normal(size=(20, 8)) * 50, 100, 0)
    points = centres + rng.normal(size=centres.shape)
    grouped = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    near = nearest_neighbours(grouped, grouped.where("vec_id % 40 = 0")).collect()
    apart = np.sqrt(((points[::40, None] - points[None]) ** 2).sum(2))
    apart[np.arange(50), np.arange(0, 2000, 40)] = np.inf
    want = {(40 * q, int(v)) for q, row in enumerate(apart.argsort(1)[:, :10]) for v in row}
    assert len(want & {(r.query_id, r.vec_id) for r in near}) >= 0.9 * len(want)
    assert hits >= 0.95 * 150 and {r.query_id for r in found} == set(range(0, 1500, 100))
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
