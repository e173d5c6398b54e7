"""The ready-made corpus queries: their columns, and their rows recomputed in plain Python."""

import re
import zlib

import pytest

from textflow.llm import queries

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
COLUMNS = {
    "shard_documents": "doc_id size text_crc32 law shard slot grown_shard",
    "tokenize_documents": "doc_id n_tokens ids_sha256 decoded_sha256",
    "predict_document_languages": "doc_id held_out lang_pred score",
    "exact_duplicate_documents": "doc_id keep_id group_size kept text_sha256",
    "scan_document_licences": "doc_id n_words n_base first_word last_word base_labels labels score",
    "remove_repeated_document_passages": "doc_id n_bytes n_removed n_spans kept_sha256 text",
    "nearest_embeddings": "query_id rank vec_id score",
    "mix_document_sources": "doc_id size source_size target taken",
    "near_duplicate_documents": "doc_id n_shingles component_id kept",
    "cluster_embeddings": "vec_id cluster distance cluster_inertia inertia centroid_sha256",
    "find_benchmark_documents": "doc_id n_words n_hit n_items items_sha256 contaminated",
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in queries.documents(spark, folder).collect()}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns(spark, folder, name):
    assert getattr(queries, name)(spark, folder).columns == COLUMNS[name].split()


def test_shards(spark, folder, docs):
    rows = queries.shard_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 8, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 24) and 0 <= r.shard < 24
    for shard in range(24):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_licences(spark, folder, docs):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for r in queries.scan_document_licences(spark, folder).collect():
        words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), docs[r.doc_id].text or ""))
        found = [
            (i, label) for i in range(len(words)) for p, label in phrases.items() if words[i : i + len(p.split())] == p.split()
        ]
        labels = sorted({label for _, label in found})
        starts = [i for i, _ in found] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts), max(starts))
        assert r.base_labels == ",".join(labels) and set(labels) <= set(r.labels.split(",")) | {""}


def test_mix(spark, folder, docs):
    rows = {r.doc_id: r for r in queries.mix_document_sources(spark, folder).collect()}
    size = {i: len(re.findall("[^\x20\x09-\x0d]+", d.text or "")) for i, d in docs.items()}
    sources = sorted({d.source for d in docs.values()}, key=lambda s: (s is None, s or ""))
    held = {s: sum(size[i] for i, d in docs.items() if d.source == s) for s in sources}
    weight = {s: 1 + k % 3 for k, s in enumerate(sources)}
    # Sources at three times their size stay there; the others share the rest.
    full = set()
    while True:
        left = sum(held.values()) - sum(3 * held[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in sources if o not in full) for s in sources if s not in full}
        above = {s for s, t in share.items() if t > 3 * held[s]}
        if not above:
            break
        full |= above
    target = {s: share.get(s, 3 * held[s]) for s in sources}
    for i, d in docs.items():
        r = rows[i]
        assert (r.size, r.source_size) == (size[i], held[d.source]) and r.target == pytest.approx(target[d.source])
        assert 0 <= r.taken <= 3 * r.size
    for s in sources:
        own = [i for i, d in docs.items() if d.source == s]
        assert abs(sum(rows[i].taken for i in own) - target[s]) <= max(size[i] for i in own)
