"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard checks.

A document's set holds its distinct shingles of five consecutive words. The
signature needs only two permutations: one scatters the shingles over a ring,
the other, read from each shingle's place onwards, gives every coordinate as a
circular shift. Documents that agree in a band are compared on their full
sets, and linked documents form components.

Three things keep hot groups apart. Documents with equal sets are one node, so
exact copies never meet. Bands with the same members are compared once. Large
bands are compared in pairs of blocks, so that a task holds a bounded number
of documents and returns at most one link for each of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.llm.arrays import add_columns, flat_bytes, mix, quoted, span_hashes, word_spans
from textflow.llm.components import connected_components
from textflow.session import checkpoint_root

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 27, 6
# Places on the ring of the circulant permutation.
RING = 1 << 20
# Documents of one band that are compared in one block.
BLOCK = 512
# Shingles whose coordinates are computed at once.
_STEP = 1 << 14

_SPACE = np.ones(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles.

    A-Z count as a-z, and words are parted by ASCII white space. A text with
    fewer words is one shingle; one without words has an empty set."""
    data, offsets = flat_bytes(texts)
    data = _LOWER[data]
    starts, ends = word_spans(data, offsets, _SPACE)
    hashes = span_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    sets = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        own = hashes[lo:hi]
        n = min(words, len(own))
        places = max(len(own) - words + 1, min(n, 1))
        total = np.full(places, n, np.uint64)
        for k in range(n):
            total += own[k : k + places] * factors[k]
        sets.append(np.unique(mix(total)))
    return sets


def _ring(shifts: int) -> np.ndarray:
    # Row p holds the second permutation from place p onwards: one value for
    # each circular shift.
    order = np.random.default_rng(20).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(order, order[: shifts - 1]), shifts)


def band_values(sets: list[np.ndarray], ring: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit value for each set and band; an empty set gets arbitrary ones."""
    shifts = ring.shape[1]
    least = np.full((len(sets), shifts), np.iinfo(np.uint32).max, np.uint32)
    for i, own in enumerate(sets):
        places = (mix(own) >> np.uint64(64 - RING.bit_length() + 1)).astype(np.int64)
        for k in range(0, len(places), _STEP):
            np.minimum(least[i], ring[places[k : k + _STEP]].min(0), out=least[i])
    factors = mix(np.arange(100, 100 + rows, dtype=np.uint64)) | np.uint64(1)
    return mix((least.reshape(len(sets), shifts // rows, rows) * factors).sum(2, dtype=np.uint64))


# The sorted distinct shingle hashes of each text.
Shingler = Callable[[pa.Array], list[np.ndarray]]


def sketch(texts: DataFrame, shingles: Shingler = shingle_sets, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Adds ``n_shingles``, ``set_key`` (a 128-bit key of the whole set) and
    ``bands`` (the banded signature) to each ``text``."""

    def compute():
        ring = _ring(bands * rows)

        def step(texts: pa.Array) -> list[pa.Array]:
            sets = shingles(texts)
            keys = [np.array([s.sum(), mix(s ^ np.uint64(0x5BD1E995)).sum()], np.uint64).tobytes() for s in sets]
            values = band_values(sets, ring, rows).view(np.int64)
            offsets = np.arange(0, values.size + 1, bands, dtype=np.int32)
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(offsets, values.ravel()),
            ]

        return step

    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
    return add_columns(texts, "text", fields, compute)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of another (or itself) in the same component of
    the links ``100 * intersection >= percent * union``.

    Each set in turn meets all others through the shingles it shares with
    them; this stops as soon as everything is connected."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders = owners[order]
    first = np.append(0, np.cumsum(np.bincount(codes)))
    ends = np.cumsum(sizes)
    label = np.arange(len(sets))
    for i in range(len(sets)):
        own = codes[ends[i] - sizes[i] : ends[i]]
        lengths = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
            if not label.any():
                break
    return label


def similar_texts(
    texts: DataFrame, percent: int, shingles: Shingler = shingle_sets, bands: int = BANDS, rows: int = BAND_ROWS
) -> DataFrame:
    """(id, n_shingles, component) for each row of (id, text): texts are linked
    when their sets overlap by at least ``percent`` of the union, and a
    component is named by its smallest id. An empty set is linked with nothing."""
    checkpoint_root(texts.sparkSession)
    sketches = sketch(texts, shingles, bands, rows).drop("text").checkpoint()

    # One node per distinct set: its smallest id.
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("id").alias("node"))
    )
    banded = (
        sketches.join(nodes, ["set_key", "n_shingles"])
        .where("id = node")
        .select("node", F.posexplode("bands").alias("band", "value"))
    )
    # Bands that hold the same nodes need one comparison.
    alike = (
        banded.groupBy("band", "value")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min(F.struct("band", "value")).alias("b"))
        .select("n", "b.band", "b.value")
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    candidates = (
        banded.join(alike, ["band", "value"])
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .select(
            "node", "band", "value",
            F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        )
        .checkpoint()
    )

    # Full sets, read from the texts of the candidates alone.
    wanted = candidates.select(F.col("node").alias("id")).distinct()

    def compute():
        return lambda column: [pa.array([s.tobytes() for s in shingles(column)], pa.binary())]

    sets = add_columns(
        texts.join(wanted, "id", "left_semi"), "text", [T.StructField("shingles", T.BinaryType())], compute
    ).select(F.col("id").alias("node"), "shingles")

    def link(group: pa.Table) -> pa.Table:
        ids = group.column("node").to_numpy()
        label = link_sets([np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()], percent)
        return pa.table({"a": ids, "b": ids[label]})

    links = (
        candidates.join(sets, "node")
        .select("band", "value", "i", "j", "node", "shingles")
        .groupBy("band", "value", "i", "j")
        .applyInArrow(link, "a long, b long")
    )
    components = connected_components(links)
    of_set = nodes.join(components, "node", "left").select("set_key", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(of_set, ["set_key", "n_shingles"], "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and
    ``kept``.

    Documents are linked when their sets of five-word shingles overlap by at
    least ``percent`` of the union. ``component_id`` is the smallest id
    reachable over links, and the document of that id is kept. Null or wordless
    texts are linked with nothing. Rows that repeat both id and text are marked
    alike. Ids are non-null longs. Other columns are ignored.
    """
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text"))
    return similar_texts(texts, percent).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
