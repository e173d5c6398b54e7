"""Near-duplicate lines: character MinHash, banding and exact Jaccard checks.

Equal lines are one node, keyed by a 64-bit hash. A node's set holds its runs
of five consecutive characters, and lines that agree in a band of MinHash
coordinates are candidates. Each candidate is first compared with one line of
its band. Only bands that this leaves in different components are compared as a
whole, so a large group of near copies costs one comparison a line. Full sets decide
every link, and one line of each component stays in the corpus.

Signatures and comparisons run in tasks on Arrow batches; Spark groups, joins and
moves the lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.arrays import mix, quoted, slices
from textflow.llm.components import connected_components
from textflow.operators.joins import join_small, may_match
from textflow.session import checkpointed, ship_package

SHINGLE_CHARACTERS = 5
# At 80% similarity, 99 of 100 pairs of lines agree in a band.
BANDS, BAND_ROWS = 13, 5
# Lines that are compared with one line in the same group.
BLOCK = 4096
# Lines of a group that are compared with each other in one block, and the runs
# that are looked at together.
GROUP_BLOCK, COLUMNS = 1024, 4096

# Fills up a line of fewer characters; no character has this code.
_PAD = "\U0010ffff" * (SHINGLE_CHARACTERS - 1)


def character_runs(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts): the 64-bit hashes of all lines' runs of five characters,
    and how many each line has. A shorter line is one run."""
    texts = lines.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer((_PAD.join(texts) + _PAD).encode("utf-32-le"), np.uint32).astype(np.uint64)
    factors = mix(np.arange(1, SHINGLE_CHARACTERS + 1, dtype=np.uint64)) | np.uint64(1)
    places = len(codes) - SHINGLE_CHARACTERS + 1
    total = np.zeros(max(places, 0), np.uint64)
    for k, factor in enumerate(factors):
        total += codes[k : k + places] * factor
    # Runs that start in a line's last characters reach into the padding.
    counts = np.maximum(lengths - len(_PAD), 1)
    inside = np.zeros(len(total) + 1, np.int8)
    starts = np.cumsum(lengths + len(_PAD)) - lengths - len(_PAD)
    inside[starts] += 1
    inside[starts + counts] -= 1
    return mix(total[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]), counts


def run_sets(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The distinct runs of each line in one sorted array, and the place of the
    bit from which on a value holds its line's number."""
    bits = max(len(counts) - 1, 1).bit_length()
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    # Sorted here: np.unique is many times slower on such arrays.
    runs = np.sort((rows << np.uint64(64 - bits)) | (hashes >> np.uint64(bits)))
    return runs[np.append(True, runs[1:] != runs[:-1])], 64 - bits


def line_bands(lines: DataFrame) -> DataFrame:
    """(packed, key): the 13 values of each line's banded MinHash signature, with the
    size of its set, at most 65,535, in the lowest 16 bits. Lines that equal one
    close before them are left out."""
    ship_package(lines.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(5)
        spread = rng.integers(0, 1 << 32, (BANDS, BAND_ROWS, 2), np.uint32) | np.uint32(1)
        factors = mix(np.arange(BANDS * BAND_ROWS, dtype=np.uint64)).reshape(BANDS, BAND_ROWS) | np.uint64(1)
        for batch in batches:
            for part in slices(batch, "line"):
                keys, places = np.unique(part.column("key").to_numpy(), return_index=True)
                hashes, counts = character_runs(part.column("line").take(pa.array(places)))
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                starts = np.cumsum(counts) - counts
                bands = np.zeros((len(counts), BANDS), np.uint64)
                for b in range(BANDS):
                    for r in range(BAND_ROWS):
                        times, plus = spread[b, r]
                        bands[:, b] += np.minimum.reduceat(short * times + plus, starts) * factors[b, r]
                sets, high = run_sets(hashes, counts)
                sizes = np.bincount((sets >> np.uint64(high)).astype(np.int64), minlength=len(counts))
                low = np.uint64(0xFFFF)
                packed = (mix(bands) & ~low) | np.minimum(sizes.astype(np.uint64), low)[:, None]
                columns = [packed.view(np.int64).ravel(), np.repeat(keys, BANDS)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["packed", "key"])

    return lines.select("key", "line").mapInArrow(compute, "packed long, key long")


def shared_bands(lines: DataFrame) -> DataFrame:
    """(band, size, key, hub) of each line that has a band in common with another
    one. The hub is the band's smallest key."""
    # Both sides of the join read one shuffle, as they need the same columns.
    moved = line_bands(lines).repartition(F.shiftright("packed", 16))
    banded = moved.select(F.shiftright("packed", 16).alias("band"), F.col("packed").bitwiseAND(0xFFFF).alias("size"), "key")
    shared = banded.groupBy("band").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub < last")
    return banded.join(shared.drop("last").hint("shuffle_hash"), "band").distinct()


def linked_with_first(groups: np.ndarray, lines: pa.Array, percent: int) -> np.ndarray:
    """Whether each line's set overlaps enough with that of its group's first
    line. ``groups`` numbers the groups, which lie side by side."""
    hashes, counts = character_runs(lines)
    sets, high = run_sets(hashes, counts)
    high = np.uint64(high)
    owners = (sets >> high).astype(np.int64)
    sizes = np.bincount(owners, minlength=len(counts))
    first = np.searchsorted(groups, groups)
    wanted = (first[owners].astype(np.uint64) << high) | (sets & ((np.uint64(1) << high) - np.uint64(1)))
    found = sets[np.minimum(np.searchsorted(sets, wanted), len(sets) - 1)] == wanted
    shared = np.bincount(owners[found], minlength=len(counts))
    return 100 * shared >= percent * (sizes + sizes[first] - shared)


def linked_groups(groups: np.ndarray, lines: pa.Array, percent: int) -> np.ndarray:
    """For each line the place of the first one that links within its group lead to.
    ``groups`` numbers the groups, which lie side by side."""
    hashes, counts = character_runs(lines)
    sets, high = run_sets(hashes, counts)
    runs = sets & ((np.uint64(1) << np.uint64(high)) - np.uint64(1))
    sizes = np.bincount((sets >> np.uint64(high)).astype(np.int64), minlength=len(counts))
    ends = np.append(0, np.cumsum(sizes))
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    label = np.arange(len(counts))
    for lo, hi in zip(starts, np.append(starts[1:], len(counts))):
        own = sizes[lo:hi]
        bits = np.uint64(max(len(own) - 1, 1).bit_length())
        rows = np.repeat(np.arange(len(own), dtype=np.uint64), own)
        held = np.sort((runs[ends[lo] : ends[hi]] << bits) | rows)
        code = np.cumsum(np.append(False, held[1:] >> bits != held[:-1] >> bits))
        row = (held & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        # Products of 0/1 matrices count the runs that two lines share.
        shared = np.zeros((len(own), len(own)), np.float32)
        for first in range(0, int(code[-1]) + 1, COLUMNS):
            a, b = np.searchsorted(code, [first, first + COLUMNS])
            holds = np.zeros((len(own), int(code[b - 1]) - first + 1), np.float32)
            holds[row[a:b], code[a:b] - first] = 1
            shared += holds @ holds.T
        linked = 100 * shared >= percent * (own[:, None] + own - shared)
        least, before = np.arange(len(own)), None
        while before is None or (least != before).any():
            before = least
            least = np.where(linked, least, len(own)).min(1)
            least = least[least]
        label[lo:hi] = lo + least
    return label


def _texts(lines: DataFrame, places: DataFrame) -> DataFrame:
    # One line for each key in ``places``; others are not moved.
    listed = may_match(lines, places.select("key"), "key").where("listed")
    return listed.groupBy("key").agg(F.first("line").alias("line"))


def _links(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    # The pairs (a, b) of line keys whose sets overlap enough. Line a moves to
    # each block of its partners.
    pairs = checkpointed(pairs.distinct())
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    partners = pairs.join(blocks, "a").select("a", F.pmod(F.xxhash64("b"), "blocks").cast("int").alias("block"), F.col("b").alias("key"))
    firsts = blocks.select("a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("a").alias("key"))
    places = checkpointed(partners.unionAll(firsts))
    moved = _texts(lines, places).join(places, "key")
    order = [F.col("a"), F.col("block"), F.col("key") != F.col("a")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None  # the first line of the group that the last slice ended in
        for batch in batches:
            for part in slices(batch, "line"):
                if first is not None:
                    part = pa.Table.from_batches([first, part]).combine_chunks().to_batches()[0]
                a, block, key = (part.column(c).to_numpy() for c in ("a", "block", "key"))
                new = np.append(True, (a[1:] != a[:-1]) | (block[1:] != block[:-1]))
                groups = np.cumsum(new)
                linked = linked_with_first(groups, part.column("line"), percent) & (a != key)
                first = part.slice(int(np.flatnonzero(new)[-1]), 1)
                yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(key[linked])], ["a", "b"])

    ordered = moved.repartition("a", "block").sortWithinPartitions(*order).select("a", "block", "key", "line")
    return ordered.mapInArrow(compare, "a long, b long")


def _links_in_groups(members: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    # Links (a, b) that connect the lines of each group in (band, key, at_home) as far
    # as their sets overlap enough. Those at home are linked already, so their blocks
    # meet those of the others only, and a few others cost one move a line. In a group
    # of two the hub met the other line.
    sizes = members.groupBy("band").agg(F.count("*").alias("n"), F.count_if("at_home").alias("n_home")).where("n > 2 AND n_home < n")
    own = "CASE WHEN at_home THEN away + pmod(xxhash64(key), home) ELSE pmod(xxhash64(key), away) END"
    others = "sequence(0, CASE WHEN at_home THEN away ELSE away + home END - 1)"
    places = checkpointed(
        members.join(
            sizes.selectExpr(
                "band", f"cast(ceil(n_home / {GROUP_BLOCK}) AS int) home", f"cast(ceil((n - n_home) / {GROUP_BLOCK}) AS int) away"
            ),
            "band",
        )
        .withColumn("own", F.expr(own).cast("int"))
        .withColumn("other", F.explode(F.expr(others)))
        .where("own <> other")
        .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key")
    )

    def starts(part: pa.RecordBatch) -> np.ndarray:
        columns = [part.column(c).to_numpy() for c in ("band", "i", "j")]
        return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))

    def link(part: pa.RecordBatch) -> pa.RecordBatch:
        label = linked_groups(np.cumsum(starts(part)), part.column("line"), percent)
        key = part.column("key").to_numpy()
        moved = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(key[moved]), pa.array(key[label[moved]])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the group that the last slice ended in
        for batch in batches:
            for part in slices(batch, "line"):
                if held is not None:
                    part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
                last = int(np.flatnonzero(starts(part))[-1])
                if last:
                    yield link(part.slice(0, last))
                held = part.slice(last)
        if held is not None:
            yield link(held)

    moved = _texts(lines, places).join(places, "key").repartition("band", "i", "j")
    return moved.sortWithinPartitions("band", "i", "j").select("band", "i", "j", "key", "line").mapInArrow(compare, "a long, b long")


def similar_lines(lines: DataFrame, percent: int = 80) -> DataFrame:
    """(key, component) of each line of (key, line) that is linked with another
    one; a component is named by its smallest key. Keys and lines are not null."""
    members = checkpointed(shared_bands(lines))

    # Sets of too different sizes cannot overlap enough; their texts stay unread.
    near = f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
    hub_sizes = members.where("key = hub").select("band", F.col("size").alias("other_size"))
    spokes = members.where("key <> hub").join(hub_sizes, "band").where(near).selectExpr("hub a", "key b")
    links = checkpointed(_links(spokes, lines, percent))
    found = connected_components(links).withColumnRenamed("node", "key")

    # Bands that hold lines outside the component of their hub.
    component = F.coalesce("component", "key").alias("component")
    placed = checkpointed(members.join(found, "key", "left").select("band", "hub", "key", component))
    hubs = placed.where("key = hub").select("band", F.col("component").alias("home"))
    parted = placed.join(hubs, "band").select("band", "key", F.expr("component = home").alias("at_home"))
    more = _links_in_groups(parted, lines, percent)
    return connected_components(links.unionAll(more)).withColumnRenamed("node", "key")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """One row per document: ``id_col``, ``text_col`` without repeated lines,
    ``n_lines`` and ``n_removed``.

    Lines are linked when their sets of character runs overlap by at least
    ``percent`` of the union. Of each component of links, the line stays that
    comes first by document id and place; all others go, within a document too.
    Blank lines always stay. A null text stays null and has no lines. Ids are
    non-null and unique. Other columns are ignored.
    """
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(r"line RLIKE '\\S'")
    keyed = lines.select("id", "place", F.xxhash64("line").alias("key"), "line")
    group = checkpointed(similar_lines(keyed.select("key", "line"), percent))
    places = (
        join_small(keyed.drop("line"), group, ["key"], "left")
        .select("id", "place", F.coalesce("component", "key").alias("component"))
    )
    first = places.groupBy("component").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n"))
    repeats = checkpointed(
        places.join(first.where("n > 1"), "component")
        .where(F.struct("id", "place") != F.col("first"))
        .groupBy("id")
        .agg(F.collect_list("place").alias("repeated"))
    )
    # Only the documents that lose lines move.
    listed = may_match(texts, repeats, "id")
    none = F.array().cast("array<int>")
    parted = (
        listed.where("listed").join(repeats, "id", "left").select("id", "text", F.coalesce("repeated", none).alias("repeated"))
        .unionAll(listed.where("NOT listed").select("id", "text", none.alias("repeated")))
        .withColumn("lines", F.split("text", "\n"))
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated")
    there = F.col("text").isNotNull()
    return parted.select(
        F.col("id").alias(id_col),
        F.when(there, F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n")).alias(text_col),
        F.when(there, F.size("lines")).otherwise(0).cast("long").alias("n_lines"),
        F.size("repeated").cast("long").alias("n_removed"),
    )
