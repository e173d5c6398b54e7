"""Repeated passages: suffix order over the neighbourhoods of shared anchors.

A passage is ``LENGTH`` bytes. The anchor of a passage is the run of GRAM bytes
in it with the smallest hash, so that equal passages have equal anchors at the
same place. The passages of one anchor lie next to each other and form a
region of the text. Three steps find the ones that occur again:

1. Equal regions are counted. All passages of a region that occurs twice do.
2. Distinct regions with the same anchor are put in suffix order. The previous
   and next smaller places of a place there hold its longest previous factor,
   the longest match that starts earlier; seen from the other end of the text,
   they hold its longest match that starts later.
3. The bytes of the repeated passages are cut out of the documents: of all, or
   of all but the first.

Only regions of the second kind move with their text. They are few: they lie
where a shared passage starts or ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.llm.arrays import add_columns, flat_bytes, quoted, slices, span_hashes
from textflow.session import checkpoint_root, ship_package

LENGTH = 400
GRAM = 96
# Regions that are put in order together: those of several anchors, or a block
# of the regions of one.
BLOCK = 1024


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from each place on."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = np.minimum(values[: len(values) - more], values[more:])
        done += more
    return values


def regions(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(text, start, size, anchor hash, region hash) of all regions in turn;
    starts are relative to the text. Texts shorter than a passage have none."""
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    places = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(data, places, places + GRAM)
    # The leftmost of equal hashes wins: the place is part of the value.
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    anchors = (_sliding_least(keyed, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    whole = np.flatnonzero(np.arange(len(anchors)) + length <= offsets[text + 1])
    if not len(whole):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    new = np.append(True, (np.diff(anchors[whole]) != 0) | (np.diff(text[whole]) != 0))
    first = whole[new]
    last = whole[np.append(np.flatnonzero(new)[1:], len(whole)) - 1]
    ends = last + length
    return (
        text[first],
        first - offsets[text[first]],
        ends - first,
        hashes[anchors[first]].view(np.int64),
        span_hashes(data, first, ends).view(np.int64),
    )


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """(places, later): where passages start that occur at least twice in the
    given texts, and whether each also starts earlier.

    Ranks all places by their first 8 bytes, then by twice as many each time.
    A place whose rank is its own keeps it and takes no further part. Factors
    count up to ``length`` bytes. Places that agree so far are in the order of
    the text, so the nearest smaller place before one in suffix order, if it has
    the same rank, is the earlier match, and the place after it the later one."""
    n = len(data)
    padded = np.append(data, np.zeros(length + 8, np.uint8)).astype(np.uint64)
    value = np.zeros(n, np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | padded[i : i + n]
    rank = np.zeros(n + length, np.int64)
    places, base = np.arange(n), np.zeros(n, np.int64)
    known = 8
    whole = np.arange(n) + length <= np.repeat(offsets[1:], np.diff(offsets))
    later = np.zeros(0, bool)
    while True:
        order = np.lexsort((value, base)) if base.any() else np.argsort(value, kind="stable")
        places, base, value = places[order], base[order], value[order]
        group = np.append(True, base[1:] != base[:-1])
        new = group | np.append(True, value[1:] != value[:-1])
        at = np.arange(len(places))
        since = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        rank[places] = base + since + (known == 8)
        shared = ~(new & np.append(new[1:], True))
        places, later = places[shared], ~new[shared]
        if known >= length or not len(places):
            break
        step = min(known, length - known)
        if known + step >= length:
            places = places[whole[places]]
            later = later[:0]
        base = rank[places]
        value = rank[places + step].astype(np.uint64)
        known += step
        if not len(places):
            break
    order = np.argsort(places)
    return places[order], later[order]


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans, with those that overlap or touch made one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(new[1:], True)]


def _find_regions(texts: DataFrame) -> DataFrame:
    def step(column: pa.Array) -> list[pa.Array]:
        text, *found = regions(*flat_bytes(column))
        bounds = pa.array(np.searchsorted(text, np.arange(len(column) + 1)), pa.int32())
        return [pa.ListArray.from_arrays(bounds, pa.array(values, kind)) for values, kind in zip(found, kinds)]

    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    fields = T.StructType.fromDDL("start array<int>, size array<int>, anchor array<long>, region array<long>").fields
    return add_columns(texts, "text", fields, lambda: step).drop("text")


def _repeated_parts(group: pa.Table, keep_first: bool) -> pa.Table:
    """(anchor, region, from, to) of the repeated bytes of each region."""
    group = group.sort_by([("id", "ascending"), ("start", "ascending")])
    data, offsets = flat_bytes(group.column("bytes").combine_chunks())
    starts, later = repeated_starts(data, offsets)
    if keep_first:
        starts = starts[later]
    owner = np.searchsorted(offsets, starts, "right") - 1
    # Passages of different regions lie further apart than any span reaches.
    apart = owner * LENGTH
    first, last = _joined(starts + apart, starts + apart + LENGTH)
    owner = owner[np.searchsorted(starts + apart, first)]
    shift = offsets[owner] + owner * LENGTH
    return pa.table(
        {
            "anchor": group.column("anchor").to_numpy()[owner],
            "region": group.column("region").to_numpy()[owner],
            "from": (first - shift).astype(np.int32),
            "to": (last - shift).astype(np.int32),
        }
    )


def _cut(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """(remaining bytes, removed bytes, removed spans)"""
    starts, ends = _joined(starts, ends)
    edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, len(data) - len(kept), len(starts)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_bytes`` and ``kept_sha256``.

    Every byte goes that lies in a passage of 400 bytes which also starts
    elsewhere, in the same document or another; with ``keep_first``, elsewhere
    at an earlier place, by document id and place in the text. Passages never
    cross documents, and are judged on the input. Null counts as empty. Ids are
    unique; rows without one are left out. What remains is bytes, as a cut may
    part a character. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    # The filter makes both joins below read the same shuffle of the texts.
    texts = docs.select(
        F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("binary").alias("text")
    ).where("id IS NOT NULL")
    found = (
        _find_regions(texts)
        .checkpoint()
        .select("id", F.explode(F.arrays_zip("start", "size", "anchor", "region")).alias("r"))
        .select("id", "r.*")
    )
    key = ["anchor", "region"]
    distinct = (
        found.groupBy(*key)
        .agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "size")).alias("place"))
        .checkpoint()
    )
    # Anchors with several regions. If all of them occur twice, all bytes are
    # repeated, and only their order can matter.
    shared = (
        distinct.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("copies").alias("least"))
        .where("n > 1" if keep_first else "n > 1 AND least = 1")
        .select("anchor", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    chosen = distinct.join(shared, "anchor").select(*key, "blocks", "place.*").checkpoint()
    together = max(1, chosen.count() // BLOCK)
    own = F.pmod(F.xxhash64("region"), F.col("blocks")).cast("int")
    bucket = F.when(F.col("blocks") > 1, F.col("anchor")).otherwise(F.pmod("anchor", F.lit(together)))
    pieces = (
        chosen.join(texts, "id")
        .select(*key, "blocks", "id", "start", F.expr("substring(text, int(start + 1), int(size))").alias("bytes"))
        .withColumns({"bucket": bucket, "own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
        .select(*key, "id", "start", "bytes", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    parts = pieces.groupBy("bucket", "i", "j").applyInArrow(
        lambda group: _repeated_parts(group, keep_first), "anchor long, region long, from int, to int"
    )
    whole = distinct.where("copies > 1").select(*key, F.lit(0).alias("from"), F.col("place.size").alias("to"), "place")
    repeated = whole.unionByName(parts, allowMissingColumns=True)
    first = F.coalesce(F.struct("id", "start") == F.struct("place.id", "place.start"), F.lit(False))
    spans = (
        found.drop("size")
        .join(repeated if keep_first else repeated.drop("place"), key)
        .where(~first if keep_first else F.lit(True))
        .select("id", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for row_id, text, spans in zip(*[part.column(c) for c in ("id", "text", "spans")]):
                    text = text.as_py() or b""
                    values = spans.values.flatten() if spans.is_valid else [np.empty(0, np.int64)] * 2
                    kept, removed, n = _cut(text, *[np.asarray(v).astype(np.int64) for v in values])
                    rows.append((row_id.as_py(), len(text), removed, n, kept, hashlib.sha256(kept).hexdigest()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    id_type = texts.schema["id"].dataType
    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_bytes", "kept_sha256"]
    types = [None, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    kinds = [id_type, T.LongType(), T.LongType(), T.LongType(), T.BinaryType(), T.StringType()]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])
    return texts.join(spans, "id", "left").mapInArrow(cut, schema)
