"""Exact duplicates: mergeable counting quotient filters, then whole digests.

Each task packs the 64-bit fingerprints of its texts into counting quotient
filters, one per segment of the fingerprint space. A filter splits a
fingerprint into a quotient, kept as a bit per occupied slot, and a remainder,
kept in sorted runs with a count. No bits are lost, so the filters of one
segment merge into exactly the filter of all texts. Only texts whose
fingerprint counts more than one are compared on all their bytes, by SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.llm.arrays import add_columns, flat_bytes, quoted, span_hashes
from textflow.session import checkpoint_root, ship_package

FILTER_SCHEMA = (
    "segment int, quotient_bits int, occupied binary, run_ends binary, "
    "remainders binary, counts binary"
)
# Fingerprints a task gathers before it writes out its filters.
TASK_FINGERPRINTS = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def pack_filter(values: np.ndarray, counts: np.ndarray, bits: int) -> tuple:
    """(quotient_bits, occupied, run_ends, remainders, counts) of sorted
    distinct ``bits``-bit values; there are about as many slots as values."""
    quotient_bits = min(max(len(values).bit_length(), 1), bits - 1)
    shift = np.uint64(bits - quotient_bits)
    quotients = (values >> shift).astype(np.int64)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)
    remainders = values & ((np.uint64(1) << shift) - np.uint64(1))
    width = (int(shift) + 7) // 8
    packed = remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return (
        quotient_bits,
        np.packbits(occupied).tobytes(),
        np.packbits(run_ends).tobytes(),
        packed.tobytes(),
        counts.astype("<u8").tobytes(),
    )


def unpack_filter(
    bits: int, quotient_bits: int, occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted values and their counts; the inverse of ``pack_filter``."""
    n = len(counts) // 8
    shift = bits - quotient_bits
    width = (shift + 7) // 8
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :width] = np.frombuffer(remainders, np.uint8).reshape(n, width)
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=n).astype(np.int64)
    slots = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8), count=1 << quotient_bits))
    quotients = slots[np.cumsum(ends) - ends].astype(np.uint64)
    values = (quotients << np.uint64(shift)) | wide.view("<u8").ravel()
    return values, np.frombuffer(counts, "<u8").astype(np.int64)


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of several filters in order, with summed counts."""
    values = np.concatenate([v for v, _ in parts])
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], np.add.reduceat(np.concatenate([c for _, c in parts])[order], first)


def repeated_fingerprints(df: DataFrame, column: str, segment_bits: int) -> DataFrame:
    """(fingerprint, copies) of the fingerprints that occur more than once."""
    ship_package(df.sparkSession)
    bits = 64 - segment_bits
    low = np.uint64((1 << bits) - 1)

    def filters(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        values, counts = merge_counts(parts)
        segments = (values >> np.uint64(bits)).astype(np.int32)
        cuts = np.flatnonzero(np.append(True, segments[1:] != segments[:-1])).tolist()
        rows = [
            (int(segments[a]), *pack_filter(values[a:b] & low, counts[a:b], bits))
            for a, b in zip(cuts, [*cuts[1:], len(values)])
        ]
        types = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        names = ["segment", "quotient_bits", "occupied", "run_ends", "remainders", "counts"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                parts.append((values, np.ones(len(values), np.int64)))
                held += len(values)
            if held >= TASK_FINGERPRINTS:
                yield filters(parts)
                parts, held = [], 0
        if parts:
            yield filters(parts)

    def merge(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        values, counts = merge_counts(
            [unpack_filter(bits, *[r[c] for c in group.column_names if c != "segment"]) for r in rows]
        )
        values |= np.uint64(rows[0]["segment"]) << np.uint64(bits)
        again = counts > 1
        return pa.table({column: values[again].view(np.int64), "copies": counts[again]})

    return (
        df.select(column)
        .mapInArrow(build, FILTER_SCHEMA)
        .groupBy("segment")
        .applyInArrow(merge, f"{column} long, copies long")
    )


def digests(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``fingerprint`` (64 bits) and ``text_sha256`` of each text with A-Z
    lower-cased; a null text counts as empty."""

    def step(texts: pa.Array) -> list[pa.Array]:
        data, offsets = flat_bytes(texts)
        data = _LOWER[data]
        view = memoryview(data)
        bounds = offsets.tolist()
        shas = [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
        prints = span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
        return [pa.array(prints), pa.array(shas, pa.string())]

    fields = [T.StructField("fingerprint", T.LongType()), T.StructField("text_sha256", T.StringType())]
    return add_columns(docs, text_col, fields, lambda: step)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest id is kept. Rows that
    repeat both id and text count in ``group_size`` and are marked alike. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    keys = digests(texts).drop("text").checkpoint()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repeated = repeated_fingerprints(keys, "fingerprint", min((4 * partitions).bit_length(), 16))
    groups = (
        keys.join(repeated, "fingerprint", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    keep = F.coalesce("keep_id", "id")
    return keys.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("id") == keep).alias("kept"),
        "text_sha256",
    )
