"""Arrow and numpy helpers for operators that read whole texts inside tasks.

Texts are handled as one flat byte array per slice of rows, so that the work
on bytes and words is vectorised. Slices hold a bounded number of bytes
(a longer text is a slice of its own), which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.session import ship_package

# Text bytes that one step of a task works on.
SLICE_BYTES = 1 << 20

# Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def quoted(name: str) -> str:
    """A column name as a reference that may hold dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores in front until no column has it."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with at most ``limit`` bytes in ``column``
    (at least one row each)."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pa.compute.multiply(pa.compute.list_value_length(values), 4)
    else:
        sizes = pa.compute.binary_length(values)
    sizes = pa.compute.fill_null(sizes, 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; null counts as empty."""
    kind = column.type
    wide = pa.types.is_large_string(kind) or pa.types.is_large_binary(kind)
    if column.null_count:
        column = pa.compute.fill_null(column, pa.scalar(b"" if "binary" in str(kind) else "", kind))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def add_columns(
    df: DataFrame,
    column: str,
    fields: Sequence[T.StructField],
    compute: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
) -> DataFrame:
    """Adds ``fields``, computed from the texts or bytes in ``column``.

    ``compute`` is called once per task and returns the function that maps a
    slice of the column to one array per field. Columns of ``df`` with the
    name of a new field are replaced; all others are passed through.
    """
    ship_package(df.sparkSession)
    new = {f.name.lower() for f in fields}
    rest = [f for f in df.schema.fields if f.name.lower() not in new]
    source = df.select(*[F.col(quoted(f.name)) for f in rest], F.col(quoted(column)).alias("_source"))
    n = len(rest)
    names = [f.name for f in rest] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = compute()
        for batch in batches:
            batch = pa.RecordBatch.from_arrays(batch.columns, [*map(str, range(n)), "_source"])
            for part in slices(batch, "_source"):
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *step(part.column(n))], names)

    return source.mapInArrow(run, T.StructType([*rest, *fields]))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)[:n]


_POWERS = {"up": powers(1), "down": powers(1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    # Kept between slices; a slice longer than usual gets tables of its own.
    if n > 4 * SLICE_BYTES:
        return powers(n), powers(n, _BASE_INVERSE)
    if n > len(_POWERS["up"]):
        _POWERS.update(up=powers(2 * n), down=powers(2 * n, _BASE_INVERSE))
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``; equal bytes, equal hash."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that ``is_word`` (a table of
    256 booleans) accepts; a run never crosses a text's end."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = is_word[data]
    starts = inside.copy()
    starts[1:] &= inside[:-1] ^ 1
    cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[cut] = inside[cut]
    ends = np.zeros(len(data) + 1, np.int8)
    ends[1:] = inside[:-1] & ((inside[1:] ^ 1) | starts[1:])
    return np.flatnonzero(starts), np.flatnonzero(ends)
