"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are cut into pieces (contractions, words, numbers, symbols and white
space, each with a leading space where one belongs to it) before byte pairs
are merged. The cut is found without a regular expression. Each character has
a class, and each class is a function between the states of a small automaton.
Functions compose associatively, so the states at all characters come from a
prefix scan that runs over many blocks of the text at once. Every piece is
merged once and then looked up. Each token keeps its byte offset in the text.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from textflow.llm.arrays import add_columns

# States: what the character before belongs to. JOINED is a space that starts
# the next piece, ONE_LEFT and TWO_LEFT are inside a contraction such as 's or
# 'll, and CLOSED means that the piece before is complete.
LETTERS, NUMBERS, SYMBOLS, WHITE, JOINED, ONE_LEFT, TWO_LEFT, CLOSED = range(8)
# Character classes. SHORT and LONG are apostrophes before one or two letters
# that make a contraction. SPACE and BREAK are white space just before
# something else: a plain space joins it, any other character stands alone.
LETTER, NUMBER, SYMBOL, SHORT, LONG, BLANK, SPACE, BREAK = range(8)
_CLASSES = 8

SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Characters per block of the prefix scan, and the memory that the lookup of
# pieces may take: each piece takes about PIECE_BYTES besides its characters.
_BLOCK = 512
CACHED_BYTES, PIECE_BYTES = 64 << 20, 200
_BYTES = {bytes([b]): b for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _next(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind``, and whether it starts a piece."""
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT, LONG) and state not in (SYMBOLS, JOINED):
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind in (SPACE, BREAK):
        return (JOINED if kind == SPACE else CLOSED), True
    to = {LETTER: LETTERS, NUMBER: NUMBERS, BLANK: WHITE}.get(kind, SYMBOLS)
    return to, state != to and not (state == JOINED and to != WHITE)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``then[f, kind]``: the function f followed by that of a class;
    ``apply[f, state]``; and ``starts[kind, state]``.

    Kinds from 8 on are the first characters of a text: they ignore the state.
    """
    kinds = range(2 * _CLASSES)
    step = [[_next(s if k < _CLASSES else CLOSED, k % _CLASSES) for s in range(8)] for k in kinds]
    functions = {tuple(range(8)): 0}
    then = []
    for f in _growing(functions):
        row = []
        for k in kinds:
            row.append(functions.setdefault(tuple(step[k][s][0] for s in f), len(functions)))
        then.append(row)
    return (
        np.array(then, np.uint16),
        np.array(list(functions), np.uint8),
        np.array([[start for _, start in row] for row in step]),
    )


def _growing(functions: dict):
    """Yields the keys of a dict that grows while it is read."""
    done = 0
    while done < len(functions):
        for f in list(functions)[done:]:
            done += 1
            yield f


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """LETTER, NUMBER, SYMBOL or BLANK of every code point.

    Python and the tokenizer library may follow different versions of Unicode,
    so the library itself tells its letters and numbers: an encoding of single
    bytes returns just what its pattern matches."""
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=_BYTES, special_tokens={})
        text = bytes(found.encode_ordinary(every)).decode()
        table[np.frombuffer(text.encode("utf-32-le"), np.uint32)] = kind
    table[WHITE_SPACE] = BLANK
    return table


def piece_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which characters start a piece. ``chars`` are the code points of all
    texts in turn, and ``first`` marks the first of each text."""
    n = len(chars)
    then, apply, starts = _automaton()
    kinds = _character_classes()[chars]
    # What follows within the same text: 0 where the text ends.
    following = np.zeros(n + 2, chars.dtype)
    following[: n - 1] = np.where(first[1:], 0, chars[1:])
    after = np.zeros(n + 2, np.int64)
    after[:n] = following[1 : n + 1] * (following[:n] != 0)
    apostrophes = np.flatnonzero(chars == ord("'"))
    near, far = following[apostrophes], after[apostrophes]
    short = np.isin(near, [ord(e) for e in SHORT_ENDINGS])
    long = np.zeros(len(apostrophes), bool)
    for a, b in LONG_ENDINGS:
        long |= (near == ord(a)) & (far == ord(b))
    kinds[apostrophes[short]] = SHORT
    kinds[apostrophes[long]] = LONG
    blank = kinds == BLANK
    last = np.append(first[1:], True)
    before_other = blank & ~np.append(blank[1:], True) & ~last
    kinds[before_other] = np.where(chars[before_other] == 0x20, SPACE, BREAK)
    kinds[first] += _CLASSES

    # Prefix compositions within blocks, all blocks at once; then the state
    # carried into each block.
    rows = -(-n // _BLOCK)
    grid = np.zeros(rows * _BLOCK, np.uint8)
    grid[:n] = kinds
    grid = np.ascontiguousarray(grid.reshape(rows, _BLOCK).T)
    scan = np.zeros((_BLOCK + 1, rows), np.uint16)
    for i in range(_BLOCK):
        scan[i + 1] = then[scan[i], grid[i]]
    carried = np.empty(rows, np.uint8)
    state = CLOSED
    for i, f in enumerate(scan[-1].tolist()):
        carried[i] = state
        state = apply[f, state]
    return starts[grid, apply[scan[:-1], carried]].T.ravel()[:n]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one piece: the adjacent pair of lowest rank, the leftmost
    first, is merged until no pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not 0 < middle < n or end[middle] != stop:
            continue  # one of the two parts has been merged since
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            joined = piece[start : end[stop]]
            if joined in ranks:
                heappush(pairs, (ranks[joined], start, end[stop]))
        if start:
            joined = piece[before[start] : stop]
            if joined in ranks:
                heappush(pairs, (ranks[joined], before[start], stop))
    tokens, start = [], 0
    while start < n:
        tokens.append(ranks[piece[start : end[start]]])
        start = end[start]
    return tokens


class _Pieces(dict):
    """Numbers pieces as they come and keeps the tokens of each."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.tokens, self.first = ranks, array("i"), array("q", [0])
        self.bytes = 0

    def __missing__(self, piece: str) -> int:
        self.tokens.extend(merge_pairs(piece.encode(), self.ranks))
        self.first.append(len(self.tokens))
        self.bytes += PIECE_BYTES + 5 * len(piece)
        self[piece] = n = len(self)
        return n


# The lookup of this worker process, kept from task to task.
_KNOWN: list[_Pieces] = []


def _pieces(ranks: dict[bytes, int]) -> _Pieces:
    if not _KNOWN or _KNOWN[0].ranks is not ranks or _KNOWN[0].bytes > CACHED_BYTES:
        _KNOWN[:] = [_Pieces(ranks)]
    return _KNOWN[0]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of all spans, in turn."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _encoder(ranks: dict[bytes, int]):
    """Maps texts to their token ids and the byte offset of each token."""
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(t) for t in ranks]

    def step(texts: pa.Array) -> list[pa.Array]:
        known = _pieces(ranks)
        texts = texts.to_pylist()
        lengths = np.array([len(t) if t else 0 for t in texts])
        bounds = np.append(0, np.cumsum(lengths))
        text = "".join(t for t in texts if t)
        per_text = np.zeros(len(texts) + 1, np.int64)
        ids = np.empty(0, np.int32)
        if text:
            first = np.zeros(len(text), bool)
            first[bounds[:-1][lengths > 0]] = True
            chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            starts = np.flatnonzero(piece_starts(chars, first))
            cuts = [*starts.tolist(), len(text)]
            numbers = np.fromiter((known[text[a:b]] for a, b in zip(cuts, cuts[1:])), np.int64, len(starts))
            held = np.array(known.first)
            counts = held[numbers + 1] - held[numbers]
            ids = np.array(known.tokens)[_ragged(held[numbers], counts)]
            per_text = np.append(0, np.cumsum(counts))[np.searchsorted(starts, bounds)]
        ends = np.append(0, np.cumsum(sizes[ids]))
        offsets = ends[:-1] - np.repeat(ends[per_text[:-1]], np.diff(per_text))
        rows = pa.array(per_text, pa.int32())
        return [
            pa.ListArray.from_arrays(rows, pa.array(ids, pa.int32())),
            pa.ListArray.from_arrays(rows, pa.array(offsets, pa.int32())),
        ]

    return step


def _decoder(ranks: dict[bytes, int]):
    """Maps token ids to the bytes that they stand for."""
    by_rank = sorted(ranks, key=ranks.get)
    rank = np.array(sorted(ranks.values()))
    sizes, starts = np.zeros((2, rank[-1] + 1), np.int64)
    sizes[rank] = [len(t) for t in by_rank]
    starts[rank] = np.cumsum(sizes[rank]) - sizes[rank]
    text = np.frombuffer(b"".join(by_rank), np.uint8)

    def step(rows: pa.Array) -> list[pa.Array]:
        ids = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        if len(ids) and (ids.min() < 0 or ids.max() >= len(sizes) or not sizes[ids].all()):
            raise ValueError("there are ids outside the vocabulary")
        counts = pa.compute.fill_null(pa.compute.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        data = text[_ragged(starts[ids], sizes[ids])]
        ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(counts))]
        buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
        return [pa.Array.from_buffers(pa.binary(), len(rows), buffers)]

    return step


_TOKENS = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "token_offsets")]
_DECODED = T.StructField("decoded", T.BinaryType())


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", *, decoded: bool = False) -> DataFrame:
    """Adds ``ids``, the tokens of each text, and ``token_offsets``, the byte
    at which each token starts.

    ``ranks`` is the vocabulary (see ``read_ranks``) and must hold all single
    bytes. It has a fixed size and is broadcast. A null or empty text has no
    tokens. With ``decoded``, the ids are decoded again in the same pass (see
    ``decode``). Columns of these names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute():
        to_ids = _encoder(shared.value)
        if not decoded:
            return to_ids
        to_bytes = _decoder(shared.value)

        def both(texts: pa.Array) -> list[pa.Array]:
            tokens = to_ids(texts)
            return [*tokens, *to_bytes(tokens[0])]

        return both

    return add_columns(docs, text_col, [*_TOKENS, *[_DECODED] * decoded], compute)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``: the bytes that the tokens in ``ids_col`` stand for.

    Null or no tokens give no bytes. An id outside the vocabulary is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return add_columns(docs, ids_col, [_DECODED], lambda: _decoder(shared.value))
