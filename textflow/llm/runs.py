"""Periodic runs: the same words coming round again and again.

A suffix automaton holds all strings of words of a text. Its states form a tree,
in which the way from a prefix of the text to the root passes all strings that
end there. Every word in turn recolours that way with its own place. The way
then consists of segments that were coloured by the same earlier word, and each
segment gives the longest string that ended there and ends here again. If the
string is longer than the distance between the two places, the words between
them are being repeated.

Segments are the preferred paths of a link-cut tree, so all of them together
number about n log n. Only stretches of text that can hold a run get there:
every three words in a row of a run occur three times or more.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.llm.arrays import add_columns, flat_bytes, mix, quoted, span_hashes, word_spans

# A run has at least so many words, and so many rounds of its period.
LEAST_WORDS, LEAST_ROUNDS = 6, 4
# Words in a row that occur LEAST_ROUNDS - 1 times or more within any run.
GRAM = 3

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False


def suffix_tree(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """(length, parent, prefixes) of a suffix automaton: each state's longest
    string and its parent among the states, and the state of each prefix. State
    0 is the empty string."""
    length, parent, prefixes = [0], [-1], []
    follow: list[dict[int, int]] = [{}]
    last = 0
    for size, word in enumerate(words, 1):
        new = len(length)
        length.append(size)
        parent.append(0)
        follow.append({})
        state = last
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = parent[state]
        if state >= 0:
            old = follow[state][word]
            if length[old] != length[state] + 1:
                # The shorter strings of the state now occur in more places.
                short = len(length)
                length.append(length[state] + 1)
                parent.append(parent[old])
                follow.append(follow[old].copy())
                parent[old] = short
                while state >= 0 and follow[state].get(word) == old:
                    follow[state][word] = short
                    state = parent[state]
                old = short
            parent[new] = old
        prefixes.append(new)
        last = new
    return length, parent, prefixes


class LastPlaces:
    """A link-cut tree whose preferred paths hold the states that last ended at
    the same word. Node 0, the root, stands for no node."""

    def __init__(self, parent: list[int]):
        self.up = [max(p, 0) for p in parent]
        self.left = [0] * len(parent)
        self.right = [0] * len(parent)
        # The last place of a path is kept at the top of its splay tree.
        self.place = [-1] * len(parent)

    def _splay(self, node: int) -> None:
        """Makes ``node`` the top of its splay tree, which is in order of depth."""
        up, left, right = self.up, self.left, self.right
        top = node
        while left[up[top]] == top or right[up[top]] == top:
            top = up[top]
        self.place[node] = self.place[top]
        while node != top:
            above = up[node]
            far = up[above]
            if above != top:
                self._rotate(above if (left[far] == above) == (left[above] == node) else node)
            self._rotate(node)
            if far == top or above == top:
                break

    def _rotate(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        above = up[node]
        far = up[above]
        if left[above] == node:
            moved = left[above] = right[node]
            right[node] = above
        else:
            moved = right[above] = left[node]
            left[node] = above
        if moved:
            up[moved] = above
        if left[far] == above:
            left[far] = node
        elif right[far] == above:
            right[far] = node
        up[node], up[above] = far, node

    def recolour(self, node: int, place: int) -> list[tuple[int, int]]:
        """(deepest node, last place) of each segment from ``node`` to the root,
        which then all have the given place."""
        segments = []
        below = 0
        while node:
            self._splay(node)
            segments.append((node, self.place[node]))
            cut = self.right[node]
            if cut:
                self.place[cut] = self.place[node]
            self.right[node] = below
            below, node = node, self.up[node]
        self.place[below] = place
        return segments


def periodic_runs(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    length, parent, prefixes = suffix_tree(words)
    places = LastPlaces(parent)
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        for node, before in places.recolour(state, end):
            period = end - before
            if before >= 0 and length[node] >= (LEAST_ROUNDS - 1) * period:
                # The string and its earlier copy overlap to a longer stretch,
                # whose start is the same for every word up to the run's last.
                ends[end - length[node] - period + 1, period] = end
    runs = [(start, end - start + 1, period) for (start, period), end in ends.items()]
    return sorted(((s, n, p) for s, n, p in runs if n >= LEAST_WORDS), key=lambda run: (run[0], run[2]))


def possible_stretches(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches of words that hold all runs. ``codes`` are
    the words of several texts, which start at ``bounds``."""
    n = len(codes) - GRAM + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    factors = mix(np.arange(1, GRAM + 2, dtype=np.uint64)) | np.uint64(1)
    grams = owner[:n].astype(np.uint64) * factors[GRAM]
    for k in range(GRAM):
        grams += codes[k : k + n] * factors[k]
    grams = mix(grams)
    order = np.argsort(grams, kind="stable")
    new = np.append(True, np.diff(grams[order]) != 0)
    first = np.append(np.flatnonzero(new), n)
    often = np.zeros(n, bool)
    often[order] = np.repeat(np.diff(first) >= LEAST_ROUNDS - 1, np.diff(first))
    often &= owner[:n] == owner[GRAM - 1 :]
    edges = np.diff(np.concatenate([[0], often, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + GRAM - 1
    long = ends - starts >= LEAST_WORDS
    return starts[long], ends[long]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``runs`` and ``collapsed_text``.

    ``runs`` lists (start, length, period) of every periodic run: words that
    repeat with a smallest period, for six words and four rounds at least, and as
    far as they go. Words are parted by ASCII white space and numbered from 0.
    ``collapsed_text`` holds the words without all rounds after the first of any
    run, parted by one space. Null counts as empty. Ids may repeat or be null.
    Other columns are ignored.
    """
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))

    def step(column: pa.Array) -> list[pa.Array]:
        data, offsets = flat_bytes(column)
        starts, ends = word_spans(data, offsets, _WORD_BYTES)
        codes = span_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        found: dict[int, list[tuple[int, int, int]]] = {}
        for start, end in zip(*possible_stretches(codes, bounds)):
            owner = int(np.searchsorted(bounds, start, "right")) - 1
            shift = int(start - bounds[owner])
            own = periodic_runs(codes[start:end].tolist())
            found.setdefault(owner, []).extend((s + shift, n, p) for s, n, p in own)
        runs, kept = [], []
        for i, text in enumerate(column.cast(pa.large_binary()).to_pylist()):
            words = (text or b"").split()
            own = found.get(i, [])
            if own:
                stay = np.ones(len(words), bool)
                for start, length, period in own:
                    stay[start + period : start + length] = False
                words = [words[k] for k in np.flatnonzero(stay)]
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            kept.append(b" ".join(words))
        return [pa.array(runs, run_type), pa.array(kept, pa.binary()).cast(pa.string())]

    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    fields = T.StructType.fromDDL(
        "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    ).fields
    return add_columns(texts, "text", fields, lambda: step).select(F.col("id").alias(id_col), "runs", "collapsed_text")
