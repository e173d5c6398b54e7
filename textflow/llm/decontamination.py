"""Benchmark decontamination: Wu-Manber search for the windows of test items.

A window is ten words in a row of a benchmark item. All windows are looked for
at once. A table tells from a block of three words how far the search may move
on: where no window holds the block, nearly a whole window is skipped. Where a
window can end, the hash of the words before that place selects the windows to
compare, word by word.

Many places of a slice of texts move on together, so that each step is a few
numpy calls. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.llm.arrays import add_columns, mix, quoted
from textflow.llm.licences import words
from textflow.session import checkpoint_root

WINDOW, BLOCK = 10, 3
# Benchmark words that one search holds, and those of the longest piece that an
# item is cut into. A larger benchmark is looked for in several passes.
SEARCH_WORDS, PIECE_WORDS = 1 << 20, 1 << 12
# Words between the places that move on together.
_LANE = 256
_BETWEEN = np.zeros(1, np.int32)  # parts texts; no word has this number
_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


class StringSearch:
    """Finds strings of ``size`` words: the rows of ``strings``, all different
    and made of positive word numbers."""

    def __init__(self, strings: np.ndarray):
        self.size = strings.shape[1]
        self.block = min(BLOCK, self.size)
        self.bits = np.uint64(64 - min(24, max(10, (8 * strings.size).bit_length())))
        most = self.size - self.block + 1
        self.shift = np.full(1 << (64 - int(self.bits)), most, np.uint8)
        for end in range(self.block - 1, self.size):
            codes = self._codes(strings, np.full(len(strings), end), np.arange(len(strings)))
            self.shift[codes] = np.minimum(self.shift[codes], self.size - 1 - end)
        keys = self._keys(strings)
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.strings = keys[self.order], strings[self.order]

    def _codes(self, text: np.ndarray, ends: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Places in the shift table of the blocks that end at ``ends``."""
        total = np.zeros(len(ends), np.uint64)
        for k in range(self.block):
            value = text[ends - k] if rows is None else text[rows, ends - k]
            total += value.astype(np.uint64) * _FACTORS[k]
        return (total * _FACTORS[-1] >> self.bits).astype(np.int64)

    def _keys(self, strings: np.ndarray) -> np.ndarray:
        return mix((strings.astype(np.uint64) * _FACTORS[: self.size]).sum(1, dtype=np.uint64))

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        at = np.arange(self.size - 1, len(text), _LANE)
        stop = np.minimum(at + _LANE, len(text))
        found = [at[:0]]
        while len(at):
            skip = self.shift[self._codes(text, at)]
            found.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.concatenate(found)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(string, start) of every occurrence in the word numbers of ``text``."""
        ends = self._possible_ends(text)
        strings, starts = [ends[:0]], [ends[:0]]
        for i in range(0, len(ends), 1 << 16):
            start = ends[i : i + (1 << 16)] - self.size + 1
            read = text[start[:, None] + np.arange(self.size)]
            keys = self._keys(read)
            at = np.searchsorted(self.keys, keys)
            rows = np.arange(len(start))
            while True:  # once, unless different strings share a hash
                here = (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == keys[rows])
                rows, at = rows[here], at[here]
                if not len(rows):
                    break
                same = (self.strings[at] == read[rows]).all(1)
                strings.append(self.order[at[same]])
                starts.append(start[rows[same]])
                at = at + 1
        return np.concatenate(strings), np.concatenate(starts)


class BenchmarkSearch:
    """Finds the windows of benchmark items, given as (item, words)."""

    def __init__(self, items: Sequence[tuple[str | None, Sequence[str]]]):
        self.numbers: dict[bytes, int] = {}
        self.items = sorted({item for item, _ in items if item is not None})
        place = {item: i for i, item in enumerate(self.items)}
        windows: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for item, spoken in items:
            text = [self.numbers.setdefault(w.encode(), len(self.numbers) + 1) for w in spoken]
            if text:
                size = min(WINDOW, len(text))
                own = np.lib.stride_tricks.sliding_window_view(np.array(text, np.int32), size)
                windows.setdefault(size, []).append((own, np.full(len(own), place.get(item, -1))))
        # Per window length: the search, and which items hold each window.
        self.searches = []
        for found in windows.values():
            strings, string = np.unique(np.concatenate([w for w, _ in found]), axis=0, return_inverse=True)
            held = np.unique(np.stack([string.ravel(), np.concatenate([i for _, i in found])], 1), axis=0)
            bounds = np.searchsorted(held[:, 0], np.arange(len(strings) + 1))
            self.searches.append((StringSearch(strings), bounds, held[:, 1]))

    def scan(self, texts: Sequence[bytes | None]) -> list[tuple[int, np.ndarray, list[str]]]:
        """(number of words, places of hit words, items found) of each text."""
        parts = []
        for text in texts:
            spoken = words(text or b"")
            parts += [np.fromiter(map(self.numbers.get, spoken, repeat(0)), np.int32, len(spoken)), _BETWEEN]
        ends = np.cumsum([len(p) for p in parts[::2]]) + np.arange(len(texts))
        first = np.append(0, ends[:-1] + 1)
        text = np.concatenate(parts) if parts else np.empty(0, np.int32)
        depth = np.zeros(len(text) + 1, np.int64)
        items: list[list[np.ndarray]] = [[] for _ in texts]
        for search, bounds, held in self.searches:
            strings, starts = search.find(text)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + search.size, -1)
            pairs = np.unique(np.stack([np.searchsorted(ends, starts), strings], 1), axis=0)
            for owner, string in pairs.tolist():
                items[owner].append(held[bounds[string] : bounds[string + 1]])
        hit = np.flatnonzero(np.cumsum(depth))
        cuts = np.searchsorted(hit, np.append(first, len(text)))
        return [
            (
                int(ends[i] - first[i]),
                hit[cuts[i] : cuts[i + 1]] - first[i],
                [self.items[k] for k in np.unique(np.concatenate(items[i])) if k >= 0] if items[i] else [],
            )
            for i in range(len(texts))
        ]


def _pieces(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    # (item, words) of every item, cut so that no window is lost or parted.
    lower = F.translate(F.col(quoted(text_col)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spoken = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    items = benchmark.select(F.col(quoted(item_col)).cast("string").alias("item"), spoken.alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)), F.lit(PIECE_WORDS))
    return items.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), F.lit(PIECE_WORDS + WINDOW - 1)).alias("words")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    search_words: int = SEARCH_WORDS,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``hit_words`` (the places
    of words inside a benchmark window, from 0) and ``items`` (the ids, as
    sorted strings, of the items whose windows occur).

    Words are runs of ASCII letters and digits and of characters beyond ASCII;
    A-Z count as a-z. A window is ten words in a row of an item; an item with
    fewer words is one window, and one without words has none. Null texts have
    no words. A window of an item with a null id hits words, but the item is not
    listed. Ids may repeat or be null. Other columns are ignored.

    The benchmark is searched for in passes of about ``search_words`` of its
    words, so neither the driver nor a task ever holds more of it.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    pieces = _pieces(benchmark, item_col, item_text_col).checkpoint()
    passes = -(-(pieces.agg(F.sum(F.size("words"))).first()[0] or 1) // search_words)
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    fields = T.StructType.fromDDL("n_words long, hit_words array<int>, items array<string>").fields

    def scan(number: int) -> DataFrame:
        own = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == number).collect()
        shared = spark.sparkContext.broadcast(BenchmarkSearch([(row.item, row.words) for row in own]))

        def compute():
            search = shared.value

            def step(column: pa.Array) -> list[pa.Array]:
                found = search.scan(column.cast(pa.large_binary()).to_pylist())
                kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string())]
                return [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]

            return step

        return add_columns(texts, "text", fields, compute)

    found = scan(0)
    if passes > 1:
        # Rows that repeat id and text are counted, and given back, each.
        key = ["id", F.sha2("text", 256).alias("digest"), "n_words", "hit_words", "items"]
        found = found.select(*key)
        for number in range(1, passes):
            found = found.unionAll(scan(number).select(*key))
        found = (
            found.groupBy("id", "digest", "n_words")
            .agg(
                (F.count("*") / passes).cast("int").alias("rows"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit_words")))).alias("hit_words"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            )
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        )
    return found.select(F.col("id").alias(id_col), "n_words", "hit_words", "items")
