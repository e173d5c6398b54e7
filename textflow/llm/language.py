"""Language identification with a small convolutional network over bytes.

The network has filters of several widths over raw bytes, keeps each filter's
maximum within a window of fixed length, and ends in a softmax. It is trained
with numpy on the driver, on a bounded sample of labelled windows, and then
applied inside tasks to every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.llm.arrays import add_columns, flat_bytes, quoted

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 192
# Labelled texts per language that training uses, one window of each.
SAMPLE_PER_LANGUAGE = 1500
EPOCHS, BATCH, RATE = 12, 64, 0.01
# Windows that go through the network at once.
_STEP = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class ByteNetwork:
    """Filter weights (place x byte x filter), output weights, and labels.

    Narrow filters have zero weights at their last places."""

    languages: list[str]
    filters: np.ndarray
    output: np.ndarray
    training: bool = False

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest response per window, and where it occurs."""
        at = np.ascontiguousarray(windows.T).astype(np.intp)
        width = len(self.filters)
        best = np.full((len(windows), self.filters.shape[2]), -np.inf, np.float32)
        places = np.zeros(best.shape, np.int16)
        for i in range(len(at) - width + 1):
            response = self.filters[0].take(at[i], 0)
            for k in range(1, width):
                response += self.filters[k].take(at[i + k], 0)
            if self.training:
                places[response > best] = i
            np.maximum(best, response, out=best)
        return np.maximum(best, 0), places

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.output[1:] + self.output[0]
        e = np.exp(scores - scores.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, text) of the windows that cover all texts. They overlap
    by the widest filter but one byte, so no run of bytes is cut; an empty text
    has one empty window."""
    stride = WINDOW - max(WIDTHS) + 1
    sizes = np.diff(offsets)
    counts = np.maximum(-(-(sizes - max(WIDTHS) + 1) // stride), 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[text] + within * stride
    return starts, np.minimum(WINDOW, offsets[text + 1] - starts), text


def window_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The windows as rows of lower-case bytes, filled up with spaces."""
    at = np.arange(WINDOW)
    inside = at < lengths[:, None]
    if not len(data):
        return np.full(inside.shape, 0x20, np.uint8)
    rows = _LOWER[data[np.minimum(starts[:, None] + at, len(data) - 1)]]
    return np.where(inside, rows, 0x20)


def train(texts: list[str], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Fits the network to labelled texts of up to one window each.

    Half of the examples of an epoch are cut short, so that short texts are
    learned too. The same input gives the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    classes = np.searchsorted(languages, labels)
    data, offsets = flat_bytes(pa.array(texts, pa.string()))
    sizes = np.minimum(np.diff(offsets), WINDOW)
    widths = np.repeat(WIDTHS, FILTERS)
    used = (np.arange(max(WIDTHS))[:, None] < widths)[:, None, :]
    net = ByteNetwork(
        languages,
        (rng.normal(0, 0.1, (max(WIDTHS), 256, len(widths))) * used).astype(np.float32),
        rng.normal(0, 0.1, (1 + len(widths), len(languages))).astype(np.float32),
    )
    net.training = True
    weights = [net.filters, net.output]
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        short = rng.random(len(texts)) < 0.5
        lengths = np.where(short, np.maximum(sizes * rng.random(len(texts)), np.minimum(sizes, 12)), sizes).astype(int)
        order = rng.permutation(len(texts))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            windows = window_bytes(data, offsets[rows], lengths[rows])
            pooled, places = net.pooled(windows)
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), classes[rows]] -= 1
            error /= len(rows)
            # Only the place of a filter's maximum passes the error on.
            back = (error @ net.output[1:].T) * (pooled > 0)
            filters = np.zeros_like(net.filters)
            for k in range(max(WIDTHS)):
                seen = np.take_along_axis(windows, places.astype(np.intp) + k, 1)
                np.add.at(filters[k], (seen, np.arange(len(widths))), back)
            gradients = [filters * used, np.concatenate([error.sum(0, keepdims=True), pooled.T @ error])]
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):  # Adam
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    net.training = False
    return net


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> ByteNetwork | None:
    """Trains on about ``per_language`` texts of each language, picked by a
    hash of their id, with one window from anywhere in each text.

    Rows without text or language are skipped; None if nothing is left. Only
    the sample, of bounded size for each language, reaches the driver."""
    rows = labelled.select(
        F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"), F.col(quoted(lang_col)).alias("lang")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return None
    cut = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    start = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    sample = rows.where(drawn < cut[F.col("lang")]).select(
        "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")
    )
    found = sorted((r["lang"], r["text"]) for r in sample.collect())
    return train([t for _, t in found], [lang for lang, _ in found]) if found else None


def predict_language(docs: DataFrame, net: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``: the language with the greatest mean
    probability over all windows of the text, and that mean.

    A text that is null or has no letter gets ``und`` and 0.0, and so does
    every text if ``net`` is None. Columns of these names are replaced.
    """
    text = F.col(quoted(text_col))
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def step(texts: pa.Array) -> list[pa.Array]:
        data, offsets = flat_bytes(texts)
        starts, lengths, owner = cut_windows(data, offsets)
        total = np.zeros((len(texts), len(net.languages)))
        for i in range(0, len(starts), _STEP):
            part = slice(i, i + _STEP)
            pooled, _ = net.pooled(window_bytes(data, starts[part], lengths[part]))
            np.add.at(total, owner[part], net.probabilities(pooled) * np.maximum(lengths[part], 1)[:, None])
        share = total / total.sum(1, keepdims=True)
        best = share.argmax(1)
        return [pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(share.max(1))]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    found = add_columns(docs, text_col, fields, lambda: step)
    if text_col.lower() in ("lang_pred", "score"):
        return found
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
        }
    )
