"""Approximate word statistics in bounded memory.

* ``approx_distinct_words``: HyperLogLog sketches (Spark's ``hll_sketch_agg``),
  merged in two levels.
* ``count_min_sketch`` / ``estimate_counts``: a Count-Min sketch (Cormode and
  Muthukrishnan, 2005) kept as a table of ``depth x width`` cells. Building it
  is an ordinary aggregation on (row, column), so every task holds at most
  ``depth x width`` partial counts and the result has a fixed size. Estimates
  never undercount and overcount by at most ``eps * N`` with probability
  ``1 - delta`` per word.
* ``heavy_words``: mergeable Misra-Gries summaries (Agarwal et al., 2012).
  Each task folds its words into at most ``k`` counters, batch by batch; the
  summaries are merged by adding counters and subtracting the (k+1)-th
  largest. Estimates undercount by at most ``N / (k + 1)``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.session import checkpoint_root, ship_package

# Default error share of the frequency summaries and confidence of the sketch.
DEFAULT_ERROR = 1e-4
DEFAULT_DELTA = 1e-3


def approx_distinct_words(
    word_rows: DataFrame, *, lg_config_k: int = 14, fan_in: int = 1024
) -> DataFrame:
    """One row: an estimate of the number of different words.

    Each task builds a HyperLogLog sketch of its words (``hll_sketch_agg``,
    about 2^lg_config_k bytes); the sketches are unioned in two levels, first
    in ``fan_in`` groups of tasks and then once, so no single task receives a
    sketch per input task. lg_config_k = 14 gives about 0.8% standard error.
    """
    per_task = word_rows.select(
        "word", (F.spark_partition_id() % F.lit(fan_in)).alias("_group")
    )
    level_one = per_task.groupBy("_group").agg(
        F.hll_sketch_agg("word", lg_config_k).alias("_sketch")
    )
    return level_one.agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(
            "distinct_words"
        )
    )


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a Count-Min sketch with error ``eps`` and failure
    probability ``delta`` per query."""
    return max(1, math.ceil(math.log(1.0 / delta))), math.ceil(math.e / eps)


def _cells(word_rows: DataFrame, depth: int, width: int) -> DataFrame:
    rows = word_rows.select(
        "word", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    )
    return rows.withColumn("col", F.pmod(F.xxhash64("row", "word"), F.lit(width)))


def count_min_sketch(
    word_rows: DataFrame,
    *,
    eps: float = DEFAULT_ERROR,
    delta: float = DEFAULT_DELTA,
) -> DataFrame:
    """The sketch as (row, col, count) cells: at most ``depth x width`` rows."""
    depth, width = sketch_shape(eps, delta)
    return (
        _cells(word_rows, depth, width)
        .groupBy("row", "col")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def estimate_counts(
    sketch: DataFrame,
    words: DataFrame,
    *,
    eps: float = DEFAULT_ERROR,
    delta: float = DEFAULT_DELTA,
) -> DataFrame:
    """Estimated count of each word of ``words`` (one column, word): the least
    of its cells. The sketch has a fixed, bounded size, so it is broadcast."""
    depth, width = sketch_shape(eps, delta)
    probes = _cells(words.select("word"), depth, width)
    hit = probes.join(F.broadcast(sketch), ["row", "col"], "left")
    return hit.groupBy("word").agg(
        F.coalesce(F.min("count"), F.lit(0)).cast("long").alias("count")
    )


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most k counters."""
    if len(counts) <= k:
        return counts
    kth = counts.nlargest(k + 1).iloc[-1]
    counts = counts - kth
    return counts[counts > 0]


def _summarize_partition(k: int):
    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            summary = summary.add(pdf["word"].value_counts(), fill_value=0).astype(
                "int64"
            )
            summary = _prune(summary, k)
        yield pd.DataFrame(
            {
                "word": pd.Series(summary.index, dtype="object"),
                "count": summary.to_numpy(dtype="int64"),
            }
        )
        yield pd.DataFrame({"word": pd.Series([None], dtype="object"), "count": [total]})

    return run


def frequency_summary(word_rows: DataFrame, *, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries of ``word_rows`` (one column, word).

    Each task gives at most k (word, count) counters, plus one row with a null
    word whose count is the number of words the task has seen.
    """
    ship_package(word_rows.sparkSession)
    return word_rows.select("word").mapInPandas(
        _summarize_partition(k), "word string, count long"
    )


def merge_summaries(summaries: DataFrame, *, k: int) -> tuple[DataFrame, int]:
    """Merges per-task summaries into one of at most k counters.

    Counters are added per word, then the (k+1)-th largest sum is subtracted
    and what stays positive is kept. Returns (counters, N). The merged table
    holds at most (tasks x k) rows; it is checkpointed so that N, the
    threshold and the result come from one pass over the input.
    """
    checkpoint_root(summaries.sparkSession)
    merged = (
        summaries.groupBy("word")
        .agg(F.sum("count").cast("long").alias("count"))
        .checkpoint(eager=True)
    )
    n = merged.where(F.col("word").isNull()).agg(F.sum("count")).first()[0] or 0
    counters = merged.where(F.col("word").isNotNull())
    top = counters.orderBy(F.desc("count")).limit(k + 1)
    row = top.agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("m")).first()
    kth = row["m"] if row["n"] > k else 0
    out = counters.select("word", (F.col("count") - F.lit(kth)).alias("count"))
    return out.where(F.col("count") > 0), int(n)


def counters_for_error(error: float) -> int:
    """Counters needed so that the undercount stays below ``error * N``."""
    return math.ceil(1.0 / error)


def heavy_words(
    word_rows: DataFrame,
    *,
    share: float = 1e-3,
    error: float = DEFAULT_ERROR,
) -> DataFrame:
    """Words making up at least ``share`` of all occurrences, in one pass over
    the words with at most ``k = 1/error`` counters per task.

    Every word with count >= share*N is listed and none below
    (share-error)*N; ``count`` lies in [c - error*N, c].
    """
    k = counters_for_error(error)
    counters, n = merge_summaries(frequency_summary(word_rows, k=k), k=k)
    return counters.where(F.col("count") >= F.lit((share - error) * n))
