"""Record transforms and the word count.

The pipeline of the text jobs, as plain ``DataFrame -> DataFrame`` functions
that compose with ``df.transform`` and work on batch and streaming input:

    records --decode_records--> (key, value) text
            --split_words / lowercase_words--> one row per word
            --count_words--> (word, count)

Records keep their ``topic``, ``partition`` and ``offset`` columns, and word
rows add ``pos``, so the text order can always be restored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.functions.text import (
    decode_text,
    fail_on_null,
    lower_text,
    prefix_value,
    update_trace_line,
    word_trace_line,
    words as words_expr,
)
from textflow.operators.ordered import BLOCK, deal_blocks, with_running_count

NULL_VALUE_MESSAGE = "record with a null value: the text jobs cannot split it"

ON_NULL = ("skip", "fail")

# Offsets per block of the running count. One task holds all words of the records
# of a block, and the per-word window holds one row per block: 2^13 keeps a task
# near 3e6 words for records of a few hundred words, and a frequent word of 1e10
# records near 1e6 rows.
CHANGELOG_BLOCK = 1 << 13


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes to text (U+FFFD for ill-formed UTF-8)."""
    return records.withColumns(
        {c: decode_text(c) for c in ("key", "value") if c in records.columns}
    )


def prefix_records(decoded: DataFrame, prefix: str | None = None) -> DataFrame:
    """One record out per record in: same key, prefixed value (null as 'null')."""
    expr = prefix_value("value") if prefix is None else prefix_value("value", prefix)
    return decoded.withColumn("value", expr)


def _text_rows(decoded: DataFrame, on_null: str) -> DataFrame:
    if on_null not in ON_NULL:
        raise ValueError(f"on_null must be one of {ON_NULL}, not {on_null!r}")
    if on_null == "fail":
        return decoded.withColumn("value", fail_on_null("value", NULL_VALUE_MESSAGE))
    return decoded.where(F.col("value").isNotNull())


def _explode(decoded: DataFrame, word_list, keep: list[str]) -> DataFrame:
    cols = [c for c in ["topic", "partition", "offset", BLOCK, *keep] if c in decoded.columns]
    return decoded.select(*cols, F.posexplode(word_list).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("long")
    )


def split_words(decoded: DataFrame, *, on_null: str = "skip") -> DataFrame:
    """One row per word of each value, keeping key, case, repeats and order.

    ``on_null="skip"`` drops records with a null value; ``"fail"`` stops the
    job on the first one (strict mode: a null value has no text to split).
    """
    rows = _text_rows(decoded, on_null)
    return _explode(rows, words_expr("value"), ["key"])


def lowercase_words(decoded: DataFrame, *, on_null: str = "skip", keep: Sequence[str] = ("key",)) -> DataFrame:
    """As ``split_words``, after lower-casing the whole value. The columns in
    ``keep`` stay with each word."""
    rows = _text_rows(decoded, on_null).withColumn("_lower", lower_text("value"))
    return _explode(rows, words_expr("_lower"), list(keep))


def rekey_by_word(word_rows: DataFrame) -> DataFrame:
    """The word becomes the record key (and value); the input key is dropped."""
    return word_rows.withColumns({"key": F.col("word"), "value": F.col("word")})


def count_words(word_rows: DataFrame, *within: str) -> DataFrame:
    """Occurrences per word: (word, count), or per word and ``within`` columns.

    Planned as a partial count per task before the shuffle, so a hot word
    costs one row per task, not one per occurrence.
    """
    return word_rows.groupBy(*within, "word").agg(F.count(F.lit(1)).alias("count"))


def count_by_key(decoded: DataFrame) -> DataFrame:
    """Records per (decoded) key; null keys are not counted."""
    return (
        decoded.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def vocabulary(counts: DataFrame) -> DataFrame:
    """One row: the number of different words and of occurrences."""
    return counts.agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_words"),
    )


def deal_records(decoded: DataFrame, *, block: int = CHANGELOG_BLOCK) -> DataFrame:
    """Puts the records of each block of offsets into one task. Their words can
    then be counted by ``count_changelog`` without moving every occurrence."""
    return deal_blocks(decoded, ["partition", "topic"], "offset", block=block)


def count_changelog(word_rows: DataFrame, *, block: int = CHANGELOG_BLOCK) -> DataFrame:
    """The finest changelog: one update per occurrence with the running total.

    Occurrences are ordered by (partition, offset, pos); ``count`` is the
    number of occurrences of the same word at or before this one. The running
    count is computed in blocks of offsets, so a hot word is spread over
    many tasks (see ``textflow.operators.ordered``). Words of records dealt by
    ``deal_records`` keep the blocks given there.
    """
    return with_running_count(
        word_rows,
        by=["word"],
        major=["partition", "topic"],
        order="offset",
        minor=["pos"],
        out_col="count",
        block=block,
    )


def trace_words(word_rows: DataFrame) -> DataFrame:
    """The trace line of each word entering the count: ``Word: (KEY, WORD)``."""
    return word_rows.withColumn("line", word_trace_line("key", "word"))


def trace_updates(updates: DataFrame) -> DataFrame:
    """The trace line of each outgoing update: ``Outgoing record (WORD, N)``."""
    return updates.withColumn("line", update_trace_line("word", "count"))
