"""What the words of a topic tell: trends, phrases, misspellings, and words that
ASCII rules break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.functions.text import WORD_PATTERN, lower_text
from textflow.operators.joins import join_small
from textflow.session import checkpoint_root, checkpointed

_DAY = 86_400_000_000  # microseconds


def full_words(text: Column) -> Column:
    """The words of a text in any script, in order: runs of letters, marks,
    numbers and ``_`` with a letter or number in them."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}_]+"), F.lit(0))
    return F.filter(runs, lambda run: run.rlike(r"[\p{L}\p{N}]"))


def trending_words(word_rows: DataFrame, top: int = 20) -> DataFrame:
    """(week, rank, word, count, previous_count, score): per week the ``top``
    words whose share of all words rose most surely since the week before.

    ``word_rows`` holds (timestamp, word). Weeks start on Monday, in UTC, and
    count only if the calendar week before has words too. The score is Dunning's
    log-likelihood ratio; ties go by the bytes of the word.
    """
    # 1970-01-01 was a Thursday.
    day = F.floor(F.unix_micros("timestamp") / F.lit(_DAY)).cast("int")
    monday = F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))
    # The weeks' totals, the check of their size and the result all start from these counts.
    counts = checkpointed(word_rows.groupBy(monday.alias("week"), "word").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("week").agg(F.sum("count").alias("total"))
    before = totals.select(F.date_add("week", 7).alias("week"), F.col("total").alias("previous_total"))
    # A word has one row a week at most, so even a frequent one is a small group.
    by_week = Window.partitionBy("word").orderBy("week")
    follows = F.lag("week").over(by_week) == F.date_sub("week", 7)
    previous = F.when(follows, F.lag("count").over(by_week)).otherwise(0)
    both = join_small(counts.withColumn("previous_count", previous), totals.join(before, "week"), ["week"])

    c, p, all_c, all_p = (F.col(x) for x in ("count", "previous_count", "total", "previous_total"))
    share = (c + p) / (all_c + all_p)
    gone = F.when(p > 0, p * F.ln(p / (all_p * share))).otherwise(0.0)
    exact = "decimal(19,0)"
    rose = c.cast(exact) * all_p.cast(exact) > p.cast(exact) * all_c.cast(exact)
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("score"), "word"))
    scored = both.where(rose).withColumn("score", 2 * (c * F.ln(c / (all_c * share)) + gone))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "week", "rank", "word", "count", "previous_count", "score"
    )


def broken_words(decoded: DataFrame) -> DataFrame:
    """(word, occurrences, fragments) of each lower-case word that holds
    characters beyond ASCII letters, digits and ``_``.

    A full word is a run of letters, marks and numbers of any script and ``_``,
    with a letter or number in it. ``fragments`` are the words that the word count
    finds in its place; there may be none.
    """
    # Only text beyond ASCII can hold such words.
    texts = decoded.where(F.octet_length("value") > F.char_length("value")).select(lower_text("value").alias("text"))
    full = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}_]+"), F.lit(0))).alias("word"))
    return (
        full.where(F.col("word").rlike(r"\W") & F.col("word").rlike(r"[\p{L}\p{N}]"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("word", "occurrences", F.regexp_extract_all("word", F.lit(WORD_PATTERN), F.lit(0)).alias("fragments"))
    )


def phrase_candidates(decoded: DataFrame, least: int = 5) -> DataFrame:
    """(first_word, second_word, count, lift) of each two neighbouring words that
    occur together at least ``least`` times, and more often than by chance.

    Chance is what the pairs with the same first and with the same second word
    lead to expect; ``lift`` is the pair's count divided by that.
    """
    checkpoint_root(decoded.sparkSession)
    texts = decoded.where(F.col("value").isNotNull()).select(full_words(lower_text("value")).alias("words"))
    # The last word meets a null: it starts no pair.
    pair = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    found = texts.select(F.explode(pair).alias("pair")).select("pair.*").where("second_word IS NOT NULL")
    counts = found.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")).checkpoint()

    everything = counts.agg(F.sum("count")).first()[0] or 0
    kept = counts.where(F.col("count") >= least)
    for side in ("first_word", "second_word"):
        wanted = kept.select(side).distinct()
        totals = join_small(counts, wanted, [side], "left_semi").groupBy(side).agg(F.sum("count").alias(f"{side}_total"))
        kept = join_small(kept, totals, [side])
    exact = "decimal(19,0)"
    n, first, second = F.col("count"), F.col("first_word_total"), F.col("second_word_total")
    together = n.cast(exact) * F.lit(everything).cast(exact) > first.cast(exact) * second.cast(exact)
    lift = n.cast("double") * everything / (first.cast("double") * second)
    return kept.where(together).select("first_word", "second_word", "count", lift.alias("lift"))


def _edit_keys(word: Column) -> tuple[Column, Column]:
    # Two words are one edit apart exactly if one asks for a key that the other
    # offers (or they are equal): the word without a character and the place of
    # that character, for a replacement; the word with two neighbours in order and
    # their place, for a swap; the shorter word, for a character added or dropped.
    size = F.char_length(word)
    places = F.sequence(F.lit(1), size)

    def without(i: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, size))

    def ordered(i: Column) -> Column:
        a, b = F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.lit(1))
        return F.concat(F.substring(word, F.lit(1), i - 1), F.least(a, b), F.greatest(a, b), F.substring(word, i + 2, size))

    replaced = F.transform(places, lambda i: F.concat(F.lit("replace "), i.cast("string"), F.lit(" "), without(i)))
    swapped = F.transform(F.slice(places, 2, size), lambda i: F.concat(F.lit("swap "), i.cast("string"), F.lit(" "), ordered(i - 1)))
    shorter = F.transform(places, without)
    both = F.concat(replaced, swapped)
    offers = F.concat(both, F.array(F.concat(F.lit("short "), word)), F.transform(shorter, lambda s: F.concat(F.lit("long "), s)))
    asks = F.concat(both, F.array(F.concat(F.lit("long "), word)), F.transform(shorter, lambda s: F.concat(F.lit("short "), s)))
    return offers, asks


def likely_misspellings(decoded: DataFrame, ratio: int = 10, shortest: int = 5) -> DataFrame:
    """(word, count, correction, correction_count) of each word that is one edit
    away from a word at least ``ratio`` times as frequent.

    An edit adds, drops or replaces a character, or swaps two neighbours. Only
    words of ``shortest`` or more letters and marks take part. The most frequent
    such word is the correction; ties go by the bytes of the word.

    Words never meet in pairs: each key of an edit keeps its most frequent word,
    which is the only one that a rarer word with this key needs to see.
    """
    checkpoint_root(decoded.sparkSession)
    texts = decoded.where(F.col("value").isNotNull()).select(F.explode(full_words(lower_text("value"))).alias("word"))
    counts = (
        texts.where(F.col("word").rlike(rf"^[\p{{L}}\p{{M}}]{{{shortest},}}$"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .checkpoint()
    )
    most = counts.agg(F.max("count")).first()[0] or 0
    offers, asks = _edit_keys(F.col("word"))
    best = F.min(F.struct((-F.col("count")).alias("negative"), F.col("word").alias("correction")))
    offered = (
        counts.where(F.col("count") >= ratio)
        .select("word", "count", F.explode(offers).alias("edit"))
        .groupBy("edit")
        .agg(best.alias("best"))
    )
    asked = counts.where(F.col("count") * ratio <= most).select("word", "count", F.explode(asks).alias("edit"))
    found = asked.join(offered, "edit").where(-F.col("best.negative") >= ratio * F.col("count"))
    return (
        found.groupBy("word", "count")
        .agg(F.min("best").alias("best"))
        .select("word", "count", "best.correction", (-F.col("best.negative")).alias("correction_count"))
    )
