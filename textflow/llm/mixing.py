"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates that meet
the targets, entropy balancing takes those that stay closest to taking every
document once: with sizes s and rates r, it minimises the sum of
``s ** 0.9 * (r * log(r) - r + 1)`` under ``sum(s * r) = target``. A departure
weighs nearly as much as the words that it concerns. The solution has the form
``r = exp(dual * s ** 0.1)``, with one dual value per source, found by Newton's
method on the sums of all documents. A source that shrinks keeps more of its
short documents, and so more documents for the same words. Rates are then rounded to
copies along the documents in order of length, which keeps every source within
about its longest document of the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.arrays import quoted
from textflow.session import checkpoint_root

# Most copies of a document, and the weights that sources get in turn.
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
# The feature is size ** LENGTH_POWER, and entropy is weighted by the size to the
# power of 1 - LENGTH_POWER; 0 would treat all lengths alike.
LENGTH_POWER = 0.1
# Length classes per doubling: rates are equal within a class.
CLASSES_PER_DOUBLING = 8
NEWTON_STEPS = 25
# Starts of the rounding that are compared.
STARTS = 16
# Blocks of one length class, which bound what one task sorts.
BLOCKS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total of all sizes. No target exceeds ``most`` times the source's size;
    the excess is shared by weight among the others until none is above."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = sizes.withColumn("weight", F.array(*map(F.lit, weights))[F.pmod(place, F.lit(len(weights)))])
    # Sources reach their limit in the order of limit / weight. Each level is
    # the share per weight if exactly the sources before are at their limit; it
    # rises as long as that is so, and falls from there on.
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    return weighed.withColumn("level", level).select(
        "source",
        "source_size",
        F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def _dual(cells: Column, target: Column, size: Column, most: int) -> Column:
    """The dual value at which the tilted rates give ``target`` words.

    ``cells`` holds (feature, words) per length class. The sum of words grows
    with the dual value; a Newton step that leaves the interval known to hold
    the solution is replaced by its middle."""
    ceiling = F.lit(math.log(most))
    start = F.struct(
        F.least(F.log(target / size), F.lit(0.0)).alias("low"),
        F.when(target > size, ceiling).otherwise(0.0).alias("high"),
        F.lit(0.0).alias("at"),
    )

    def step(state: Column, _: Column) -> Column:
        def add(sums: Column, cell: Column) -> Column:
            rate = F.exp(state["at"] * cell["feature"])
            free = rate < most
            return F.struct(
                (sums["words"] + cell["words"] * F.least(rate, F.lit(float(most)))).alias("words"),
                (sums["slope"] + F.when(free, cell["words"] * cell["feature"] * rate).otherwise(0.0)).alias("slope"),
            )

        def move(sums: Column) -> Column:
            above = sums["words"] > target
            low = F.when(above, state["low"]).otherwise(state["at"])
            high = F.when(above, state["at"]).otherwise(state["high"])
            newton = state["at"] - (sums["words"] - target) / F.when(sums["slope"] > 0, sums["slope"])
            inside = F.coalesce((newton >= low) & (newton <= high), F.lit(False))
            return F.struct(low.alias("low"), high.alias("high"), F.when(inside, newton).otherwise((low + high) / 2).alias("at"))

        zero = F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope"))
        return F.aggregate(cells, zero, add, move)

    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step, lambda s: s["at"])


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    *,
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_COPIES,
) -> DataFrame:
    """One row per document: ``id_col``, ``source``, ``size``, ``source_size``,
    ``target`` (both of its source) and ``copies``, from 0 to ``most``.

    ``size`` gives a document's length; null counts as 0, and documents of
    length 0 are taken once. The same documents always give the same copies.
    Rows that repeat both id and size take their copies in any order. Ids may
    repeat or be null. Columns that ``size`` doesn't use are ignored.
    """
    checkpoint_root(docs.sparkSession)
    doubling = F.floor(F.log2("size") * CLASSES_PER_DOUBLING)
    rows = (
        docs.select(
            F.col(quoted(id_col)).alias("id"),
            F.col(quoted(source_col)).alias("source"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        )
        .withColumn("class", F.when(F.col("size") > 0, doubling).otherwise(-1).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(BLOCKS)).cast("int"))
        .checkpoint()
    )
    blocks = rows.groupBy("source", "class", "block").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    feature = F.pow(F.lit(2.0), F.col("class") * (LENGTH_POWER / CLASSES_PER_DOUBLING))
    classes = blocks.groupBy("source", "class").agg(F.sum("words").alias("words"))
    sources = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.collect_list(F.struct(feature.alias("feature"), F.col("words").cast("double").alias("words"))).alias("cells"),
    )
    same = F.col("t.source").eqNullSafe(F.col("s.source"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    duals = (
        sources.alias("s")
        .join(targets.alias("t"), same)
        .select(
            "s.source",
            "s.source_size",
            "t.target",
            F.when(F.col("t.target") >= most * F.col("s.source_size"), F.lit(math.log(most)))
            .otherwise(_dual(F.col("s.cells"), F.col("t.target"), F.col("s.source_size"), most))
            .alias("dual"),
        )
    )
    # Rates add up along each source from its longest documents on; a document
    # gets the whole numbers that its step of the sum passes.
    rate = F.when(F.col("class") < 0, F.lit(1.0)).otherwise(
        F.least(F.exp(F.col("dual") * feature), F.lit(float(most)))
    )
    along = Window.partitionBy("b.source").orderBy(F.desc("class"), "block").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        blocks.alias("b")
        .join(duals.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .withColumn("rate", rate)
        .select(
            "b.source", "class", "block", "source_size", "target", "rate",
            F.coalesce(F.sum(F.col("rate") * F.col("n")).over(along), F.lit(0.0)).alias("before"),
        )
    )
    keys = ["class", "block"]
    ordered = Window.partitionBy("source", *keys).orderBy(F.desc("size"), F.xxhash64("id", F.lit("order")), "id")
    ranked = rows.withColumn("rank", F.row_number().over(ordered))
    joined = ranked.alias("r").join(
        plan.alias("p"),
        F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.class") == F.col("p.class")) & (F.col("r.block") == F.col("p.block")),
    )
    rows = joined.select(
        F.col("r.id").alias("id"),
        F.col("r.source").alias("source"),
        "size",
        "source_size",
        "target",
        (F.col("before") + F.col("rate") * (F.col("rank") - 1)).alias("low"),
        (F.col("before") + F.col("rate") * F.col("rank")).alias("high"),
    ).checkpoint()

    # Where the whole numbers start is free: of a few starts, each source takes
    # the one that comes nearest to its target.
    def copies(start: Column) -> Column:
        passed = F.floor(F.round("high", 6) + start) - F.floor(F.round("low", 6) + start)
        return F.when(F.col("size") > 0, F.least(passed, F.lit(most))).otherwise(1)

    starts = [i / STARTS for i in range(STARTS)]
    misses = F.array(
        *[F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(s))) - F.first("target")).alias("miss"), F.lit(s).alias("start")) for s in starts]
    )
    best = rows.groupBy("source").agg(F.array_min(misses)["start"].alias("start"))
    return (
        rows.alias("r")
        .join(best.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")))
        .select(
            F.col("id").alias(id_col),
            "r.source",
            "size",
            "source_size",
            "target",
            copies(F.col("start")).cast("int").alias("copies"),
        )
    )
