"""Sharding by a hierarchical weighted hash tree.

Shards are the leaves of a tree of regions and racks. A row descends from the
root: at each level every child draws a number from a hash of the row's key
and the child's name, scaled by the child's weight, and the smallest draw
wins. Children therefore get rows in proportion to their weights. A draw
depends only on its own child, so that a changed weight moves rows only into
or out of that child's subtree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.arrays import quoted, unused_names
from textflow.operators.joins import join_small

# region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

# Blocks per shard for numbering its rows; bounds what one task sorts.
SLOT_BLOCKS = 1024


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return {
        f"region-{a}": {f"rack-{a}-{b}": {next(number): 1.0 for _ in range(shards)} for b in range(racks)}
        for a in range(regions)
    }


def add_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    The weights of all present subtrees stay the same, so that the new shard
    takes rows from all others, and no row moves between those."""
    shards = [s for racks in tree.values() for rack in racks.values() for s in rack]
    new = max(shards, default=-1) + 1
    return {**tree, f"region-of-{new}": {f"rack-of-{new}": {new: weight}}}


def _draw(key: Column, weights: Mapping[str, float], results: Mapping[str, Column]) -> Column:
    """The result of the child whose weighted draw is smallest."""
    if len(weights) == 1:
        return next(iter(results.values()))
    draws = []
    for n, (name, weight) in enumerate(weights.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(n).alias("n")))
    winner = F.array_min(F.array(*draws))["n"]
    return _choose(winner, list(results.values()))


def _choose(n: Column, results: list[Column]) -> Column:
    out = F.when(n == 0, results[0])
    for i, result in enumerate(results[1:], 1):
        out = out.when(n == i, result)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a row with this key; a null key is a key like any other.

    Nodes with no weight get no rows. The cost per row is one draw for each
    child of the nodes on the row's path."""
    regions, region_weights = {}, {}
    for region, racks in tree.items():
        leaves, rack_weights = {}, {}
        for rack, shards in racks.items():
            held = {f"shard-{s}": w for s, w in shards.items() if w > 0}
            if held:
                rack_weights[rack] = sum(held.values())
                leaves[rack] = _draw(key, held, {f"shard-{s}": F.lit(s) for s, w in shards.items() if w > 0})
        if leaves:
            region_weights[region] = sum(rack_weights.values())
            regions[region] = _draw(key, rack_weights, leaves)
    if not regions:
        raise ValueError("the tree has no shard with a weight")
    return _draw(key, region_weights, regions)


def assign_shards(
    rows: DataFrame, tree: Tree, key_col: str = "doc_id", *, blocks: int = SLOT_BLOCKS
) -> DataFrame:
    """Adds ``shard`` (int) and ``slot`` (long): the row's number within its
    shard, from 0 and without gaps.

    Rows are numbered by blocks of the key's hash, so that no task sorts a
    whole shard; the counts of all blocks are a table of at most shards x
    blocks rows. Rows that share a key share a shard, in any order. Columns of
    these names are replaced; select narrow columns first, as rows are
    shuffled once.
    """
    key = F.col(quoted(key_col))
    block = F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).cast("int")
    own, base, row = unused_names(rows, "_block", "_base", "_row")
    counts = rows.select(shard_of(key, tree).alias("shard"), block.alias(own)).groupBy("shard", own).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy(own).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", own, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(base))
    numbered = rows.withColumns({"shard": shard_of(key, tree), own: block}).withColumn(
        row, F.row_number().over(Window.partitionBy("shard", own).orderBy(key))
    )
    return join_small(numbered, bases, ["shard", own]).withColumn("slot", F.col(base) + F.col(row) - 1).drop(own, base, row)
