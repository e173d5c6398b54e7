"""Connected components of a distributed graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.session import checkpointed


def _directed(edges: DataFrame) -> DataFrame:
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.unionAll(flipped)


def _star(edges: DataFrame, *, large: bool) -> DataFrame:
    # Every node learns its smallest neighbour (partially aggregated, so a hub
    # costs one row per task); its neighbours above it (large star) or below
    # it (small star) are then attached to that neighbour.
    both = _directed(edges)
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    if large:
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        below = both.where("b < a").join(least, "a")
        moved = below.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that occurs in ``edges`` (a, b); a
    component is named by its smallest node.

    Links and labels stay distributed. Each round is written to the session's
    checkpoint folder, so a lost executor costs at most one round; rounds grow
    with the logarithm of the longest chain. Nodes are non-null longs; loops
    and repeated edges are allowed.
    """
    edges = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    mark = None
    while True:
        edges = checkpointed(_star(_star(edges, large=True), large=False))
        # Stars no longer change once every node hangs on its component's least.
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == mark:
            break
        mark = tuple(row)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionAll(roots)
