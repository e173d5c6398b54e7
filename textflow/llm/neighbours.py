"""Nearest neighbours with one navigable small-world graph per shard.

Each shard of the vectors gets a hierarchical navigable small-world graph. Its
layers are flat arrays of neighbour numbers, and every layer holds a prefix of
the same rows, the upper ones fewer. Rows are inserted in hashed order, so that
groups of near vectors with ids in a row still form one graph. Rows are inserted
and queries are answered many at a time. The graphs are written once; then blocks of queries
visit every shard, and the best results of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.arrays import quoted
from textflow.session import checkpoint_root, ship_package

# Distinct vectors per graph and queries per block.
SHARD_ROWS, QUERY_BLOCK = 8192, 2048
# Neighbours per row, rows kept while searching, and rows per insertion.
NEIGHBOURS, BREADTH, STEP = 24, 96, 512
# Rows of a layer per row of the layer above.
THINNING = 16
# Rows whose neighbours are looked at in one move of a search.
_MOVES = 4


class Graph:
    """A navigable small-world graph over the rows of ``vectors``.

    ``layers`` are neighbour numbers, -1 for none, from the top layer down."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers or []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > THINNING * NEIGHBOURS:
                sizes.append(sizes[-1] // THINNING)
            for size in reversed(sizes):  # lower layers are entered through the upper ones
                self._build(size)

    def _gaps(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances from each query to its own rows; infinite for -1."""
        apart = self.vectors[rows] - queries[:, None]
        return np.where(rows < 0, np.inf, np.einsum("qnd,qnd->qn", apart, apart))

    def _build(self, size: int) -> None:
        layer = np.full((size, NEIGHBOURS), -1, np.int32)
        done = min(size, NEIGHBOURS + 1)
        for i in range(done):
            layer[i, : done - 1] = np.delete(np.arange(done), i)
        while done < size:
            new = np.arange(done, min(size, done + min(done, STEP)))
            queries = self.vectors[new]
            near, _ = self._search(queries, [*self.layers, layer], done)
            # Rows of one step see each other too.
            own = np.tile(new, (len(new), 1))
            np.fill_diagonal(own, -1)
            layer[new] = self._spread(queries, np.concatenate([near, own], 1))
            self._link_back(layer, new)
            done = new[-1] + 1
        self.layers.append(layer)

    def _spread(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """NEIGHBOURS of the given rows for each query: from the nearest on,
        those that are nearer to the query than to any row taken before; then
        the nearest of the rest."""
        gaps = self._gaps(queries, rows)
        order = np.argsort(gaps, 1)[:, : 2 * NEIGHBOURS]
        rows, gaps = np.take_along_axis(rows, order, 1), np.take_along_axis(gaps, order, 1)
        points = self.vectors[rows]
        norms = np.einsum("qnd,qnd->qn", points, points)
        between = norms[:, :, None] + norms[:, None] - 2 * points @ points.transpose(0, 2, 1)
        taken = np.zeros(rows.shape, bool)
        for i in range(rows.shape[1]):
            taken[:, i] = ~((between[:, i] < gaps[:, i, None]) & taken).any(1)
        best = np.argsort(np.where(rows < 0, 2, ~taken), 1, kind="stable")[:, :NEIGHBOURS]
        return np.take_along_axis(rows, best, 1)

    def _link_back(self, layer: np.ndarray, new: np.ndarray) -> None:
        """Offers the new rows to their neighbours, which keep the best."""
        to = layer[new].ravel()
        source = np.repeat(new, NEIGHBOURS)[to >= 0]
        to = to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        rows, first, counts = np.unique(to, return_index=True, return_counts=True)
        offered = np.full((len(rows), counts.max()), -1, np.int32)
        offered[np.repeat(np.arange(len(rows)), counts), np.arange(len(to)) - np.repeat(first, counts)] = source
        for i in range(0, len(rows), STEP):
            part = rows[i : i + STEP]
            layer[part] = self._spread(self.vectors[part], np.concatenate([layer[part], offered[i : i + STEP]], 1))

    def _search(self, queries: np.ndarray, layers: list[np.ndarray], done: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, squared distances) of about BREADTH near rows per query, from
        the nearest on. Only the first ``done`` rows of the last layer exist."""
        n = len(queries)
        at = np.zeros((n, 1), np.int32)
        for level, layer in enumerate(layers, 1):
            present = done if level == len(layers) else len(layer)
            rows = np.full((n, BREADTH), -1, np.int32)
            rows[:, :1] = np.where(at < present, at, 0)
            gaps = self._gaps(queries, rows)
            open_ = rows >= 0
            seen = np.zeros((n, present + 1), bool)  # the last column stands for -1
            seen[:, -1] = True
            seen[np.arange(n), rows[:, 0]] = True
            active = np.arange(n)
            while len(active):
                # The nearest rows that have not been looked at yet.
                turn = np.argsort(~open_[active], 1, kind="stable")[:, :_MOVES]
                fresh = np.take_along_axis(open_[active], turn, 1)
                active, turn, fresh = (x[fresh[:, 0]] for x in (active, turn, fresh))
                if not len(active):
                    break
                open_[active[:, None], turn] = False
                seeds = np.take_along_axis(rows[active], turn, 1)
                next_ = np.where(fresh[:, :, None], layer[seeds], -1).reshape(len(active), -1)
                next_ = np.sort(next_, 1)
                next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
                next_[seen[active[:, None], next_]] = -1
                seen[active[:, None], next_] = True
                joined = np.concatenate([rows[active], next_], 1)
                far = np.concatenate([gaps[active], self._gaps(queries[active], next_)], 1)
                opened = np.concatenate([open_[active], next_ >= 0], 1)
                keep = np.argsort(far, 1, kind="stable")[:, :BREADTH]
                rows[active] = np.take_along_axis(joined, keep, 1)
                gaps[active] = np.take_along_axis(far, keep, 1)
                open_[active] = np.take_along_axis(opened, keep, 1)
            at = rows[:, :1]
        return rows, gaps

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """The numbers of about the ``k`` nearest rows per query, -1 if fewer."""
        rows, _ = self._search(queries.astype(np.float32), self.layers, len(self.vectors))
        return rows[:, :k]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest vectors by
    Euclidean distance, without the query's own id; ties go to smaller ids.

    Both tables have ``id_col`` and ``vector_col``, an array of numbers. Rows
    whose vector is null, empty, all zero, or holds null or non-finite values
    take no part, and only vectors of equal length are compared. Equal vectors
    are one row of a graph, with their smallest ids. The search is approximate,
    the distances are exact.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)

    def valid(df: DataFrame) -> DataFrame:
        numbers = df.select(
            F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(vector_col)).cast("array<double>").alias("v")
        )
        finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return numbers.where(finite & F.exists("v", lambda x: x != 0)).withColumn("length", F.size("v"))

    # Copies of a vector: as many of their ids as a result can need.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = (
        valid(vectors)
        .withColumn("copy", copy)
        .where(F.col("copy") <= k + 1)
        .groupBy("length", "v")
        .agg(F.collect_list("id").alias("ids"))
        .checkpoint()
    )
    counts = distinct.groupBy("length").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    shard = F.pmod(F.xxhash64("v"), F.col("shards")).cast("int")

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by([("order", "ascending")])
        points = np.array(group.column("v").to_pylist())
        layers = Graph(points).layers
        return pa.table(
            {
                "length": group.column("length")[:1],
                "shard": group.column("shard")[:1],
                "points": [points.tobytes()],
                "ids": [group.column("ids").to_pylist()],
                "layers": [[layer.tobytes() for layer in layers]],
            }
        )

    graphs = (
        distinct.join(F.broadcast(counts), "length")
        .select("length", shard.alias("shard"), "v", "ids", F.xxhash64("v", F.lit("order")).alias("order"))
        .groupBy("length", "shard")
        .applyInArrow(build, "length int, shard int, points binary, ids array<array<long>>, layers array<binary>")
        .checkpoint()
    )

    asked = valid(queries)
    blocks = asked.groupBy("length").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks"))
    parts = F.broadcast(counts.join(blocks, "length"))
    visits = (
        asked.join(parts, "length")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .select("length", "block", "id", "v", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    )
    visited = graphs.join(parts, "length").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(graph: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if graph.num_rows and block.num_rows:
            row = graph.to_pylist()[0]
            points = np.frombuffer(row["points"]).reshape(-1, row["length"])
            layers = [np.frombuffer(layer, np.int32).reshape(-1, NEIGHBOURS) for layer in row["layers"]]
            asked = np.array(block.column("v").to_pylist())
            near = Graph(points, layers).nearest(asked, k + 1)
            for query, vector, rows in zip(block.column("id").to_pylist(), asked, near):
                rows = rows[rows >= 0]
                scores = np.sqrt(((points[rows] - vector) ** 2).sum(1)).tolist()
                hits = sorted((s, i) for s, r in zip(scores, rows.tolist()) for i in row["ids"][r] if i != query)[:k]
                found["query_id"] += [query] * len(hits)
                found["vec_id"] += [i for _, i in hits]
                found["score"] += [s for s, _ in hits]
        types = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
        return pa.table(found, pa.schema(types))

    keys = ["length", "shard", "block"]
    hits = (
        visited.groupBy(*keys)
        .cogroup(visits.groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
