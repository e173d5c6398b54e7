"""Centroid clustering: k-means in whole numbers, with Orchard's search.

Every centroid has a list of all centroids, from the nearest on. A vector looks
for its centroid by walking the list of the nearest one found so far, and turns
to another list as soon as a centroid is closer. It never measures a centroid
twice, and stops where the next one on the list lies further from the present
one than twice the vector does: none from there on can be closer.

Spark spreads the vectors and adds up the sums of each cluster. Only the
centroids pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.arrays import quoted
from textflow.session import scratch_path, ship_package

# Components become multiples of 1 / SCALE, and squared distances of vectors up
# to LARGEST fit a 64-bit number.
SCALE, LARGEST = 1024, 1 << 27


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each point's nearest centroid; of equally
    near ones, the smallest number. Both arrays hold 64-bit whole numbers."""
    k = len(centroids)
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    lists = np.argsort(between, 1, kind="stable")
    best = np.zeros(len(points), np.int64)
    gap = ((points - centroids[0]) ** 2).sum(1)
    measured = np.zeros((len(points), k), bool)
    measured[:, 0] = True
    place = np.zeros(len(points), np.int64)
    rows = np.arange(len(points))
    while len(rows):
        other = lists[best[rows], place[rows]]
        # Whole numbers: the distance is more than twice the gap from here on.
        near = (between[best[rows], other] - 1) // 4 < gap[rows]
        rows, other = rows[near], other[near]
        place[rows] += 1
        fresh = ~measured[rows, other]
        to, other = rows[fresh], other[fresh]
        measured[to, other] = True
        apart = ((points[to] - centroids[other]) ** 2).sum(1)
        closer = (apart < gap[to]) | ((apart == gap[to]) & (other < best[to]))
        to = to[closer]
        best[to], gap[to], place[to] = other[closer], apart[closer], 0
        rows = rows[place[rows] < k]
    return best, gap


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """{cluster: (vectors, sum of each component)}, added up by Spark."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            points = _matrix(batch.column(0), width)
            cluster, _ = nearest_centroids(points, centroids)
            for c in np.unique(cluster):
                own = points[cluster == c]
                sums[c] += np.append(own.sum(0), len(own))
        found = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found].tolist(), pa.list_(pa.int64()))], names)

    names = ["cluster", "sums"]
    parts = vectors.select("v").mapInArrow(add, "cluster long, sums array<long>")
    rows = (
        parts.select("cluster", F.posexplode("sums").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        .collect()  # clusters x components
    )
    totals: dict[int, dict[int, int]] = {}
    for row in rows:
        totals.setdefault(row.cluster, {})[row.place] = int(row.total)
    return {c: (own[width], [own[i] for i in range(width)]) for c, own in totals.items()}


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    width: int = 64,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(``id_col``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``,
    ``centroid``) of each vector.

    A component x counts as floor(1024 x). The first centroids are the ``k``
    vectors whose ids, hashed with ``seed``, come first; fewer vectors make
    fewer clusters. Each round moves a vector to its nearest centroid (ties: the
    smaller number) and a centroid to the mean of its vectors, rounded down. An
    empty cluster keeps its centroid. ``distance`` is squared, and the inertias
    are its sums over the cluster and over all.

    Vectors take no part if they are null, have another number of components,
    or hold one that is null, not finite, or 2**17 or more in size. Repeated
    rows and ids count each time; a null id is never a first centroid while
    there are others. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    numbers = vectors.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(vector_col)).cast("array<double>").alias("v"))
    fits = F.forall("v", lambda x: F.coalesce(F.abs(x) < LARGEST / SCALE, F.lit(False)))
    path = scratch_path(spark, "vectors")
    numbers.where((F.size("v") == width) & fits).select(
        "id", F.transform("v", lambda x: F.floor(x * SCALE)).alias("v")
    ).write.parquet(path)
    kept = spark.read.parquet(path)

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "v").select("v").limit(k).collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if len(first) else 0):
        for c, (count, sums) in _cluster_sums(kept, centroids).items():
            centroids[c] = [total // count for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, gap = nearest_centroids(_matrix(batch.column(1), width), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(gap)], names)

    names = ["id", "cluster", "distance"]
    id_type = kept.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "clusters")
    kept.mapInArrow(assign, f"id {id_type}, cluster int, distance long").write.parquet(path)
    placed = spark.read.parquet(path)

    inertia = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()
    total = sum(int(row.own) for row in inertia)
    rows = [(row.cluster, int(row.own), total, centroids[row.cluster].tolist()) for row in inertia]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster.
    return placed.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
