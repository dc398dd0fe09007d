"""Clusters of embeddings around centroids, in exact integers.

The nearest centroid is found with the threshold algorithm (Fagin, Lotem and
Naor, PODS 2001): in each dimension the centroids are sorted by their value, and
a search walks outward from the vector's own value. A centroid's distance is
computed when any dimension meets it first. Centroids not met yet are at least
as far as the frontiers of all dimensions together, so the search stops once
that sum exceeds the best distance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.common import finite, matrix_of, read_table, stored

#: Vectors searched together, which bounds the memory of a task.
ROWS = 2048
FAR = np.int64(2**62)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid for each row of x; ties go to the smaller number."""
    k, width = centroids.shape
    order = np.argsort(centroids, 0, kind="stable").T
    values = np.take_along_axis(centroids.T, order, 1)
    best, number = np.full(len(x), FAR), np.full(len(x), k)
    met = np.zeros((len(x), k), bool)
    dims = np.arange(width)
    up = np.stack([np.searchsorted(values[d], x[:, d]) for d in dims], 1)
    down = up - 1
    open_rows = np.arange(len(x))
    for _ in range(k):
        row = x[open_rows]
        above = np.where(up < k, np.abs(values[dims, np.minimum(up, k - 1)] - row), FAR)
        below = np.where(down >= 0, np.abs(row - values[dims, np.maximum(down, 0)]), FAR)
        rise = above <= below
        frontier = np.minimum(above, below)
        # Equal distances may still hold a smaller number, so only a larger sum ends a search.
        going = (frontier * frontier).sum(1) <= best[open_rows]
        open_rows, up, down, rise = open_rows[going], up[going], down[going], rise[going]
        if not open_rows.size:
            break
        reached = order[dims, np.where(rise, up, down)]
        up, down = up + rise, down - ~rise
        new = np.zeros((len(open_rows), k), bool)
        new[np.arange(len(open_rows))[:, None], reached] = True
        at, c = np.nonzero(new & ~met[open_rows])
        met[open_rows[at], c] = True
        for i in range(0, len(at), ROWS * 8):
            rows, other = open_rows[at[i : i + ROWS * 8]], c[i : i + ROWS * 8]
            gap = x[rows] - centroids[other]
            distance = np.einsum("ij,ij->i", gap, gap)
            # Pairs come by row and number, so the first of equal distances is the right one.
            places, first, count = np.unique(rows, return_index=True, return_counts=True)
            least = np.minimum.reduceat(distance, first)
            hit = np.flatnonzero(distance == np.repeat(least, count))
            winner = other[hit[np.unique(rows[hit], return_index=True)[1]]]
            closer = (least < best[places]) | (least == best[places]) & (winner < number[places])
            best[places[closer]], number[places[closer]] = least[closer], winner[closer]
    return number, best


def blocks(batches, width: int):
    """Pieces of at most ROWS rows with their vectors."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            x = matrix_of(piece.column("x"), width)
            if np.abs(x).max() >= 2**28:
                raise OverflowError("vector components are too large for exact distances")
            yield piece, x


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; one without vectors stays.

    Every task sends one sum for each centroid and dimension.
    """
    k, width = centroids.shape

    def sums(batches):
        total = np.zeros((k, width + 1), np.int64)
        for _, x in blocks(batches, width):
            number = nearest(x, centroids)[0]
            order = np.argsort(number, kind="stable")
            present, first = np.unique(number[order], return_index=True)
            total[present] += np.add.reduceat(np.column_stack([x, np.ones(len(x), np.int64)])[order], first, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    total = [0] * (k * (width + 1))
    exact = F.sum(F.col("value").cast("decimal(38,0)"))
    for cell, value in points.mapInArrow(sums, "cell int, value long").groupBy("cell").agg(exact).collect():
        total[cell] = int(value)
    rows = [total[i * (width + 1) : (i + 1) * (width + 1)] for i in range(k)]
    return np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old.tolist() for row, old in zip(rows, centroids)], np.int64)


def cluster_vectors(points: DataFrame, start: np.ndarray, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """Moves the centroids `start` the given number of rounds and assigns every row.

    points has columns vec_id and x, vectors of long integers below 2^28. Returns
    the rows (vec_id, cluster, distance) and the final centroids.
    """
    centroids = np.array(start, np.int64)
    for _ in range(rounds):
        centroids = moved(points.select("x"), centroids)

    def assign(batches):
        for piece, x in blocks(batches, centroids.shape[1]):
            number, distance = nearest(x, centroids)
            yield pa.RecordBatch.from_arrays([piece.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    return points.select("vec_id", "x").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str, k: int = 8, rounds: int = 10, width: int = 64, steps: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster of every embedding of the given width, with the spread of its cluster and of all.

    Components become floor(steps * component). Vectors that are null, have
    another width or hold null or non-finite components are left out. The first
    centroids are the k vectors whose hashed id comes first; with fewer vectors,
    each starts a cluster. Rows that share an id are assigned one by one.
    """
    usable = finite("embedding") & (F.size("embedding") == width)
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    points = stored(read_table(spark, folder, "embeddings").where(usable).select("vec_id", scaled.alias("x")), "points")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = [r.x for r in points.orderBy(key, "x").limit(k).collect()]
    if not start:
        start = [[0] * width]
    assigned, centroids = cluster_vectors(points, start, rounds)
    assigned = stored(assigned, "clusters")
    spread = {r.cluster: r.s for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    of_cluster = F.array(*[F.lit(spread.get(i, 0)).cast("long") for i in range(len(centroids))])
    names = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids.tolist()])
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(of_cluster, "cluster").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.get(names, "cluster").alias("centroid_sha256"),
    )
