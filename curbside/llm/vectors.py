"""Near-duplicate embeddings by tiled exact comparison in the order of principal components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.common import components, read_table, stored

#: Vectors in a tile; each task compares two tiles.
TILE = 8192
#: Leading components that are compared before the first bound.
LEADING = 16
#: Guards bounds against rounding to single precision.
SLACK = 1e-5


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are filled with zeros."""
    rows = column.to_pylist()
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of column embedding by falling spread; the driver receives width * width sums."""

    def moments(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column("embedding"), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int64()), pa.array(total.ravel())], ["cell", "value"])

    sums = np.zeros(width * width)
    for cell, value in vectors.select("embedding").mapInArrow(moments, "cell long, value double").groupBy("cell").sum("value").collect():
        sums[cell] = value
    return np.linalg.eigh(sums.reshape(width, width))[1][:, ::-1]


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float):
    """Yields (rows of a, rows of b) of pairs with cosine >= threshold, a few rows of a at a time.

    Sums over the leading components come first. The rest of a product is at most
    the product of both vectors' remaining lengths; pairs that cannot reach the
    threshold stop there. The others get the full product.
    """
    first, second = a @ axes[:, :LEADING], b @ axes[:, :LEADING]
    rest = lambda x: np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))
    # One more component, the remaining length, adds the bound to the product itself.
    first = np.column_stack([first, rest(first)]).astype(np.float32)
    second = np.column_stack([second, rest(second)]).T.copy()
    for start in range(0, len(a), 512):
        near = np.flatnonzero((first[start : start + 512] @ second).ravel() >= threshold - SLACK)
        i, j = near // len(b) + start, near % len(b)
        for at in range(0, len(i), 100_000):
            x, y = i[at : at + 100_000], j[at : at + 100_000]
            close = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
            yield x[close], y[close]


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Adds `n_links` and `component_id` to columns (vec_id, embedding).

    Two vectors link if their cosine is at least threshold. Null and zero vectors,
    and those with null or non-finite components, link with nothing; vectors of
    different length compare as if filled with zeros. Equal vectors are compared
    once. Tiles are ranges along the first principal component, so tiles too far
    apart are never compared, and a crowded range is split further.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = stored(
        rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    total, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    axes = principal_axes(distinct, width)
    kind = distinct.schema["vec_id"].dataType.simpleString()
    array = distinct.schema["embedding"].dataType.simpleString()

    def project(batches):
        for batch in batches:
            yield batch.append_column("lead", pa.array(matrix(batch.column("embedding"), width) @ axes[:, 0]))

    projected = stored(distinct.mapInArrow(project, f"embedding {array}, vec_id {kind}, copies long, lead double"), "projected")
    ranges = -(-total // TILE)
    cuts = sorted(set(projected.select(F.percentile_approx("lead", [i / ranges for i in range(1, ranges)], 10_000)).first()[0])) if ranges > 1 else []
    in_range = F.lit(0) if not cuts else F.size(F.filter(F.lit(cuts), lambda c: c < F.col("lead")))
    projected = projected.withColumn("range", in_range)
    # One row for each range.
    spans = projected.groupBy("range").agg(F.min("lead"), F.max("lead"), F.count("*")).orderBy("range").collect()
    tiles, of_range = [], {}
    for number, low, high, count in spans:
        of_range[number] = (len(tiles), -(-count // TILE))
        tiles += [(low, high)] * of_range[number][1]
    lows, highs = np.array(tiles).T
    reach = math.sqrt(2 - 2 * threshold) + SLACK  # largest distance of linked unit vectors
    last = np.searchsorted(lows, highs + reach, "right") - 1
    first = np.searchsorted(highs, lows - reach, "left")

    def deal(batches):
        for batch in (b.slice(start, 1000) for b in batches for start in range(0, b.num_rows, 1000)):
            take, left, right, side = [], [], [], []
            for i, (number, vec) in enumerate(zip(batch.column("range").to_pylist(), batch.column("vec_id").to_pylist())):
                begin, split = of_range[number]
                own = begin + (vec or 0) * 2654435761 % 2**32 % split
                for other in range(first[own], last[own] + 1):
                    take.append(i)
                    left.append(min(own, other))
                    right.append(max(own, other))
                    side.append(own > other)
            chosen = batch.select(["embedding", "vec_id", "copies"]).take(pa.array(take, pa.int64()))
            yield (
                chosen.append_column("left", pa.array(left, pa.int32())).append_column("right", pa.array(right, pa.int32())).append_column("side", pa.array(side, pa.bool_()))
            )

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        x, side = matrix(table.column("embedding"), width), table.column("side").to_numpy()
        one_tile = table.column("left")[0] == table.column("right")[0]
        mine, theirs = np.flatnonzero(~side), np.flatnonzero(~side if one_tile else side)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in linked(x[mine], x[theirs], axes, threshold):
            i, j = mine[i], theirs[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            if not one_tile:
                links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            while (apart := np.flatnonzero(label[i] != label[j])).size:  # joins what is not yet together
                a, b = label[i[apart[0]]], label[j[apart[0]]]
                label[label == max(a, b)] = min(a, b)
        found = np.flatnonzero(links)
        return pa.table({"vec_id": ids[found], "n_links": links[found], "other": ids[label[found]]})

    dealt = projected.select("embedding", "vec_id", "copies", "range").mapInArrow(
        deal, f"embedding {array}, vec_id {kind}, copies long, left int, right int, side boolean"
    )
    found = stored(dealt.groupBy("left", "right").applyInArrow(compare, f"vec_id {kind}, n_links long, other {kind}"), "links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    classes = (
        distinct.join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every embedding; one vector of each class is kept."""
    found = near_duplicates(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
