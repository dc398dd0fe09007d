"""Approximate nearest neighbours by inner product, on a graph of similar vectors.

The graph is built by NN-descent (Dong, Moses and Li, WWW 2011): vectors that
share a neighbour are likely neighbours too, so each round compares the
neighbours of every vector with each other. Searches then walk the graph
greedily from the query's own place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.common import finite, read_table, stored

#: Neighbours of each vector in the graph, and how many that name it are followed back.
NEIGHBOURS, BACK = 40, 20
#: Vectors compared with each other for a first graph.
TILE = 2048
#: Bytes of vectors that one task holds while it compares neighbours.
BLOCK_BYTES = 2**26
#: Least number of blocks that searches are spread over.
LEAST_BLOCKS = 32
#: The graph is done once a round renews no more than this share of it.
SETTLED = 0.3
#: Best vectors that a search keeps and follows.
BEAM = 160


def padded(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows in double precision; shorter ones are filled with zeros."""
    starts = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), np.diff(starts))
    out[row, np.arange(len(flat)) - starts[row]] = flat
    return out


def halves(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Half-precision vectors from their bytes."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), np.float16).reshape(len(parts), -1)


def best_edges(edges: DataFrame, k: int) -> DataFrame:
    """The k most similar distinct neighbours of each vector."""
    once = edges.repartition("a").groupBy("a", "b").agg(F.max("likeness").alias("likeness"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("a").orderBy(F.desc("likeness"), "b")
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def both_ways(edges: DataFrame, back: int) -> DataFrame:
    """Edges as they are and, up to `back` for each vector, reversed."""
    order = Window.partitionBy("b").orderBy(F.xxhash64("a", "b"))
    named = edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= back)
    return edges.select("a", "b", "fresh").union(named.select("b", "a", "fresh"))


def first_graph(nodes: DataFrame, width: int, turns: int = 2) -> DataFrame:
    """Compares vectors that stand together along random directions."""
    found = []
    for turn in range(turns):
        direction = np.random.default_rng(turn).normal(size=width).astype(np.float32)

        def along(batches):
            for batch in batches:
                yield batch.append_column("at", pa.array(halves(batch.column("half")).astype(np.float32) @ direction))

        def compare(batches):
            waiting = []
            for batch in batches:
                waiting.append(batch)
                if sum(b.num_rows for b in waiting) >= TILE:
                    yield from tile(pa.Table.from_batches(waiting))
                    waiting = []
            if waiting:
                yield from tile(pa.Table.from_batches(waiting))

        def tile(table):
            ids = table.column("node").to_numpy()
            x = halves(table.column("half")).astype(np.float32)
            for start in range(0, len(x), TILE):
                some = slice(start, start + TILE)
                like = x[some] @ x[some].T
                np.fill_diagonal(like, -np.inf)
                k = min(NEIGHBOURS, len(like) - 1)
                if k:
                    near = np.argpartition(-like, k - 1, 1)[:, :k]
                    a, b = np.repeat(ids[some], k), ids[some][near.ravel()]
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.take_along_axis(like, near, 1).ravel())], ["a", "b", "likeness"])

        placed = nodes.select("node", "half").mapInArrow(along, "node long, half binary, at float")
        found.append(placed.repartitionByRange("at").sortWithinPartitions("at").select("node", "half").mapInArrow(compare, "a long, b long, likeness float"))
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return best_edges(edges.withColumn("fresh", F.lit(True)), NEIGHBOURS)


def introduced(lists: pa.Table, vectors: pa.Table) -> pa.Table:
    """Pairs of vectors on one list that are more similar than a partner's last neighbour.

    Pairs of which neither is new to the list were compared before.
    """
    ids, floor = vectors.column("node").to_numpy(), vectors.column("floor").to_numpy()
    order = np.argsort(ids)
    ids, floor, x = ids[order], floor[order], halves(vectors.column("half"))[order]
    owner, fresh = lists.column("a").to_numpy(), lists.column("fresh").to_numpy(zero_copy_only=False)
    member = np.searchsorted(ids, lists.column("b").to_numpy())
    # New members come first, so that only their rows of each product are needed.
    order = np.lexsort((~fresh, owner))
    owner, member, fresh = owner[order], member[order], fresh[order]
    first = np.unique(owner, return_index=True)[1]
    sizes, new = np.diff([*first, len(owner)]), np.add.reduceat(fresh.astype(int), first)
    order = np.argsort(new)
    first, sizes, new = first[order], sizes[order], new[order]
    pairs = [(np.zeros(0, int), np.zeros(0, np.float32))]
    for start in range(0, len(first), 256):
        begin, size, some_new = first[start : start + 256], sizes[start : start + 256], new[start : start + 256]
        span = np.arange(size.max())
        there = span < size[:, None]
        who = member[np.where(there, begin[:, None] + span, begin[:, None])]
        is_new = span < some_new[:, None]
        rows = slice(0, some_new.max())
        some = x[who].astype(np.float32)
        like = some[:, rows] @ some.transpose(0, 2, 1)
        limit = np.where(there, floor[who], np.inf)
        like[~is_new[:, rows]] = -np.inf
        # Each partner hears of the new ones, and each new one of the older ones.
        group, i, j = np.nonzero(like > limit[:, None])
        older, k, m = np.nonzero((like > limit[:, rows, None]) & (there & ~is_new)[:, None])
        a, b = np.concatenate([who[group, j], who[older, k]]), np.concatenate([who[group, i], who[older, m]])
        apart = a != b
        pairs.append((a[apart] * len(ids) + b[apart], np.concatenate([like[group, i, j], like[older, k, m]])[apart]))
    key, like = (np.concatenate(p) for p in zip(*pairs))
    key, one = np.unique(key, return_index=True)
    a, b, like = key // len(ids), key % len(ids), like[one]
    order = np.lexsort((-like, a))
    a, b, like = a[order], b[order], like[order]
    kept = np.arange(len(a)) - np.searchsorted(a, a) < NEIGHBOURS
    return pa.table({"a": ids[a[kept]], "b": ids[b[kept]], "likeness": like[kept]})


def neighbour_graph(nodes: DataFrame, width: int, count: int) -> DataFrame:
    """Edges (a, b, likeness, fresh) from every vector to similar ones.

    nodes has columns node (a distinct long) and half (the unit vector's bytes in
    half precision).
    """
    blocks = -(-count * (NEIGHBOURS + BACK) * 2 * width // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("a"), F.lit(blocks))
    edges = stored(first_graph(nodes, width), "graph")
    while True:
        lists = stored(both_ways(edges, BACK).groupBy("a", "b").agg(F.max("fresh").alias("fresh")).withColumn("block", block), "lists")
        last = edges.groupBy("a").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("likeness")).otherwise(-2.0).cast("float").alias("floor"))
        known = nodes.join(last, nodes.node == last.a, "left").select("node", "half", F.coalesce("floor", F.lit(-2.0).cast("float")).alias("floor"))
        wanted = lists.select(F.col("block").alias("to"), F.col("b").alias("node")).distinct().join(known, "node")
        found = lists.groupBy("block").cogroup(wanted.groupBy("to")).applyInArrow(introduced, "a long, b long, likeness float")
        after = edges.withColumn("fresh", F.lit(False)).unionByName(found.withColumn("fresh", F.lit(True)))
        edges = stored(best_edges(after, NEIGHBOURS), "graph")
        total, renewed = edges.agg(F.count("*"), F.count_if("fresh")).first()
        if renewed <= SETTLED * total:
            return edges


def search(queries: DataFrame, nodes: DataFrame, edges: DataFrame, width: int, count: int, beam: int = BEAM) -> DataFrame:
    """(query, node, score) of the vectors with the largest inner product found for each query.

    queries holds the nodes to search from. Every round follows all edges of the
    vectors in a query's beam that it has not followed yet, until none is left.
    Scores are inner products of the original vectors in double precision.
    """
    blocks = max(LEAST_BLOCKS, -(-count * 8 * width * 8 // BLOCK_BYTES))
    place = lambda node: F.pmod(F.xxhash64(node), F.lit(blocks))
    graph = stored(both_ways(edges, BACK).groupBy("a").agg(F.collect_set("b").alias("near")), "links")
    asked = queries.select(F.col("node").alias("query")).distinct().join(nodes.select(F.col("node").alias("query"), "embedding"), "query")
    asked = stored(asked, "queries")
    targets = nodes.select(place("node").alias("block"), "node", "embedding")

    def score(asking: pa.Table, here: pa.Table) -> pa.Table:
        ids = here.column("node").to_numpy()
        order = np.argsort(ids)
        ids, x = ids[order], padded(here.column("embedding").combine_chunks(), width)[order]
        out = []
        for batch in asking.to_batches(max_chunksize=1024):
            q, lists = padded(batch.column("embedding"), width), batch.column("nodes")
            at = np.searchsorted(ids, lists.flatten().to_numpy())
            ends = np.cumsum(lists.value_lengths().to_numpy())
            for i, (query, end, floor) in enumerate(zip(batch.column("query").to_pylist(), ends, batch.column("floor").to_pylist())):
                mine = at[ends[i - 1] if i else 0 : end]
                like = x[mine] @ q[i]
                if floor is not None:
                    mine, like = mine[like >= floor], like[like >= floor]
                top = np.argpartition(-like, beam)[:beam] if len(like) > beam else np.arange(len(like))
                out.append((np.full(len(top), query), ids[mine[top]], like[top]))
        query, node, like = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query": query, "node": node, "score": like})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")

    def visit(wanted: DataFrame, limits: DataFrame) -> DataFrame:
        """Scores of the wanted nodes that reach the query's limit."""
        sent = wanted.groupBy(place("node").alias("block"), "query").agg(F.collect_set("node").alias("nodes"))
        sent = sent.join(asked, "query").join(limits, "query", "left")
        return sent.groupBy("block").cogroup(targets.groupBy("block")).applyInArrow(score, "query long, node long, score double")

    start = asked.select("query", F.col("query").alias("node"))
    found = stored(visit(start, asked.select("query", F.lit(None).cast("double").alias("floor"))).withColumn("followed", F.lit(False)), "beam")
    while not found.where("not followed").isEmpty():
        ahead = found.where("not followed").join(graph, found.node == graph.a).select("query", F.explode("near").alias("node"))
        # Once a beam is full, only vectors that can enter it are of use.
        limits = found.groupBy("query").agg(F.when(F.count("*") >= beam, F.min("score")).alias("floor"))
        seen = visit(ahead, limits).withColumn("followed", F.lit(False)).union(found.withColumn("followed", F.lit(True)))
        seen = seen.groupBy("query", "node").agg(F.max("score").alias("score"), F.max("followed").alias("followed"))
        found = stored(seen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= beam).drop("rank"), "beam")
    return found.drop("followed")


def nearest_rows(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows found nearest to each query row by inner product.

    vectors has columns vec_id and embedding. Null and zero vectors, those with
    null or non-finite components and rows without an id take no part; shorter
    vectors compare as if filled with zeros. Equal rows count once, and a query
    finds no row with its own id. Copies of a vector are one place in the graph
    and are told apart at the end, so all of them can be found; ties go to the
    smaller id. Vectors of different length are compared in the graph with one
    more component that fills them up to the longest, which keeps very long ones
    from being everyone's neighbour.
    """
    usable = finite("embedding") & F.exists("embedding", lambda c: c != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding").where(usable).distinct()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    # A result holds at most k copies beside the query itself.
    first = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    nodes = first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), "embedding", "ids"), "places")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, c: s + c.cast("double") * c)
    count, width, longest = nodes.agg(F.count("*"), F.max(F.size("embedding")), F.max(squares)).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not count:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")

    def shorten(batches):
        for batch in batches:
            x = padded(batch.column("embedding"), width) / np.sqrt(longest)
            x = np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([r.tobytes() for r in x], pa.binary())], ["node", "half"])

    halved = stored(nodes.select("node", "embedding").mapInArrow(shorten, "node long, half binary"), "halves")
    edges = neighbour_graph(halved, width + 1, count)
    wanted = stored(rows.where(is_query).join(nodes.select("node", "embedding"), "embedding").select("vec_id", "node"), "wanted")
    found = search(wanted, nodes, edges, width, count, max(BEAM, k + 1))
    found = found.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    own = wanted.join(lists, wanted.node == lists.query).select(F.col("vec_id").alias("query_id"), "found")
    others = F.slice(F.filter("found", lambda r: r.vec_id != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), F.col("one.score").alias("score")
    )


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """The k nearest other embeddings of each one whose id is divisible by `every`."""
    return nearest_rows(read_table(spark, folder, "embeddings"), F.col("vec_id") % every == 0, k)
