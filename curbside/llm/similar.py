"""Exact Jaccard join of texts on word shingles, with signature trees.

Texts that can be similar enough share one of their rarest shingles, so equal
shingles bring them into one group. Each group's tree of signatures is compared with
itself: a node has the combined token bitmap and the range of set sizes below it, and
a pair of nodes is dropped if no texts below it can overlap enough.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.common import BASE, components, mixed, powers, read_table, stored

WORDS = 5
#: Similarity as a fraction: 75 / 100.
NEED, OF = 75, 100
#: Shingles of this many texts of one task count as common.
COMMON = 4
#: So many common shingles, the most frequent ones, are told to all tasks.
MOST_COMMON = 1_000_000
BITS = 2048
#: Shingles, counted with repeats, of the sets that one task compares.
BLOCK_SHINGLES = 4_000_000
#: About so many sets of a larger group go to each of its blocks.
PROBES = 64
#: Words of 64 bits in the filter that leaves out texts of no group before the shuffle: at most 32 MB to broadcast.
FILTER_WORDS = 2_000_000
#: Sets in a leaf of a signature tree.
LEAF = 32
#: Bytes that are hashed together.
STEP = 1 << 16
POWERS, INVERSE = powers(STEP), powers(STEP, pow(BASE, -1, 1 << 64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word: a polynomial, from differences of running sums."""
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + STEP, "right")))
        begin, end = starts[first], ends[last - 1]
        up, down = (POWERS, INVERSE) if end - begin <= STEP else (powers(end - begin), powers(end - begin, pow(BASE, -1, 1 << 64)))
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum((data[begin:end] + np.uint64(1)) * up[: end - begin], out=sums[1:])
        low, high = starts[first:last] - begin, ends[first:last] - begin
        found[first:last] = (sums[high] - sums[low]) * down[low]
        first = last
    return mixed(found)


def shingles(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    raw = [(t or "").encode().lower() for t in texts]  # lower() of bytes changes A-Z only
    data = np.frombuffer(b" ".join(raw), np.uint8)
    edges = np.flatnonzero(np.diff((data == 32) | ((data >= 9) & (data <= 13)), prepend=True, append=True))
    hashes = word_hashes(data, edges[::2], edges[1::2])
    cuts = np.searchsorted(edges[::2], np.cumsum([0, *(len(r) + 1 for r in raw)]))
    out = []
    for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        h = hashes[start:stop]
        n = max(1, len(h) - WORDS + 1) if len(h) else 0
        values = np.full(n, min(len(h), WORDS), np.uint64)
        for k in range(min(WORDS, len(h))):
            values = (values ^ h[k : k + n]) * np.uint64(BASE)
            values ^= values >> np.uint64(31)
        values.sort()
        out.append(values[np.append(True, values[1:] != values[:-1])] if n else values)
    return out


def set_id(values: np.ndarray) -> int:
    """Equal for equal sets."""
    return int.from_bytes(blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def slices(batches, rows: int = 500):
    return (b.slice(start, rows) for b in batches for start in range(0, b.num_rows, rows))


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Frequent shingles, rarest first. They only order the comparison: results never depend on them."""

    def count(batches):
        values = [v for batch in slices(batches) for v in shingles(batch.column("text").to_pylist())]
        if values:
            value, n = np.unique(np.concatenate(values), return_counts=True)
            often = n >= COMMON
            yield pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)), pa.array(n[often], pa.int64())], ["value", "n"])

    counted = texts.mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "value").limit(MOST_COMMON).toPandas()
    return rows["value"].to_numpy(np.int64)[::-1].view(np.uint64)


def similar_pairs(sets: list[np.ndarray], labels: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all sets reachable from each other by pairs of similar sets.

    Sets with equal labels are known to be joined; joined sets are not compared
    again, which keeps groups of copies cheap.
    """
    sizes = np.array(list(map(len, sets)), np.int64)
    counts = [np.bincount((v % np.uint64(BITS)).astype(np.int64), minlength=BITS) for v in sets]
    most = np.array([c.max() for c in counts])
    bits = np.array([np.packbits(c > 0).view(np.uint64) for c in counts])
    used = np.bitwise_count(bits).sum(1, dtype=np.int64)
    _, first, group = np.unique(labels, return_index=True, return_inverse=True)
    parent, links = first[group].tolist(), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def grow(members: np.ndarray) -> tuple:
        """A node: bitmap, most tokens on one bit, smallest and largest set, members, halves."""
        half = len(members) // 2
        below = (grow(members[:half]), grow(members[half:])) if len(members) > LEAF else ()
        return np.bitwise_or.reduce(bits[members]), most[members].max(), sizes[members[0]], sizes[members[-1]], members, below

    def compare(x: np.ndarray, y: np.ndarray):
        shared = np.bitwise_count(bits[x][:, None] & bits[y]).sum(2, dtype=np.int64)
        # A bit that only one set uses stands for a token that the other lacks.
        overlap = np.minimum((sizes - used)[x][:, None], (sizes - used)[y]) + shared
        near = np.argwhere((OF + NEED) * overlap >= NEED * (sizes[x][:, None] + sizes[y]))
        for i, j in zip(x[near[:, 0]].tolist(), y[near[:, 1]].tolist()):
            if root(i) != root(j):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if OF * both >= NEED * (len(sets[i]) + len(sets[j]) - both):
                    links.append((i, j))
                    parent[root(i)] = root(j)

    top = grow(np.argsort(sizes, kind="stable"))
    waiting = [(top, top)]
    while waiting:
        a, b = waiting.pop()
        if OF * a[3] < NEED * b[2] or OF * b[3] < NEED * a[2]:
            continue
        overlap = min(int(np.bitwise_count(a[0] & b[0]).sum()) * min(a[1], b[1]), a[3], b[3])
        if (OF + NEED) * overlap < NEED * (a[2] + b[2]) or len({root(i) for i in [*a[4].tolist(), *b[4].tolist()]}) == 1:
            continue
        if not a[5] and not b[5]:
            compare(a[4], b[4])
        elif a is b:
            waiting += [a[5], (a[5][1], a[5][1]), (a[5][0], a[5][0])]
        else:
            waiting += [(x, y) for x in a[5] or (a,) for y in b[5] or (b,)]
    return links


def with_partner(samples: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Which sets may have a similar set in the group, by samples of their tokens.

    Similar sets differ in few tokens, so no samples of them differ in more.
    """
    width = 1 << max(11, int(sizes.max()).bit_length())
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    bits = np.zeros((len(order), width // 64), np.uint64)
    for row, i in zip(bits, order.tolist()):
        used = np.zeros(width, bool)
        used[samples[i] % width] = True
        row[:] = np.packbits(used).view(np.uint64)
    least = np.searchsorted(OF * sizes, NEED * sizes)
    found = np.zeros(len(order), bool)
    for i in range(1, len(order)):
        low = least[i]
        differ = np.bitwise_count(bits[low:i] ^ bits[i]).sum(1, dtype=np.int64)
        near = (OF + NEED) * differ <= (OF - NEED) * (sizes[low:i] + sizes[i])
        found[low:i] |= near
        found[i] |= near.any()
    out = np.empty(len(order), bool)
    out[order] = found
    return out


def maybe_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of df whose column is in keys, and few others.

    A Bloom filter of fixed size: each key sets one bit. With more keys it lets
    more other rows through, but it never drops a row of keys.
    """
    word = F.pmod(F.xxhash64(column, F.lit(1)), F.lit(FILTER_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(column, F.lit(2)), F.lit(64)).cast("int"))
    words = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = df.withColumn("_word", word).join(F.broadcast(words), "_word")
    return marked.where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits")


def gathered(texts: DataFrame, members: DataFrame, part: Callable[[list[str]], list[bytes]]) -> GroupedData:
    """Sends part of each member's text to the blocks of its hub: (row, mark, n_shingles, part, hub, label, block).

    The part is taken before the first shuffle, so a text never travels whole for a small part of it.
    """
    homes = members.groupBy("row", "mark", "n_shingles").agg(F.collect_list(F.struct("hub", "label", "blocks")).alias("homes"))

    def parts(batches):
        seen = set()  # equal rows within a task give their part once
        for batch in slices(batches, 200):
            batch = batch.filter(pa.array([not (r in seen or seen.add(r)) for r in batch.column("row").to_pylist()], pa.bool_()))
            data = pa.array(part(batch.column("text").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), data], ["row", "part"])

    sent = maybe_in(texts.select("row", "text"), members, "row").mapInArrow(parts, "row long, part binary").join(homes, "row")
    sent = sent.withColumn("home", F.explode("homes")).select("row", "mark", "n_shingles", "part", "home.*")
    return sent.withColumn("block", F.explode("blocks")).drop("blocks").groupBy("hub", "block")


def linked(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between the marks of similar sets that meet in a group.

    members has (row, mark, n_shingles, label, hub, blocks): one task compares the sets
    of one block. Samples go first, and only sets that may have a partner follow whole,
    as texts: these take less room than their shingles' hashes, which cannot be compressed.
    """

    def distinct_sets(table: pa.Table) -> pa.Table:
        return table.take(pa.array(np.unique(table["mark"].to_numpy(), return_index=True)[1]))

    def screen(table: pa.Table) -> pa.Table:
        table = distinct_sets(table)
        found = with_partner([np.frombuffer(v, np.uint32) for v in table["part"].to_pylist()], table["n_shingles"].to_numpy())
        return table.select(["row", "mark", "n_shingles", "label", "hub", "block"]).filter(pa.array(found))

    def compare(table: pa.Table) -> pa.Table:
        table = distinct_sets(table)
        values = [v for batch in slices(table.to_batches(), 200) for v in shingles([t.decode() for t in batch.column("part").to_pylist()])]
        a, b = np.array(similar_pairs(values, table["label"].to_numpy()), np.int64).reshape(-1, 2).T
        marks = table["mark"].to_numpy()
        return pa.table({"a": marks[a], "b": marks[b]})

    def samples(texts: list[str]) -> list[bytes]:
        """32 bits of each hash in the lowest quarter of all."""
        return [(v[: np.searchsorted(v, np.uint64(1 << 62))] >> np.uint64(30)).astype(np.uint32).tobytes() for v in shingles(texts)]

    def whole(texts: list[str]) -> list[bytes]:
        return [(t or "").encode() for t in texts]

    near = gathered(texts, members, samples).applyInArrow(screen, "row long, mark long, n_shingles long, label long, hub long, block string")
    near = stored(near.withColumn("blocks", F.array("block")), "near")
    return gathered(texts, near, whole).applyInArrow(compare, "a long, b long")


def large_groups(members: DataFrame, block_shingles: int) -> DataFrame:
    """(hub, texts, parts) of the groups that do not fit into one task."""
    sizes = members.groupBy("hub").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("size"))
    return sizes.where(F.col("size") > block_shingles).select("hub", "texts", F.ceil(F.col("size") / block_shingles).cast("int").alias("parts"))


def similar_texts(documents: DataFrame, id_column: str = "doc_id", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row (id, n_shingles, component_id) for each row with columns (id, text).

    Two texts link if their shingle sets have a Jaccard similarity of NEED / OF or
    more. component_id is the smallest id reachable by links; a text without words
    links with nothing. Equal sets are compared once. Null ids stay null: their
    texts link others, but never name a component.

    Of the sets that share a key, the one with the smallest mark is their hub, and
    similar sets have a hub in common. A hub's group is compared in one task up to
    block_shingles. A larger one is cut into blocks, each with the same few probes
    that tie the blocks together. Only groups that still hold several components
    are then compared in full, each block with each.
    """
    # Texts are found again by a key of id and text: an id can be null or have several texts.
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(F.col(id_column).cast("long"), "text").alias("row"), "text")
    common = common_shingles(texts)
    ranks = np.argsort(common)
    ordered = common[ranks]

    def rare_first(values: np.ndarray) -> np.ndarray:
        """Keys of which similar sets must share one: the rarest shingles, for each range of sizes.

        Ranges end at powers of four. A set whose smallest possible partner is in the
        range below has keys for that one too, so long texts rarely meet short ones.
        """
        least = -(-NEED * len(values) // OF)
        n = len(values) - least + 1
        if len(ordered):
            at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
            rank = np.where(ordered[at] == values, ranks[at] + 1, 0)
            values = values[np.argsort(rank, kind="stable")]
        return np.concatenate([values[:n] ^ np.uint64(r * BASE % 2**64) for r in {least.bit_length() // 2, len(values).bit_length() // 2}])

    def describe(batches):
        for batch in slices(batches):
            values = shingles(batch.column("text").to_pylist())
            marks = [set_id(v) if len(v) else None for v in values]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(marks, pa.int64()), pa.array([len(v) for v in values], pa.int64())],
                ["id", "row", "mark", "n_shingles"],
            )

    def give_keys(batches):
        seen = set()  # copies within a task give their keys once
        for batch in slices(batches):
            found = {set_id(v): v for v in shingles(batch.column("text").to_pylist()) if len(v)}
            first = {mark: rare_first(v).view(np.int64) for mark, v in found.items() if mark not in seen}
            seen.update(first)
            if first:
                marks = np.repeat(np.array(list(first), np.int64), list(map(len, first.values())))
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(np.concatenate(list(first.values())))], ["mark", "key"])

    described = stored(texts.mapInArrow(describe, "id long, row long, mark long, n_shingles long"), "shingles")
    marks = described.where("mark is not null").groupBy("mark").agg(F.min("id").alias("id"), F.min("row").alias("row"), F.max("n_shingles").alias("n_shingles"))
    # Keys are many times the size of the rest: they are made again from the texts, not stored, and shuffled once.
    keys = texts.select("text").mapInArrow(give_keys, "mark long, key long")
    hubs = keys.select("mark", F.min("mark").over(Window.partitionBy("key")).alias("hub"))
    pairs = hubs.where("hub <> mark").select("hub", "mark").distinct()
    # A hub is a member of its own group.
    pairs = pairs.select("hub", F.explode(F.array("hub", "mark")).alias("mark")).distinct()
    members = stored(pairs.join(marks, "mark"), "members")

    large = stored(large_groups(members, block_shingles), "large-groups")
    every = F.expr("transform(sequence(0, parts - 1), i -> string(i))")
    own = F.pmod(F.xxhash64("mark"), "parts")
    probe = F.pmod(F.xxhash64("mark", F.lit(1)), F.ceil(F.col("texts") / PROBES)) == 0
    blocks = F.when(F.isnull("parts"), F.array(F.lit("0"))).when(probe, every).otherwise(F.array(own.cast("string")))
    placed = members.join(large, "hub", "left").withColumn("blocks", blocks).withColumn("label", F.col("mark"))
    links = stored(linked(texts, placed), "links")
    groups = components(links).withColumnRenamed("id", "mark").withColumnRenamed("component_id", "label")
    if not large.isEmpty():
        rest = members.join(large, "hub", "left_semi").join(groups, "mark", "left").withColumn("label", F.coalesce("label", "mark"))
        apart = rest.groupBy("hub").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
        rest = stored(rest.join(apart, "hub", "left_semi"), "apart")
        halves = large_groups(rest, block_shingles // 2)
        pairs = F.expr("transform(sequence(0, parts - 1), i -> concat(least(i, own), '-', greatest(i, own)))")
        rest = rest.join(halves, "hub", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own).withColumn("blocks", pairs)
        links = links.union(stored(linked(texts, rest), "more-links"))
        groups = components(links).withColumnRenamed("id", "mark").withColumnRenamed("component_id", "label")
    named = marks.join(groups, "mark", "left").withColumn("label", F.coalesce("label", "mark"))
    smallest = named.groupBy("label").agg(F.min("id").alias("component_id"))
    classes = named.join(smallest, "label").select("mark", "component_id")
    return described.select("id", "mark", "n_shingles").join(classes, "mark", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return similar_texts(read_table(spark, folder, "documents"))
