"""Exact removal of text that repeats across documents.

A sparse suffix index: of each window of LENGTH bytes, the suffix whose first
GRAM bytes have the smallest hash is an anchor, so equal windows have equal
anchors. Tasks send sorted, difference-coded runs of their anchors. Only suffixes
whose anchor occurs in several documents are then compared: first by one hash of
their surroundings, which settles all but the edges of repeated passages, and
there window by window. What one run can settle by itself is settled before
sending, so a passage that very many documents share costs one entry for each run.
Each step is stored, so that its shuffle files go before the next begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.common import BASE, mixed, powers, read_table, stored

LENGTH = 50
GRAM = 30
#: Bytes before an anchor at which a window that contains it can start.
BEFORE = LENGTH - GRAM
#: Bytes sent with an anchor: as many before it as behind its gram. Equal anchors have equal grams.
AROUND = 2 * BEFORE
#: Text that a task indexes together, and text for each bucket of anchors.
RUN_BYTES = 8 << 20
PIECE_BYTES = 1 << 20
BUCKET_BYTES = 32 << 20
LEAST_BUCKETS = 64
#: Bits of an anchor's hash that are sent to find out whether other documents have it.
SENT_BITS = 40
LAST_ID = np.iinfo(np.int64).max


def sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over each run of width items."""
    reach = 1
    while reach * 2 <= width:
        x, reach = pick(x[:-reach], x[reach:]), reach * 2
    return pick(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of texts that end at ends (which begin with 0).

    Hashing takes many times the memory of its text, so it goes piece by piece;
    pieces overlap by all that an anchor can depend on.
    """
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, len(data), PIECE_BYTES):
        low, high = max(0, start - 2 * LENGTH), min(len(data), start + PIECE_BYTES + 2 * LENGTH)
        at, found = piece_anchors(data[low:high], np.clip(ends, low, high) - low)
        inside = (at + low >= start) & (at + low < start + PIECE_BYTES)
        places.append(at[inside] + low)
        hashes.append(found[inside])
    return np.concatenate(places), np.concatenate(hashes)


def piece_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    terms = data.astype(np.uint64) + 1
    grams, reach = terms, 1
    for bit in bin(GRAM)[3:]:  # doubles the length hashed, and adds a byte where the bit is set
        grams, reach = grams[:-reach] * np.uint64(pow(BASE, reach, 1 << 64)) + grams[reach:], reach * 2
        if bit == "1":
            grams, reach = grams[:-1] * np.uint64(BASE) + terms[reach:][: len(grams) - 1], reach + 1
    grams = mixed(grams) | np.uint64(1)
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(data))  # bytes to the end of the text
    lowest = sliding(grams, BEFORE + 1, np.minimum)
    lowest = np.where(left[: len(lowest)] >= LENGTH, lowest, 0).astype(np.uint64)
    edge = np.zeros(BEFORE, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, lowest, edge]), BEFORE + 1, np.maximum) == grams)
    return at, grams[at]


def runs(batches, columns: list[str]) -> Iterator[tuple]:
    """Groups of rows: the given columns, all text as bytes, and where each text ends."""
    for batch in batches:
        values = [batch.column(c).to_pylist() for c in columns]
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        sizes = np.cumsum([0, *map(len, texts)])
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(sizes, sizes[start] + RUN_BYTES, "right")) - 1)
            data = np.frombuffer(b"".join(texts[start:stop]), np.uint8)
            yield [v[start:stop] for v in values], data, sizes[start : stop + 1] - sizes[start]
            start = stop


def by_row(ids, keys, owner, values) -> pa.Table:
    """One row (id, key, data) for each owner, with the bytes of its values."""
    order = np.argsort(owner, kind="stable")
    owner, values = owner[order], values[order]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    parts = [v.tobytes() for v in np.split(values, first[1:])] if len(first) else []
    which = owner[first]
    return pa.table({"id": pa.array(ids[which], pa.int64()), "key": pa.array(keys[which], pa.int64()), "data": pa.array(parts, pa.binary())})


def united(owner: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owners and (start, end) of spans, in order; those of one owner that overlap or touch become one."""
    starts, stops = starts + (owner.astype(np.int64) << 32), stops + (owner.astype(np.int64) << 32)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])[: len(starts)])
    last = np.append(new, len(starts))[1:] - 1
    return starts[new] >> 32, (np.stack([starts[new], reach[last]], axis=1) & 0xFFFFFFFF).astype("<i4")


ROWS = "id long, key long, data binary"


def shared_anchors(rows: DataFrame, buckets: int) -> DataFrame:
    """(key, data): for each row, low halves of its anchor hashes that other ids have too.

    A few others may be among them, since only SENT_BITS of each hash are compared.
    """

    def index(batches):
        for (ids, keys), data, ends in runs(batches, ["id", "key"]):
            ids, keys = np.array(ids, np.int64), np.array(keys, np.int64)
            at, found = anchors(data, ends)
            (ids, keys), row = np.unique([ids, keys], axis=1, return_inverse=True)  # by id; equal rows count once
            owner = row.ravel()[np.searchsorted(ends, at, "right") - 1]
            found &= np.uint64((1 << SENT_BITS) - 1)
            order = np.lexsort((owner, found))
            owner, found = owner[order], found[order]
            first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
            group = np.repeat(np.arange(len(first)), np.diff([*first, len(found)]))
            several = ids[owner] != ids[owner[first]][group]
            settled = np.bincount(group, several, len(first)) > 0
            here = settled[group]
            answer = by_row(ids, keys, owner[here], found[here].astype("<u4")).drop_columns("id")
            n = answer.num_rows
            yield from answer.append_column("bucket", pa.array(np.arange(n) % buckets, pa.int32())).append_column("run", pa.nulls(n, pa.binary())).to_batches()
            # One entry for each anchor, with its smallest id here; if only that id has it, one for each of its texts.
            sent = np.union1d(first, np.flatnonzero(~here & (np.diff(owner, prepend=-1) != 0)))
            found, owner = found[sent], owner[sent]
            cuts = np.searchsorted(found, [b * (1 << SENT_BITS) // buckets for b in range(buckets + 1)])
            blobs, kept = [], []
            for b in range(buckets):
                part = slice(cuts[b], cuts[b + 1])
                if cuts[b] < cuts[b + 1]:
                    texts, local = np.unique(owner[part], return_inverse=True)
                    steps = np.diff(found[part], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T  # high bytes together: mostly zero
                    header = np.array([len(local), len(texts)], "<i8").tobytes()
                    blobs.append(header + keys[texts].tobytes() + steps.tobytes() + local.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())
                    kept.append(b)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(kept), pa.int64()), pa.nulls(len(kept), pa.binary()), pa.array(kept, pa.int32()), pa.array(blobs, pa.binary())], ["key", "data", "bucket", "run"]
            )

    def merge(table: pa.Table) -> pa.Table:
        answers = table.filter(pa.compute.is_valid(table["data"])).select(["key", "data"])
        keys, found, owner, known = [], [], [], 0
        for run in table["run"].drop_null().to_pylist():
            n, texts = np.frombuffer(run, "<i8", 2)
            keys.append(np.frombuffer(run, "<i8", texts, 16))
            at = 16 + 8 * texts
            found.append(np.cumsum(np.frombuffer(run, np.uint8, 8 * n, at).reshape(8, n).T.copy().view("<u8").ravel(), dtype=np.uint64))
            owner.append(np.frombuffer(run, np.uint8, 4 * n, at + 8 * n).reshape(4, n).T.copy().view("<u4").ravel().astype(np.int64) + known)
            known += int(texts)
        if not found:
            return answers
        keys, found, owner = map(np.concatenate, (keys, found, owner))
        order = np.argsort(found, kind="stable")
        found, owner = found[order], owner[order]
        same = found[1:] == found[:-1]
        several = np.append(same, False) | np.insert(same, 0, False)
        return pa.concat_tables([answers, by_row(keys, keys, owner[several], found[several].astype("<u4")).drop_columns("id")])

    sent = rows.mapInArrow(index, "key long, data binary, bucket int, run binary")
    return sent.groupBy("bucket").applyInArrow(merge, "key long, data binary")


def in_smaller(ids: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which entries share their value with an entry of a smaller id."""
    order = np.lexsort((ids, value))
    first = np.flatnonzero(np.diff(value[order], prepend=~value[order[:1]]))
    lowest = np.repeat(ids[order][first], np.diff([*first, len(order)]))
    out = np.empty(len(order), bool)
    out[order] = ids[order] > lowest
    return out


def whole_hash(total: np.ndarray, anchor: np.ndarray, skip: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Equal for anchors with equal surroundings that texts cut off at equal places."""
    return mixed(total + anchor) + mixed(skip.astype(np.uint64) * np.uint64(1000) + size.astype(np.uint64))


def surroundings(data: np.ndarray, ends: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """AROUND bytes beside the gram of each anchor, how many bytes its text lacks before it, and how many it has in all."""
    low, high = np.maximum(at - BEFORE, ends[owner]), np.minimum(at + LENGTH, ends[owner + 1])
    around = np.zeros((len(at), AROUND), np.uint8)
    for column, offset in enumerate([*range(-BEFORE, 0), *range(GRAM, LENGTH)]):
        inside = np.flatnonzero((at + offset >= low) & (at + offset < high))
        around[inside, column] = data[at[inside] + offset]
    return around, low - at + BEFORE, high - low


def settled_anchors(rows: DataFrame, buckets: int) -> DataFrame:
    """(id, key, spans, open): byte spans around anchors whose whole surroundings a smaller id has too.

    rows also has `shared`: a list of what shared_anchors found for the row. `open`
    has the places of the other anchors that occur in different surroundings, of
    which parts may be equal. Both are lists of 32-bit integers.
    """
    columns = ["anchor", "id", "key", "at", "cut", "whole", "spans"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    sizes = powers(AROUND)

    def describe(batches):
        for (ids, keys, shared), data, ends in runs(batches, ["id", "key", "shared"]):
            at, found = anchors(data, ends)
            owner = np.searchsorted(ends, at, "right") - 1
            ids, keys = np.array(ids, np.int64), np.array(keys, np.int64)
            wanted = [np.frombuffer(b"".join(s or []), "<u4").astype(np.uint64) for s in shared]
            wanted = np.concatenate([w | np.uint64(i << 32) for i, w in enumerate(wanted)])
            hit = np.isin((found & np.uint64(0xFFFFFFFF)) | (owner.astype(np.uint64) << np.uint64(32)), wanted)
            at, found, owner = at[hit], found[hit], owner[hit]
            around, skip, size = surroundings(data, ends, owner, at)
            total = np.zeros(len(at), np.uint64)
            for column, power in zip(around.T, sizes):
                total += (column + np.uint64(1)) * power
            whole = whole_hash(total, found, skip, size)
            settled = in_smaller(ids[owner], whole)
            at = at - ends[owner]
            start = (at - BEFORE + skip)[settled]
            answer = by_row(ids, keys, *united(owner[settled], start, start + size[settled]))
            n = answer.num_rows
            spread = pa.array(np.arange(n), pa.int32())
            answer = pa.table([spread, answer["id"], answer["key"], *(pa.nulls(n, t) for t in types[3:-1]), answer["data"]], columns)
            yield from answer.to_batches()
            rest = np.flatnonzero(~settled)
            for s in range(0, len(rest), 50_000):
                part = rest[s : s + 50_000]
                values = [found[part].astype(np.uint32).view(np.int32), ids[owner[part]], keys[owner[part]], at[part], (skip * 100 + size)[part], whole[part].view(np.int64)]
                yield pa.RecordBatch.from_arrays([*(pa.array(v, t) for v, t in zip(values, types)), pa.nulls(len(part), pa.binary())], columns)

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_valid(table["spans"]))
        answers = pa.table({"id": known["id"], "key": known["key"], "spans": known["spans"], "open": pa.nulls(len(known), pa.binary())})
        table = table.filter(pa.compute.is_null(table["spans"]))
        if not len(table):
            return answers
        anchor, ids, keys, at, cut, whole = (table[c].to_numpy() for c in columns[:-1])
        settled = in_smaller(ids, whole)
        rest = np.flatnonzero(~settled)  # each settled anchor has an equal one of a smaller id among them
        rest = rest[np.lexsort((whole[rest], anchor[rest]))]
        first = np.flatnonzero(np.append(True, anchor[rest][1:] != anchor[rest][:-1]))
        last = np.append(first, len(rest))[1:] - 1
        several = np.repeat(whole[rest][first] != whole[rest][last], last - first + 1)
        keys, row, owner = np.unique(keys, return_index=True, return_inverse=True)
        ids, start = ids[row], at - BEFORE + cut // 100
        spans = by_row(ids, keys, *united(owner[settled], start[settled], (start + cut % 100)[settled]))
        places = by_row(ids, keys, owner[rest[several]], at[rest[several]].astype("<i4"))
        return pa.concat_tables([
            answers,
            pa.table({"id": spans["id"], "key": spans["key"], "spans": spans["data"], "open": pa.nulls(len(spans), pa.binary())}),
            pa.table({"id": places["id"], "key": places["key"], "spans": pa.nulls(len(places), pa.binary()), "open": places["data"]}),
        ])

    sent = rows.mapInArrow(describe, "anchor int, id long, key long, at int, cut int, whole long, spans binary")
    return sent.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInArrow(compare, "id long, key long, spans binary, open binary")


def repeated_windows(rows: DataFrame, buckets: int) -> DataFrame:
    """(id, key, data): byte spans, as pairs of 32-bit integers, of single windows that smaller ids hold too.

    rows also has `open`: a list of what settled_anchors left open for the row.
    """
    columns = ["anchor", "id", "key", "at", "skip", "size", "around"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(AROUND)]
    sizes, inverse = powers(AROUND), powers(AROUND, pow(BASE, -1, 1 << 64))

    def describe(batches):
        for (ids, keys, places), data, ends in runs(batches, ["id", "key", "open"]):
            places = [np.frombuffer(b"".join(p), "<i4") for p in places]
            owner = np.repeat(np.arange(len(places)), list(map(len, places)))
            ids, keys, start = np.array(ids, np.int64)[owner], np.array(keys, np.int64)[owner], ends[owner]
            at = np.concatenate(places) + start
            gram = np.zeros(len(at), np.uint64)
            for offset in range(GRAM):
                gram = gram * np.uint64(BASE) + data[at + offset] + np.uint64(1)
            around, skip, size = surroundings(data, ends, owner, at)
            for s in range(0, len(at), 50_000):
                part = slice(s, s + 50_000)
                values = (mixed(gram[part]).view(np.int64), ids[part], keys[part], (at - start)[part], skip[part], size[part])
                raw = pa.FixedSizeBinaryArray.from_buffers(types[-1], len(at[part]), [None, pa.py_buffer(around[part].tobytes())])
                yield pa.RecordBatch.from_arrays([*(pa.array(v, t) for v, t in zip(values, types)), raw.cast(pa.binary())], columns)

    def compare(table: pa.Table) -> pa.Table:
        anchor, ids, keys, at, skip, size = (table[c].to_numpy() for c in columns[:-1])
        around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(-1, AROUND)
        sums = np.zeros((len(ids), AROUND + 1), np.uint64)
        np.cumsum((around + np.uint64(1)) * sizes, axis=1, out=sums[:, 1:])
        anchor = anchor.view(np.uint64)
        starts, owners = [], []
        for begin in range(BEFORE + 1):
            # Bytes of this window outside the gram: they lie together in around.
            which = np.flatnonzero((skip <= begin) & (skip + size >= begin + LENGTH))
            if len(which):
                value = mixed((sums[which, begin + BEFORE] - sums[which, begin]) * inverse[begin] + anchor[which])
                hit = which[in_smaller(ids[which], value)]
                starts.append(at[hit] - BEFORE + begin)
                owners.append(hit)
        keys, row, owner = np.unique(keys, return_index=True, return_inverse=True)
        starts = np.concatenate(starts)
        return by_row(ids[row], keys, *united(owner[np.concatenate(owners)], starts, starts + LENGTH))

    sent = rows.mapInArrow(describe, "anchor long, id long, key long, at int, skip int, size int, around binary")
    return sent.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInArrow(compare, ROWS)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Adds `spans` (start, end): bytes covered by a LENGTH-byte string that a smaller id holds too.

    All strings are judged on the input. Null texts count as empty; null ids come
    after all others; rows of one id do not repeat each other. A column of that
    name is replaced.
    """
    documents = documents.drop("spans")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64(id_column, "text").alias("key"), text.alias("text"), F.struct("*").alias("row")
    )
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))
    texts = rows.select("id", "key", "text")
    shared = stored(shared_anchors(texts, buckets), "shared-anchors").groupBy("key").agg(F.collect_list("data").alias("shared"))
    settled = stored(settled_anchors(texts.join(shared, "key"), buckets), "settled-anchors")
    places = settled.where("open is not null").groupBy("id", "key").agg(F.collect_list("open").alias("open"))
    windows = stored(repeated_windows(texts.join(places, ["id", "key"]), buckets), "windows")
    found = settled.where("spans is not null").select("id", "key", F.col("spans").alias("data")).union(windows)
    found = found.groupBy("id", "key").agg(F.collect_list("data").alias("found"))

    def unite(batches):
        for batch in batches:
            spans = []
            for parts in batch.column("found").to_pylist():
                pairs = np.frombuffer(b"".join(parts), "<i4").reshape(-1, 2)
                pairs = united(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])[1]
                spans.append([{"start": a, "end": b} for a, b in pairs.tolist()])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(spans, kind)], ["id", "key", "spans"])

    spans = found.mapInArrow(unite, "id long, key long, spans array<struct<start:int,end:int>>")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return rows.select("id", "key", "row").join(spans, ["id", "key"], "left").select("row.*", F.coalesce("spans", none).alias("spans"))


def kept_bytes(text: str | None, spans: list) -> bytes:
    raw, at, parts = (text or "").encode(), 0, []
    for span in spans:
        parts.append(raw[at : span["start"]])
        at = span["end"]
    return b"".join([*parts, raw[at:]])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))

    def digest(batches):
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
            digests = [hashlib.sha256(kept_bytes(t, s)).hexdigest() for t, s in zip(texts, spans)]
            sizes = [len((t or "").encode()) for t in texts]
            removed = [sum(x["end"] - x["start"] for x in s) for s in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(list(map(len, spans)), pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return found.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
