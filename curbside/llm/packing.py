"""Packing of token streams into fixed windows that all hold the same mixture of sources.

Each source is a queue of its documents' tokens. Deficit round-robin fills one
window after another: every queue earns credit in proportion to its target share,
gives whole tokens for it, and keeps the rest as a deficit for the next window.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.common import prefix_sums, read_table, stored
from curbside.llm.tokens import encoded_batches, tokenizer_definition

WINDOW = 1024
#: Windows that one schedule fills.
BLOCK_WINDOWS = 256
#: Blocks whose schedules are computed at once, at most, and their queues: arrays of many queues need no more blocks.
GROUP_BLOCKS = 16
GROUP_QUEUES = 512


class Mixture:
    """Where each token of each queue goes, for queues with the given token counts.

    Queues are used up together, so a queue's target share is its part of all
    tokens. The schedule is cut into blocks. At the start of block b of n, a queue
    of t tokens has given floor(t * b / n) of them, and the fraction is the deficit
    that it carries in from the block before. So any task can begin at any block,
    and rounding never adds up.
    """

    def __init__(self, totals: list[int]):
        self.totals = totals
        self.blocks = max(1, -(-sum(totals) // (WINDOW * BLOCK_WINDOWS)))
        self.grouped = min(GROUP_BLOCKS, max(1, GROUP_QUEUES // max(1, len(totals))))
        self.group = lru_cache(maxsize=64 // self.grouped)(self._group)

    def given(self, queue: int, block: int) -> int:
        return self.totals[queue] * block // self.blocks

    def _group(self, g: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each (turn, block of group g, queue): first token in the queue, its place in the output, tokens.

        A turn fills one window, or the part of it that lies in the block.
        """
        queues, blocks = range(len(self.totals)), range(g * self.grouped, min((g + 1) * self.grouped, self.blocks))
        start = np.array([[self.given(q, b) for q in queues] for b in blocks])
        left = np.array([[self.given(q, b + 1) for q in queues] for b in blocks]) - start
        deficit = np.array([[self.totals[q] * b % self.blocks / self.blocks for q in queues] for b in blocks])
        place = start.sum(1, keepdims=True)
        end = place + left.sum(1, keepdims=True)
        share = left / np.maximum(1, end - place)
        turns = []
        while (room := np.minimum(WINDOW - place % WINDOW, end - place)).any():
            deficit += room * share
            taken = np.clip(np.floor(deficit), 0, left).astype(np.int64)
            while (over := room - taken.sum(1, keepdims=True)).any():  # spare room goes to the largest deficits
                step = np.sign(over)
                ready = np.where(step > 0, taken < left, taken > 0)
                order = np.where(ready, step * (taken - deficit), np.inf).argsort(1, kind="stable")
                taken += step * (ready & (order.argsort(1) < abs(over)))
            turns.append((start, place + taken.cumsum(1) - taken, taken))
            deficit -= taken
            start = start + taken
            left -= taken
            place = place + room
        return tuple(np.array(t) for t in zip(*turns))

    def pieces(self, queue: int, first: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cuts tokens first to first + count of a queue: starts from first, places, lengths."""
        b = min(first * self.blocks // self.totals[queue], self.blocks - 1)
        while self.given(queue, b + 1) <= first:
            b += 1
        found = []
        while b < self.blocks and self.given(queue, b) < first + count:
            start, place, taken = (x[:, b % self.grouped, queue] for x in self.group(b // self.grouped))
            low, high = np.maximum(start, first), np.minimum(start + taken, first + count)
            hit = high > low
            found.append((low[hit] - first, (place + low - start)[hit], (high - low)[hit]))
            b += 1
        return tuple(np.concatenate(x) for x in zip(*found))


def cut_documents(mixture: Mixture, queue: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts documents of count tokens each that stand in their queues from first on.

    Returns for each piece, by document and start: the document's row, start, place
    in the output, length. Documents that follow each other in a queue are cut together.
    """
    order = np.lexsort((first, queue))
    queue, first, count = queue[order], first[order], count[order]
    breaks = np.flatnonzero((np.diff(queue) != 0) | (first[1:] != first[:-1] + count[:-1])) + 1
    found = []
    for low, high in zip([0, *breaks.tolist()], [*breaks.tolist(), len(order)]):
        begins = first[low:high] - first[low]
        total = int(begins[-1] + count[high - 1])
        start, place, _ = mixture.pieces(int(queue[low]), int(first[low]), total)
        edges = np.union1d(start, begins)
        turn = np.searchsorted(start, edges, "right") - 1
        row = np.searchsorted(begins, edges, "right") - 1
        found.append((order[low + row], edges - begins[row], place[turn] + edges - start[turn], np.diff(edges, append=total)))
    pieces = [np.concatenate(x) for x in zip(*found)]
    by_row = np.argsort(pieces[0], kind="stable")
    return tuple(x[by_row] for x in pieces)


def split_values(values: pa.BinaryArray, sizes: np.ndarray) -> pa.BinaryArray:
    """The bytes of all values, not copied, as new values of the given sizes."""
    _, offsets, data = values.buffers()
    begin = np.frombuffer(offsets, np.int32)[values.offset]
    ends = begin + np.cumsum([0, *sizes])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), data])


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 0, id_column: str = "doc_id") -> DataFrame:
    """One row for each piece of a document: (id, start, length, ids, doc_tokens, sequence_id, offset).

    A document is its tokens and end_id. Every token lies in exactly one piece;
    all sequences but the last are full. Columns text and source are read; null
    texts count as empty, and null sources form one queue with empty names.
    Repeated rows are packed as often as they occur.
    """
    definition = tokenizer_definition(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce("source", F.lit("")).alias("source"), "text")

    def encode(batches):
        part, given = TaskContext.get().partitionId(), {}
        for batch, ids in encoded_batches(batches, definition, reuse=False):
            before, counts = [], [len(i) + 1 for i in ids]
            for source, count in zip(batch.column("source").to_pylist(), counts):
                before.append(given.get(source, 0))
                given[source] = before[-1] + count
            closed = [i.astype("<u4", copy=False).tobytes() + end for i in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("source"),
                    pa.array([part] * len(ids), pa.int32()),
                    pa.array(before, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(closed, pa.binary()),
                ],
                ["id", "source", "part", "before", "doc_tokens", "ids"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    tokens = stored(rows.mapInArrow(encode, f"id {kind}, source string, part int, before long, doc_tokens long, ids binary"), "tokens")
    parts = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("count"))
    parts = stored(prefix_sums(parts, ["source"], "part", "count", "queued"), "queues")
    queues = parts.groupBy("source").agg(F.sum("count")).orderBy("source").collect()
    number = {name: q for q, (name, _) in enumerate(queues)}
    totals = [count for _, count in queues]

    def cut(batches):
        mixture = Mixture(totals)
        for batch in (b.slice(start, 1000) for b in batches for start in range(0, b.num_rows, 1000)):
            queue = np.array([number[source] for source in batch.column("source").to_pylist()])
            first, count = (batch.column(c).to_numpy() for c in ("first", "doc_tokens"))
            row, start, place, length = cut_documents(mixture, queue, first, count)
            ids = split_values(batch.column("ids").cast(pa.binary()), 4 * length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *map(pa.array, (start, length)), ids, *map(pa.array, (count[row], place // WINDOW, place % WINDOW))],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    placed = tokens.join(parts.drop("count"), ["source", "part"]).select(
        "id", "source", (F.col("queued") + F.col("before")).alias("first"), "doc_tokens", "ids"
    )
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs every document into sequences of 1,024 tokens, with a checksum of each piece."""
    return packed_pieces(read_table(spark, folder, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    return pack_documents(documents).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
