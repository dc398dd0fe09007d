"""Byte-level BPE encoding that reuses the tokens of text shared between documents.

A rolling hash cuts each text where its last bytes meet a condition, so equal
passages get equal chunks wherever they stand. Each distinct chunk is encoded
once. A cut may fall inside a word, and then the tokens beside it are wrong:
around every cut, text is encoded again out to the nearest places on both sides
where the encodings of any surrounding text must agree.

Such a place lies between a visible character and the white space after it: no
piece that the tokenizer's split pattern matches spans it, and what follows does
not depend on what came before. Where texts share words but no passages, each
distinct word between such places is encoded once instead.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from curbside.llm.common import read_table

#: Texts are handled together up to this many bytes; a longer text stands alone.
GROUP_BYTES = 2 << 20
#: Memory for chunks and their tokens that later documents may share.
CACHE_BYTES = 32 << 20
#: What a chunk takes besides its text and tokens.
ENTRY_BYTES = 250
#: How the byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Whether a byte is a visible ASCII character, or ASCII white space.
VISIBLE = np.array([32 < b < 127 for b in range(256)])
SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
#: A cut about every 1,024 bytes.
CUT_MASK = np.uint64(1023)


def byte_symbols() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def token_table(definition: str) -> tuple[dict[bytes, int], dict[str, int], list[bytes]]:
    """Ranks of the ordinary tokens, ids of the special ones, and the bytes of each id."""
    parsed, symbols = json.loads(definition), byte_symbols()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    table = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        table[i] = token
    return ranks, special, table


def decode(ids: np.ndarray, definition: str) -> str:
    table = token_table(definition)[2]
    return b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")


def bytes_of(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, one after another, and where each value begins, with the end of the last."""
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int32)
    ends = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_edges(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ends of texts and all places between a visible character and the white space after it."""
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = VISIBLE[data[:-1]] & SPACE[data[1:]]
    edge[ends] = True
    return np.flatnonzero(edge)


class ChunkEncoder:
    """Encodes texts exactly as the tokenizer does, one chunk at a time."""

    def __init__(self, definition: str):
        self.definition = definition
        ranks, special, table = token_table(definition)
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.token_sizes = np.array([len(t) for t in table])
        self.gear = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
        self.known: dict[bytes, np.ndarray] = {}
        self.known_bytes = 0

    def encode_alone(self, text: str) -> np.ndarray:
        """Tokens of one text without reuse."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space over about a million characters; this library is slower but has no such limit
            return np.array(Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_words(self, texts: pa.Array) -> list[np.ndarray]:
        """Tokens of each text, where each distinct word is encoded once; null counts as empty.

        A word begins with the white space before it. Between a visible character
        and white space tokens never depend on each other, so words can be encoded
        in any order and side by side.
        """
        data, ends = bytes_of(texts.fill_null("").cast(pa.binary()))
        if not len(data):
            return [np.empty(0, np.uint32) for _ in range(len(texts))]
        edges = word_edges(data, ends).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        which, words = words.indices.to_numpy(), words.dictionary
        ids, begin, count = self._encode_distinct(words)
        counts = count[which]
        after = np.cumsum(counts, dtype=np.int32)
        at = np.repeat(begin[which] - after + counts, counts)
        at += np.arange(len(at), dtype=np.int32)
        ids = ids[at]
        return np.split(ids, np.concatenate([[0], after])[np.searchsorted(edges, ends[1:-1])])

    def _encode_distinct(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all words, and where those of each word begin and how many they are."""
        data, bounds = bytes_of(words)
        inner = SPACE[data[bounds[:-1]]] & VISIBLE[data[bounds[1:] - 1]]  # others stand at the start or end of a text
        sizes = np.diff(bounds)
        joined = bytes_of(words.filter(pa.array(inner)))[0]
        ids = [self.encode_alone(joined.tobytes().decode())]
        places = np.cumsum(self.token_sizes[ids[0]])
        count = np.empty(len(words), np.int32)
        count[inner] = np.diff(np.searchsorted(places, np.cumsum(sizes[inner])) + 1, prepend=0)
        ids += [self.encode_alone(w.decode()) for w in words.filter(pa.array(~inner)).to_pylist()]
        count[~inner] = [len(i) for i in ids[1:]]
        order = np.concatenate([np.flatnonzero(inner), np.flatnonzero(~inner)])
        begin = np.empty(len(words), np.int32)
        begin[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate(ids), begin, count

    def _ids(self, pieces: list[bytes]) -> list[np.ndarray]:
        out = []
        for piece in pieces:
            ids = self.known.get(piece)
            if ids is None:
                ids = self.encode_alone(piece.decode()).copy()  # without the spare room that the encoder leaves
                self.known[piece] = ids
                self.known_bytes += len(piece) + ids.nbytes + ENTRY_BYTES
            out.append(ids)
        while self.known_bytes > CACHE_BYTES:
            oldest = next(iter(self.known))
            self.known_bytes -= len(oldest) + self.known.pop(oldest).nbytes + ENTRY_BYTES
        return out

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Places where a hash of the 16 bytes before meets the condition."""
        rolling = self.gear[data]
        for reach in (1, 2, 4, 8):
            rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint64(reach))
        cuts = np.flatnonzero((rolling >> np.uint64(32)) & CUT_MASK == 0) + 1
        cuts = cuts[cuts < len(data)]
        for _ in range(3):  # never inside a character
            cuts = cuts + (data[np.minimum(cuts, len(data) - 1)] & 0xC0 == 0x80)
        return cuts[cuts < len(data)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        out: list[np.ndarray] = []
        group: list[bytes] = []
        size = 0
        for text in texts:
            raw = (text or "").encode()
            if group and size + len(raw) > GROUP_BYTES:
                out += self._encode_group(group)
                group, size = [], 0
            group.append(raw)
            size += len(raw)
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[bytes]) -> list[np.ndarray]:
        ends = np.cumsum([0, *map(len, texts)])
        blob = b"".join(texts)
        if not blob:
            return [np.empty(0, np.uint32) for _ in texts]
        data = np.frombuffer(blob, np.uint8)
        cuts = self._cuts(data)
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = edge[cuts] = True
        edges = np.flatnonzero(edge)
        ids = np.concatenate(self._ids([blob[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]))
        starts = np.cumsum(self.token_sizes[ids]) - self.token_sizes[ids]

        settled = word_edges(data, ends)
        at = np.searchsorted(settled, cuts, "right") - 1
        at = np.unique(at[settled[at] != cuts])
        if len(at):
            left, right = settled[at], settled[at + 1]
            repaired = self._ids([blob[a:b] for a, b in zip(left.tolist(), right.tolist())])
            window = np.searchsorted(left, starts, "right") - 1
            kept = (window < 0) | (starts >= right[window])
            new = np.concatenate(repaired)
            sizes = self.token_sizes[new]
            counts = np.array([len(r) for r in repaired])
            before = np.cumsum(sizes) - sizes
            first = np.cumsum(counts) - counts
            new_starts = before - np.repeat(before[first], counts) + np.repeat(left, counts)
            starts = np.concatenate([starts[kept], new_starts])
            order = np.argsort(starts, kind="stable")
            starts, ids = starts[order], np.concatenate([ids[kept], new])[order]
        return np.split(ids, np.searchsorted(starts, ends[1:-1]))


@lru_cache(maxsize=1)
def encoder(definition: str) -> ChunkEncoder:
    """One encoder for each worker process, with what it has learnt from earlier tasks."""
    return ChunkEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_batches(batches: Iterable[pa.RecordBatch], definition: str, reuse: bool = True) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Small slices of the batches with the token ids of their texts.

    With reuse, chunks are shared with earlier slices; without, words within a slice.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            texts = part.column("text")
            yield part, encoder(definition).encode(texts.to_pylist()) if reuse else encoder(definition).encode_words(texts)


def _with_column(schema: StructType, name: str, kind) -> StructType:
    return StructType([f for f in schema.fields if f.name != name] + [StructField(name, kind)])


def encode_texts(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds `ids`: the tokens of column text as little-endian unsigned 32-bit integers.

    An `ids` column in the input is replaced, and null texts count as empty. Rows
    stay where they are, so chunks are shared among the documents that a worker
    process sees.
    """
    documents = documents.drop("ids")
    definition = tokenizer_definition(tokenizer)

    def run(batches):
        for part, ids in encoded_batches(batches, definition):
            yield part.append_column("ids", pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()))

    return documents.mapInArrow(run, _with_column(documents.schema, "ids", BinaryType()))


def decode_ids(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds `decoded`: the text of column ids. A column of that name is replaced."""
    documents = documents.drop("decoded")
    definition = tokenizer_definition(tokenizer)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [decode(np.frombuffer(i or b"", "<u4"), definition) for i in part.column("ids").to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return documents.mapInArrow(run, _with_column(documents.schema, "decoded", StringType()))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the tokens and of the decoded text of every document."""
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    digests = encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return decode_ids(digests).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
