import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from curbside.llm.packing import WINDOW, Mixture, cut_documents, pack_documents, split_values
from curbside.llm.tokens import encoded_batches, tokenizer_definition


def test_every_window_holds_the_mixture():
    totals = [700_003, 200_001, 5, 99_999, 0, 1]
    mixture = Mixture(totals)
    owner = np.full(sum(totals), -1)
    for queue, total in enumerate(totals):
        first = 0
        while first < total:
            count = min(777, total - first)
            start, place, length = mixture.pieces(queue, first, count)
            assert length.sum() == count
            for p, n in zip(place.tolist(), length.tolist()):
                assert (owner[p : p + n] == -1).all()
                owner[p : p + n] = queue
            first += count
    assert (owner >= 0).all()
    whole = len(owner) // WINDOW * WINDOW
    counts = np.stack([(owner[:whole].reshape(-1, WINDOW) == q).sum(1) for q in range(len(totals))])
    shares = np.array(totals) / sum(totals) * WINDOW
    assert np.abs(counts - shares[:, None]).max() < 4
    assert np.abs(counts.cumsum(1) - shares[:, None] * np.arange(1, whole // WINDOW + 1)).max() < 4


def test_documents_are_cut_where_their_queues_are():
    totals = [400_000, 90_000, 3]
    mixture = Mixture(totals)
    rng = np.random.default_rng(3)
    documents = []
    for queue, total in enumerate(totals):
        first = 0
        while first < total:
            documents.append((queue, first, min(int(rng.integers(1, 3000)), total - first)))
            first += documents[-1][2]
    documents = [documents[i] for i in rng.permutation(len(documents))[:200]]  # with gaps, in any order
    found = [x.tolist() for x in cut_documents(mixture, *np.array(documents).T)]
    expected = [(row, *piece) for row, d in enumerate(documents) for piece in zip(*(x.tolist() for x in mixture.pieces(*d)))]
    assert list(zip(*found)) == expected


def test_values_are_split_without_gaps():
    values = pa.array([b"before", b"abcd", b"", b"efg", b"after"]).slice(1, 3)
    assert split_values(values, np.array([1, 3, 0, 2, 1])).to_pylist() == [b"a", b"bcd", b"", b"ef", b"g"]
    assert split_values(values.slice(0, 0), np.array([], int)).to_pylist() == []


def test_tokens_take_few_bytes():
    batch = pa.RecordBatch.from_pydict({"text": ["some words here, " * 200] * 500})
    definition = tokenizer_definition()
    next(encoded_batches([batch], definition, reuse=False))  # loads the vocabulary
    tracemalloc.start()
    _, ids = next(encoded_batches([batch], definition, reuse=False))
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken < 6 * sum(map(len, ids))  # Python integers in a list would take 36 bytes each


def check(rows, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted(library.encode(t or "", add_special_tokens=False).ids + [0] for _, t, _ in documents)
    by_start = defaultdict(list)
    sequences = defaultdict(int)
    taken = set()
    for r in rows:
        by_start[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id] += r.length
        span = {(r.sequence_id, r.offset + i) for i in range(r.length)}
        assert not taken & span
        taken |= span
    assert sorted(sum((ids for _, ids in sorted(pieces)), []) for pieces in by_start.values()) == expected
    assert [sequences[s] for s in range(len(sequences) - 1)] == [WINDOW] * (len(sequences) - 1)
    assert {(s, o) for s, n in sequences.items() for o in range(n)} == taken


def test_pieces_make_up_every_document(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null").limit(300).select("doc_id", "text", "source")
    documents = [tuple(r) for r in documents.collect()]
    check(pack_documents(spark.createDataFrame(documents, "doc_id long, text string, source string")).collect(), documents)


def test_odd_rows(spark):
    documents = [(1, None, "a"), (2, "", None), (None, "some words here", "b"), (3, "long " * 3000, "b")]
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, source string, part int")
    check(pack_documents(frame).collect(), documents)
    assert pack_documents(frame.limit(0)).count() == 0
