import hashlib
import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from curbside.llm import tokens
from curbside.llm.tokens import ChunkEncoder, decode, decode_ids, document_tokens, encode_texts, tokenizer_definition

PIECES = [" ", "  ", "\n", "\n\n ", "\t", "word", "Don't", "it's", "ß", "é", "日本語", "😀", " ", "　", "123", "!!", "--", "<|endoftext|>", "'", "a", ".", "x" * 50]


def plain():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_any_text_encodes_like_the_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "CUT_MASK", np.uint64(7))  # a cut about every 8 bytes
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 120))) for _ in range(1500)] + ["", None, "x" * 5000, " " * 3000]
    encoder, library = ChunkEncoder(tokenizer_definition()), plain()
    found = encoder.encode(texts)
    assert [f.tolist() for f in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [decode(f, tokenizer_definition()) for f in found] == [t or "" for t in texts]


def test_each_distinct_word_is_encoded_once(monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 120))) for _ in range(1500)] + ["", None, " ", "a ", " a", "x" * 5000, " " * 3000]
    encoder, library = ChunkEncoder(tokenizer_definition()), plain()
    for column in (pa.array([None, *texts]).slice(1), pa.array([None, "a", None]).slice(1), pa.array(["", None]), pa.array([], pa.string())):
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in column.to_pylist()]
        assert [f.tolist() for f in encoder.encode_words(column)] == expected

    seen = []
    alone = encoder.encode_alone
    monkeypatch.setattr(encoder, "encode_alone", lambda text: seen.append(text) or alone(text))
    encoder.encode_words(pa.array(["first" + " some words here" * 1000 + "\n"] * 50))
    assert sum(map(len, seen)) < 50


def test_documents_encode_like_the_tokenizer(spark, sf001):
    library = plain()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_tokens(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.array(library.encode(texts[row.doc_id], add_special_tokens=False).ids, "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_round_trip_keeps_other_columns(spark):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, None, 6), (2, "", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    out = decode_ids(encode_texts(frame)).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in out) == [(0, ""), (1, "one two"), (1, "one two"), (2, "")]
    assert encode_texts(frame.limit(0)).count() == 0
