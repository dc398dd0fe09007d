import zlib

import numpy as np

import corpus_pipeline
from curbside.llm.tokens import encoded_batches, tokenizer_definition


def test_packed_pieces_hold_the_tokens(spark):
    docs = spark.createDataFrame([(1, "some words here", "a"), (2, "long " * 3000, "b")], "doc_id long, text string, source string")
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length for r in rows)
    batches = docs.toArrow().to_batches()
    for batch, encoded in encoded_batches(batches, tokenizer_definition(None), reuse=False):
        for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded):
            pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == doc)
            assert np.frombuffer(b"".join(data for _, data in pieces), "<u4").tolist() == [*ids, 0]


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words here", None), (2, "слова", None), (3, " 12 !?", None), (4, None, "en"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for frame in (docs, docs.drop("lang")):
        kept = corpus_pipeline.known_language(spark, frame, "")
        assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
