import random

import numpy as np

from curbside.llm import repeats
from curbside.llm.repeats import LENGTH, remove_repeats


def expected(rows):
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            key = raw[i : i + LENGTH]
            first[key] = min(first.get(key, 1 << 63), (1 << 62) if doc is None else doc)
    out = []
    for doc, text in rows:
        raw, spans = (text or "").encode(), []
        for i in range(len(raw) - LENGTH + 1):
            if first[raw[i : i + LENGTH]] < ((1 << 62) if doc is None else doc):
                if spans and i <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + LENGTH)
                else:
                    spans.append((i, i + LENGTH))
        out.append((doc, text, spans))
    return sorted(out, key=str)


def found(frame):
    return sorted(((r.doc_id, r.text, [tuple(s) for s in r.spans]) for r in remove_repeats(frame).collect()), key=str)


def test_documents_like_a_table_of_all_windows(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)) == expected(rows)


def test_texts_of_one_id_all_repeat_an_earlier_document(spark):
    passage = "a passage that one earlier document and several others hold"
    rows = [(1, passage), *((i, f"{i} has no part in it") for i in (2, 3, 4))]
    rows += [(i, f"{n} {passage} {n}") for i in (None, 7) for n in range(4)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), "doc_id long, text string")  # each id's texts in one task
    assert found(frame) == expected(rows)


def test_short_matches_low_variety_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "RUN_BYTES", 3000)
    rng = random.Random(4)
    base = "".join(rng.choices("ab é", k=600))
    rows = [(None, base), (3, None), (4, ""), (5, "a" * 300), (6, "a" * 120), (6, "a" * 120), (9, "x" + "a" * 49)]
    for doc in range(10, 90):
        a, n = rng.randrange(500), rng.randrange(30, 80)
        rows.append((doc, "".join(rng.choices("abcd", k=40)) + base[a : a + n] + "".join(rng.choices("abcd", k=40))))
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == expected(rows)
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_anchors_do_not_depend_on_pieces(monkeypatch):
    rng = np.random.default_rng(3)
    data = rng.integers(97, 101, 5000).astype(np.uint8)
    ends = np.array([0, 0, 30, 700, 701, 1000, 2043, 4990, 5000])
    whole = repeats.piece_anchors(data, ends)
    for size in (64, 999, 5000):
        monkeypatch.setattr(repeats, "PIECE_BYTES", size)
        assert all((a == b).all() for a, b in zip(repeats.anchors(data, ends), whole))


def test_each_step_is_stored_before_the_next(spark):
    # Shuffle files last as long as their job: the result may depend on one shuffle of the texts, not on those of all steps.
    rows = [(i, f"{i} a passage that several documents hold, longer than fifty bytes {i}") for i in range(9)]
    frame = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "FlatMapGroupsInArrow" not in frame._jdf.queryExecution().toString()
    assert sorted(len(r.spans) for r in frame.collect()) == [0] + [1] * 8
