import os
import random
import re

from pyspark.sql import functions as F

from curbside.llm.similar import similar_texts
from curbside.session import checkpoint_root


def expected(rows):
    sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = [i for i, _ in rows]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if a and b and len(a) * 4 >= len(b) * 3 and len(b) * 4 >= len(a) * 3 and 100 * len(a & b) >= 75 * len(a | b)
    ]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def test_documents_like_all_pairs(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected(rows)


def test_near_copies_chains_and_odd_texts(spark):
    rng = random.Random(8)
    rows, text = [(0, None), (1, " \t "), (2, "two words"), (3, "Two WORDS"), (4, "É a")], [f"w{i}" for i in range(200)]
    for doc in range(5, 65):  # each copy changes one more place of the one before or of the first
        if doc % 2:
            text = [*text]
            text[rng.randrange(200)] = f"x{doc}"
        other = [*text]
        other[rng.randrange(200)] = f"y{doc}"
        rows.append((doc, " ".join(other)))
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    assert sorted(map(tuple, similar_texts(frame).collect())) == expected(rows)
    assert sorted(map(tuple, similar_texts(frame, block_shingles=1500).collect())) == expected(rows)
    assert similar_texts(frame.limit(0)).count() == 0


def test_an_id_with_several_texts(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "another short text of seven words"), (1, long), (2, long + " end"), (3, "a b c d e f")]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 3)]


def test_texts_without_ids_link_others(spark):
    words = [f"w{i}" for i in range(100)]
    changed = lambda *places: " ".join("x" if i in places else w for i, w in enumerate(words))
    rows = [(1, changed()), (None, changed(10, 30)), (None, changed(10, 30)), (3, changed(10, 30, 50, 70)), (4, "a b c d e f")]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (0, 1), (1, 1), (3, 1), (4, 4)]


def test_stored_steps_take_little_room_beside_the_texts(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(800)), lambda i: F.hex(F.xxhash64("doc_id", i)))
    texts = spark.range(500).withColumnRenamed("id", "doc_id").withColumn("text", F.array_join(words, " "))

    def stored():
        root = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(f"{folder}/{file}") for folder, _, files in os.walk(root) for file in files)

    before = stored()
    assert similar_texts(texts).where("component_id = doc_id").count() == 500
    assert stored() - before < texts.agg(F.sum(F.length("text"))).first()[0] / 20
