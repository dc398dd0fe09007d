import random
from hashlib import sha256

from curbside.llm.fingerprints import document_fingerprints, fingerprints_within, ranked, simhash, with_next


def test_equal_texts_agree_and_near_texts_are_close(spark):
    words = [f"w{i}" for i in random.Random(1).choices(range(5000), k=400)]
    near = [*words[:200], "changed", *words[201:]]
    far = [f"v{w}" for w in words]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(near)), (4, " ".join(far)), (5, ""), (6, None), (7, "two words")]
    prints = {r.id: r.fingerprint for r in simhash(spark.createDataFrame(rows, "id long, text string"), ["id"]).collect()}
    bits = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(prints[a], prints[b]))
    assert len(prints) == 7
    assert bits(1, 2) == 0 and bits(5, 6) == 0
    assert bits(1, 3) < 20 < 40 < bits(1, 4)


def test_search_finds_every_pair_within_the_radius(spark):
    rng = random.Random(2)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    base = [rng.getrandbits(128) for _ in range(20)]
    values = base + [b ^ sum(1 << k for k in rng.sample(range(128), n)) for n in range(1, 10) for b in base[:5]]
    table = spark.createDataFrame([(i, [signed(v & (2**64 - 1)), signed(v >> 64)]) for i, v in enumerate(values)], "id long, fingerprint array<long>")
    found = {(r.query_id, r.id, r.distance) for r in fingerprints_within(table, table, radius=6).collect()}
    n = range(len(values))
    assert found == {(i, j, d) for i in n for j in n if (d := (values[i] ^ values[j]).bit_count()) <= 6}


def test_next_row_across_ranges(spark):
    rows = [(i, str(i)) for i in (5, 3, 3, 9, 1, 100, 7)] + [(None, "none")]
    out = with_next(ranked(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", ranges=4), "text").collect()
    assert sorted((r.doc_id or 999, r.next_text) for r in out) == [
        (1, "3"), (3, "3"), (3, "5"), (5, "7"), (7, "9"), (9, "100"), (100, "none"), (999, "1")
    ]


def test_halved_documents_stay_closer_than_neighbours(spark, sf001):
    rows = document_fingerprints(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    mean = lambda name: sum(r[name] for r in rows) / len(rows)
    assert mean("near_edited") > mean("near_next") + 0.1


def test_edited_texts_like_a_plain_loop(spark, scratch):
    # Made-up texts, with columns named like those that the query uses itself.
    texts = [(1, "abcdefg"), (2, None), (3, "é" * 9), (4, ""), (7, "two words"), (9, "two words")]
    folder = f"{scratch}/some"
    rows = [(i, t, 1, "r", 2.0, "t") for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, part int, rank string, at double, tie string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in document_fingerprints(spark, folder).collect()}
    plain = [(i, t or "") for i, t in texts]
    for (doc, text), (_, after) in zip(plain, plain[1:] + plain[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[doc].n_chars, found[doc].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
    assert len(found) == 6 and found[7].fingerprint == found[9].fingerprint and found[7].near_next == 1


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert document_fingerprints(spark, f"{scratch}/none").collect() == []
