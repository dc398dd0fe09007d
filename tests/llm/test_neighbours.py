import numpy as np
import pytest

from curbside.llm.neighbours import nearest_embeddings


def expected(ids, vectors, k=20):
    """The nearest rows by comparing all of them."""
    x, ids, out = np.array(vectors, float), np.array(ids), {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score.round(12))) if ids[j] != ids[i]][:k]
        out[ids[i]] = [(ids[j], score[j]) for j in order]
    return out


def recall(found, ids, vectors):
    truth, hits, lists = expected(ids, vectors), 0, {}
    for r in sorted(found, key=lambda r: r["rank"]):
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert lists.keys() == {q for q in truth if truth[q]}
    x = dict(zip(ids, np.array(vectors, float)))
    for q, mine in lists.items():
        assert len(mine) == len(truth[q]) == len({i for i, _ in mine}) and all(abs(s - x[q] @ x[i]) < 1e-9 for i, s in mine)
        assert all(a[1] >= b[1] for a, b in zip(mine, mine[1:]))
        hits += len({i for i, _ in mine} & {i for i, _ in truth[q]}) / len(mine)
    return hits / max(1, len(lists))


def test_given_embeddings_like_all_pairs(spark, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    found = nearest_embeddings(spark, f"{data_root}/sf0.1").collect()
    assert recall(found, [r.vec_id for r in given], [r.embedding for r in given]) >= 0.95


def test_copies_lengths_and_odd_vectors(spark, scratch):
    rng = np.random.default_rng(8)
    vectors = [v * s for v, s in zip(rng.normal(size=(400, 12)), rng.uniform(0.1, 9, 400))]
    vectors += [vectors[3]] * 100
    ids = rng.permutation(500).tolist()
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (None, [9.0] * 12), (ids[0], vectors[0].tolist())]
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors)] + odd
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    data.withColumn("node", data.vec_id).write.parquet(f"{scratch}/embeddings.parquet")
    found = nearest_embeddings(spark, scratch).collect()
    assert recall(found, ids, vectors) >= 0.99
    copied = {i for i, v in zip(ids, vectors) if v is vectors[3]}
    for q in [i for i in copied if i % 20 == 0]:
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == sorted(copied - {q})[:20]


@pytest.mark.parametrize("rows", [[], [(20, [1.0])], [(20, [1.0]), (3, [2.0, 5.0])]])
def test_few_rows(spark, scratch, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = [tuple(r) for r in nearest_embeddings(spark, scratch).collect()]
    assert found == ([(20, 1, 3, 2.0)] if len(rows) == 2 else [])
