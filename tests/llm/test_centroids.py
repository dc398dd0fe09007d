import hashlib

import numpy as np

from curbside.llm.centroids import embedding_clusters, nearest


def expected(ids, vectors, k=8, rounds=10):
    """Every distance in plain integers."""
    x = np.floor(1024 * np.array(vectors, float)).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centres = [x[i].tolist() for i in order[:k]]
    for turn in range(rounds + 1):
        distance = np.stack([((x - np.array(c)) ** 2).sum(1) for c in centres], 1)
        cluster = distance.argmin(1)
        if turn < rounds:
            for c in set(cluster.tolist()):
                mine = x[cluster == c]
                centres[c] = [int(s) // len(mine) for s in mine.sum(0)]
    best = distance.min(1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, int(c), int(d), int(best[cluster == c].sum()), int(best.sum()), names[c]) for i, c, d in zip(ids, cluster, best))


def test_given_embeddings_like_all_distances(spark, sf001):
    given = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    rows = embedding_clusters(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == expected([r.vec_id for r in given], [r.embedding for r in given])


def test_copies_odd_vectors_and_few_rows(spark, scratch):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4, 64))[rng.integers(0, 4, 90)] * 3).tolist() + [[0.0] * 64] * 60
    odd = [(900, None), (901, [1.0] * 63), (902, [None] * 64), (903, [float("nan")] * 64), (904, [])]
    for name, rows in (("copies", [*enumerate(vectors)]), ("few", [(7, vectors[0]), (8, vectors[99])]), ("none", [])):
        data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
        data.withColumn("cluster", data.vec_id).write.parquet(f"{scratch}/{name}/embeddings.parquet")
        found = sorted(map(tuple, embedding_clusters(spark, f"{scratch}/{name}").collect()))
        floats = [np.float32(v).tolist() for _, v in rows]
        assert found == (expected([i for i, _ in rows], floats) if rows else [])


def test_nearest_with_ties_and_many_centroids():
    rng = np.random.default_rng(4)
    for width, k, high in ((1, 5, 4), (3, 40, 6), (20, 300, 1000)):
        centres, x = rng.integers(0, high, (k, width)), rng.integers(-2, high + 2, (500, width))
        all_distances = ((x[:, None] - centres) ** 2).sum(2)
        number, distance = nearest(x, centres)
        assert (number == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
