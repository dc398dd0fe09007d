import numpy as np

from curbside.llm import vectors
from curbside.llm.vectors import embedding_duplicates, near_duplicates


def expected(ids, rows, threshold=0.95):
    """Links and smallest reachable id by comparing all pairs."""
    usable = [r is not None and all(x is not None and np.isfinite(x) for x in r) and any(r) for r in rows]
    x = np.array([r if ok else [0.0] * len(rows[0]) for r, ok in zip(rows, usable)], float)
    x /= np.maximum(np.sqrt((x * x).sum(1)), 1e-300)[:, None]
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        new = np.array([min([label[i], *label[near[i]]]) for i in range(len(ids))])
        if (new == label).all():
            return sorted(zip(ids, near.sum(1).tolist(), label.tolist()))
        label = new


def test_embeddings_like_all_pairs(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    found = embedding_duplicates(spark, sf001).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == expected([r.vec_id for r in table], [r.embedding for r in table])


def test_many_tiles_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 24))
    rows = [(b + rng.normal(size=24) * s).tolist() for b in base[:20] for s in (0, 0, 0.1, 0.2, 0.3)] + base[20:].tolist()
    rows += [rows[0]] * 90 + [[0.0] * 24, [float("nan")] * 24, [None] * 24]
    ids = rng.permutation(len(rows)).tolist()
    frame = spark.createDataFrame([*zip(ids, rows)], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_duplicates(frame).collect())) == expected(ids, rows)


def test_null_vectors_and_no_rows(spark):
    frame = spark.createDataFrame([(4, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_duplicates(frame).collect()] == [(4, 0, 4)]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_vectors_within_the_leading_components(spark):
    rng = np.random.default_rng(6)
    base = np.zeros((80, 40))
    base[:, :16] = rng.normal(size=(80, 16))
    base /= np.linalg.norm(base, axis=1)[:, None]
    side = rng.normal(size=base.shape)
    side -= (side * base).sum(1)[:, None] * base
    side /= np.linalg.norm(side, axis=1)[:, None]
    # Pairs at the threshold, just inside or outside.
    rows = [v for c in (1, 0.950001, 0.949999) for v in base * c + side * np.sqrt(1 - c * c)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_duplicates(frame).collect())) == expected(range(len(rows)), [v.tolist() for v in rows])
