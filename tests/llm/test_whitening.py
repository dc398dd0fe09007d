import numpy as np
import pytest

from curbside.llm.whitening import fit_whitening, principal_components, whitened_embeddings


def table(spark, folder, rows, kind="array<double>"):
    spark.createDataFrame(rows, f"vec_id long, embedding {kind}, x string").write.parquet(f"{folder}/embeddings.parquet")


def expected(vectors):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    far = n * x.astype(object) - sums
    return n, (far * far).sum(1), (x - sums / n) @ axes / np.sqrt(values), values / np.trace(np.cov(fit.T, bias=True))


def check(rows, ids, vectors):
    n, deviation, white, share = expected(vectors)
    parts = white.shape[1]
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(found) == len(rows) == len(ids) * parts
    got = np.array([[found[i, c + 1].whitened for c in range(parts)] for i in ids])
    assert np.abs(got * np.sign((got * white).sum(0)) - white).max() < 1e-7
    assert all(found[i, 1].deviation == d and found[i, 1].n == n for i, d in zip(ids, deviation))
    assert np.allclose([found[ids[0], c + 1].explained for c in range(parts)], share, rtol=1e-9)
    assert rows[0].identity_error < 1e-9


def test_given_embeddings_like_a_full_decomposition(spark, sf001):
    given = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    check(whitened_embeddings(spark, sf001).collect(), [r.vec_id for r in given], [r.embedding for r in given])


def test_copies_and_odd_vectors(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 20)) * np.geomspace(1000, 1, 20)).tolist()
    vectors += [vectors[0]] * 200
    odd = [(900, None, ""), (901, [float("nan")] + [0.0] * 19, ""), (902, [None] + [0.0] * 19, ""), (903, [float("inf")] * 20, "")]
    table(spark, scratch, [(i, v, "") for i, v in enumerate(vectors)] + odd)
    check(whitened_embeddings(spark, scratch).collect(), range(500), vectors)


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, [], "")]])
def test_tables_without_spread_have_no_components(spark, scratch, rows):
    table(spark, scratch, rows)
    assert whitened_embeddings(spark, scratch).collect() == []


def test_directions_without_spread_are_left_out(spark, scratch):
    table(spark, scratch, [(i, [float(i % 7), 3.0, float(i % 5)], "") for i in range(40)] + [(50, [1.0], "")])
    rows = whitened_embeddings(spark, scratch).where("component = 3").collect()
    assert len(rows) == 41  # the short vector is filled with zeros, so the second dimension varies too
    data = spark.createDataFrame([([i, 5, 2 * i],) for i in range(9)], "x array<long>")
    assert len(fit_whitening(data).variances) == 1


def test_components_of_steep_and_flat_spectra():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    for values in (np.geomspace(1e9, 1e-3, 200), np.linspace(2, 1, 200)):
        whole = axes * values @ axes.T
        found, sizes = principal_components(lambda q: whole @ q, 200, 16)
        assert np.allclose(sizes, values[:16], rtol=1e-10)
        assert np.allclose(np.abs((found * axes[:, :16]).sum(0)), 1, atol=1e-10)
