"""Model invariants on a planted signal: one prediction per test row and
accuracy above the majority-class share."""

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up borough-day rows whose label depends on weekday and rain.
    df = spark.range(3000).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("row_key"),
        (F.col("id") % 7).cast("int").alias("day_of_week"),
        (F.col("id") % 12 + 1).cast("int").alias("month"),
        ((F.col("id") * 7919) % 3).cast("int").alias("is_rainy"),
    )
    label = ((F.col("day_of_week") < 5) & (F.col("is_rainy") != 1)).cast("int")
    return df.withColumn("label_col", label)


FEATURES = ["day_of_week", "month", "is_rainy"]


def _check(fitted):
    rows = fitted.predictions.collect()
    keys = [r["row_key"] for r in rows]
    assert len(keys) == len(set(keys)) > 0
    acc = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    share = max(sum(r["label"] == v for r in rows) for v in (0, 1)) / len(rows)
    assert acc > share


def test_multinomial_fit_is_the_likeliest_in_few_passes(spark, monkeypatch):
    import numpy as np
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    from curbside.operators import softmax

    # Made-up rows: noisy classes from two features that nearly agree and one that never changes.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 1)) + rng.normal(size=(3000, 3)) * [0.02, 0.02, 0] + [0, 5, 0]
    x[:, 2] = 7
    y = (np.array([[0, 0], [30, -30], [1, 1]]) @ (x[:, :2] - [0, 5]).T + rng.gumbel(size=(3, 3000))).argmax(0)
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "features array<float>, y int").cache()
    passes, total = [], softmax.total
    monkeypatch.setattr(softmax, "total", lambda *a: passes.append(1) or total(*a))
    weights = softmax.fit(rows, 3)
    model = LogisticRegression(labelCol="y", family="multinomial", tol=1e-10, maxIter=500).fit(rows.withColumn("features", array_to_vector("features")))
    expected = x @ model.coefficientMatrix.toArray().T + model.interceptVector.toArray()
    found = x @ weights[:, :-1].T + weights[:, -1]
    chances = [np.exp(s) / np.exp(s).sum(1, keepdims=True) for s in (expected, found)]
    assert np.abs(chances[0] - chances[1]).max() < 0.01 and len(passes) < 30
