"""Boosted trees with one model per class, each fitted by one Spark task.

MLlib starts several jobs for every tree, so many classes on a modest sample
spend their time on job start-up. Here each task fits all trees of its class on
binned features of the same sample, and every row is scored where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

BINS = 64
#: Weight added to each leaf, and the least weight (sum of p * (1 - p)) on each side of a split.
LEAF_WEIGHT = 1.0


@dataclass
class Trees:
    """Complete trees: feature and last left-hand bin of inner nodes, and leaf values."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, bins: np.ndarray) -> np.ndarray:
        rows, inner = np.arange(len(bins)), self.features.shape[1]
        total = np.full(len(bins), self.start)
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(bins), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return total


def bin_edges(values: np.ndarray) -> list[np.ndarray]:
    """Per column, the smallest value of each bin but the first; few distinct values get a bin each."""
    edges = []
    for column in values.T:
        distinct = np.unique(column)
        edges.append(distinct[1:] if len(distinct) <= BINS else np.unique(np.quantile(column, np.arange(1, BINS) / BINS)))
    return edges


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, c, "right") for e, c in zip(edges, values.T)], axis=1).astype(np.uint8)


def fit_trees(bins: np.ndarray, target: np.ndarray, rounds: int, depth: int, rate: float) -> Trees:
    """Newton boosting of the logistic loss of a 0/1 target."""
    n, width = bins.shape
    inner = 2**depth - 1
    share = np.clip(target.mean(), 1e-6, 1 - 1e-6)
    model = Trees(
        float(np.log(share / (1 - share))), np.zeros((rounds, inner), np.int64), np.zeros((rounds, inner), np.int64), np.zeros((rounds, inner + 1))
    )
    score = np.full(n, model.start)
    rows, cells = np.arange(n), bins + np.arange(width) * BINS
    for feature, cut, leaf in zip(model.features, model.cuts, model.leaves):
        p = 1 / (1 + np.exp(-score))
        slope, weight = target - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = (cells + (node - first)[:, None] * (width * BINS)).ravel()
            left, heavy = (
                np.bincount(at, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2) for v in (slope, weight)
            )
            right, light = left[:, :, -1:] - left, heavy[:, :, -1:] - heavy
            gain = left**2 / (heavy + LEAF_WEIGHT) + right**2 / (light + LEAF_WEIGHT)
            gain[(heavy < LEAF_WEIGHT) | (light < LEAF_WEIGHT)] = 0
            gain = gain.reshape(nodes, -1)
            best = gain.argmax(1)
            whole = left[:, 0, -1] ** 2 / (heavy[:, 0, -1] + LEAF_WEIGHT)
            splits = gain[np.arange(nodes), best] > whole + 1e-9
            here = slice(first, first + nodes)
            feature[here] = best // BINS
            cut[here] = np.where(splits, best % BINS, BINS)  # no bin lies beyond BINS: all rows go left
            node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
        node -= inner
        leaf[:] = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, weight, inner + 1) + LEAF_WEIGHT)
        score += leaf[node]
    return model


def fit_classes(spark: SparkSession, bins: np.ndarray, codes: np.ndarray, classes: list[int], rounds: int, depth: int, rate: float) -> list[Trees]:
    """One model for each class code against all others, fitted side by side."""

    def fit(batches):
        for batch in batches:
            for i in batch["id"]:
                m = fit_trees(bins, (codes == classes[i]).astype(float), rounds, depth, rate)
                yield pd.DataFrame({"id": [i], "start": m.start, "features": [m.features.tobytes()], "cuts": [m.cuts.tobytes()], "leaves": [m.leaves.tobytes()]})

    tasks = spark.range(0, len(classes), 1, max(1, len(classes)))
    rows = tasks.mapInPandas(fit, "id long, start double, features binary, cuts binary, leaves binary").collect()
    whole = lambda data, kind: np.frombuffer(data, kind).reshape(rounds, -1)
    return [Trees(r["start"], whole(r["features"], np.int64), whole(r["cuts"], np.int64), whole(r["leaves"], float)) for r in sorted(rows, key=lambda r: r["id"])]


def predict_labels(rows: DataFrame, edges: list[np.ndarray], models: list[Trees], labels: list[int]) -> DataFrame:
    """(row_key, label, prediction) of rows (row_key, label, features).

    One model decides between two labels, the second at a score above one half;
    with a model for each label the highest score wins. Without models, all rows
    get the only label, or null if there is none.
    """

    def predict(batches):
        for batch in batches:
            if models and len(batch):
                bins = to_bins(np.stack(batch["features"].to_numpy()), edges)
                scores = np.stack([m.scores(bins) for m in models])
                best = scores.argmax(0) if len(models) > 1 else (scores[0] > 0).astype(int)
                found = pd.Series(np.array(labels, np.int64)[best], batch.index)
            else:
                found = pd.Series(labels[0] if labels else pd.NA, batch.index, "Int64")
            yield batch[["row_key", "label"]].assign(prediction=found)

    return rows.mapInPandas(predict, "row_key string, label long, prediction long")
