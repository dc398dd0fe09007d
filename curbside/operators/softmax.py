"""Multinomial logistic regression over many rows: each pass sums the loss and its slope over packed rows inside the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

#: Rows that are multiplied together.
BLOCK_ROWS = 2048
#: Steps whose change of slope shapes the next direction.
MEMORY = 10


def pack(rows: DataFrame) -> RDD:
    """Blocks (x, y) of columns features (array of float) and y (class number), kept for many passes."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(start, BLOCK_ROWS) for b in batches for start in range(0, b.num_rows, BLOCK_ROWS)):
            x, y = part.column("features").flatten().to_numpy(), part.column("y").to_numpy()
            yield pa.RecordBatch.from_pydict({"x": [x.astype("<f4").tobytes()], "y": [y.astype("<i4").tobytes()]})

    return rows.select("features", "y").mapInArrow(blocks, "x binary, y binary").rdd.persist(StorageLevel.MEMORY_AND_DISK)


def total(blocks: RDD, value: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of value(x, y) over all blocks."""

    def part(rows):
        found = None
        for row in rows:
            y = np.frombuffer(row.y, "<i4")
            one = value(np.frombuffer(row.x, "<f4").reshape(len(y), -1).astype(float), y)
            found = one if found is None else found + one
        return [] if found is None else [found]

    return blocks.mapPartitions(part).treeReduce(np.add)


def lowest(f: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Where a convex function is lowest, by L-BFGS; f gives its value and slope.

    Ends when the slope, or what the last five steps gained, is within tolerance of the value, or no step gains any more.
    """
    value, slope = f(x)
    values = [value]
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.linalg.norm(slope) <= tolerance * max(value, tolerance):
            break
        way, shares = -slope, []
        for s, y in reversed(moves):
            shares.append(s @ way / (s @ y))
            way = way - shares[-1] * y
        if moves:
            s, y = moves[-1]
            way = way * (s @ y) / (y @ y)
        for (s, y), share in zip(moves, reversed(shares)):
            way = way + (share - y @ way / (s @ y)) * s
        size = 1.0
        while True:
            new_value, new_slope = f(x + size * way)
            if new_value <= value + 1e-4 * size * (slope @ way):
                break
            size /= 2
            if size < 1e-6:
                return x
        s, y = size * way, new_slope - slope
        if s @ y > 0:
            moves = [*moves, (s, y)][-MEMORY:]
        x, value, slope = x + s, new_value, new_slope
        values.append(value)
        if len(values) > 5 and values[-6] - value <= tolerance * value:
            break
    return x


def fit(rows: DataFrame, n_classes: int, steps: int = 100, tolerance: float = 1e-6) -> np.ndarray:
    """Weights (class, feature), with the intercepts in the last column, that make the classes of all rows likeliest."""
    blocks = pack(rows)
    try:
        def moments(x, y):
            return np.concatenate([np.bincount(y, minlength=n_classes), np.vstack([x.sum(0), x.T @ x]).ravel()])

        sums = total(blocks, moments)
        counts = sums[:n_classes]
        n = counts.sum()
        mean, *square = sums[n_classes:].reshape(-1, round(np.sqrt(len(sums) - n_classes + 0.25) - 0.5)) / n
        covariance = np.array(square) - np.outer(mean, mean)
        spread = np.sqrt(np.maximum(covariance.diagonal(), 0))
        scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 1e-6)
        # Uncorrelated features of equal spread take fewer steps; a constant one gets no weight.
        sizes, axes = np.linalg.eigh(covariance * np.outer(scale, scale))
        white = scale[:, None] * axes[:, sizes > 1e-9] / np.sqrt(sizes[sizes > 1e-9])

        def plain(w: np.ndarray) -> np.ndarray:
            w = w.reshape(n_classes, -1)
            weights = w[:, :-1] @ white.T
            return np.column_stack([weights, w[:, -1] - weights @ mean])

        def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
            weights = plain(w)

            def block(x, y):
                score = x @ weights[:, :-1].T + weights[:, -1]
                score -= score.max(1, keepdims=True)
                own = score[np.arange(len(y)), y].sum()
                np.exp(score, out=score)
                each = score.sum(1, keepdims=True)
                score /= each
                score[np.arange(len(y)), y] -= 1
                return np.concatenate([[np.log(each).sum() - own], np.column_stack([score.T @ x, score.sum(0)]).ravel()])

            value, slope = np.split(total(blocks, block) / n, [1])
            slope = slope.reshape(n_classes, -1)
            return value[0], np.column_stack([(slope[:, :-1] - np.outer(slope[:, -1], mean)) @ white, slope[:, -1]]).ravel()

        start = np.zeros((n_classes, white.shape[1] + 1))
        start[:, -1] = np.log(counts) - np.log(counts).mean()
        return plain(lowest(loss, start.ravel(), steps, tolerance))
    finally:
        blocks.unpersist()


def predict(rows: DataFrame, weights: np.ndarray, labels: list[int]) -> DataFrame:
    """(row_key, label, prediction): for each row the label of the likeliest class."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("features").flatten().to_numpy().reshape(b.num_rows, -1).astype(float)
            found = np.array(labels, np.int64)[(x @ weights[:, :-1].T + weights[:, -1]).argmax(1)]
            yield b.select(["row_key", "label"]).append_column("prediction", pa.array(found))

    return rows.select("row_key", "label", "features").mapInArrow(best, "row_key string, label long, prediction long")
