"""Whitening of embeddings along the leading principal components of the whole table."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.common import finite, matrix_of, read_table, stored

#: Columns that are iterated for each wanted component; more make fewer passes.
BLOCK = 3
#: Highest degree of the filter polynomial between two orthogonalisations.
DEGREE = 10
#: Steps that estimate the smallest eigenvalue.
LANCZOS = 20
#: Components with less variance than this share of the largest count as having none.
RANK = 1e-12


@dataclass
class Whitening:
    count: int  # vectors in the fit
    sums: list[int]  # of each dimension, exact
    axes: np.ndarray  # dimensions x components, unit columns
    variances: np.ndarray  # of each component, falling
    total: float  # variance over all dimensions
    error: float = 0.0  # largest entry of the whitened covariance minus the identity


def centred(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """count * x - sums is an exact integer, so nothing is lost to the size of the mean."""
    return (x * count - np.array(sums, np.int64)) / count


def summed(table: DataFrame, width: int, shape: tuple[int, ...], part) -> np.ndarray:
    """Sum of part(x) over blocks x of the integer vectors; one array for each task is shuffled."""

    def sums(batches):
        total = np.zeros(shape)
        for batch in batches:
            total = total + part(matrix_of(batch.column("x"), width))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel(), pa.float64())], ["cell", "value"])

    out = np.zeros(math.prod(shape))
    for cell, value in table.select("x").mapInArrow(sums, "cell int, value double").groupBy("cell").sum("value").collect():
        out[cell] = value
    return out.reshape(shape)


class LowerBound:
    """Estimates the smallest eigenvalue while other products run.

    Each product carries one more column, the next step of a Lanczos recurrence.
    """

    def __init__(self, product, width: int):
        self.product = product
        self.basis = [np.eye(width)[0] if width == 1 else np.linalg.qr(np.random.default_rng(2).normal(size=(width, 1)))[0][:, 0]]
        self.diagonal, self.beside = [], []

    def times(self, block: np.ndarray) -> np.ndarray:
        if len(self.basis) == len(self.diagonal):
            return self.product(block)
        image = self.product(np.column_stack([block, self.basis[-1]]))
        step, known = image[:, -1], np.array(self.basis)
        self.diagonal.append(step @ self.basis[-1])
        for _ in range(2):
            step = step - known.T @ (known @ step)
        self.beside.append(np.sqrt(step @ step))
        if self.beside[-1] > 1e-10 * self.diagonal[0] and len(self.basis) < LANCZOS:
            self.basis.append(step / self.beside[-1])
        return image[:, :-1]

    def value(self) -> float:
        inner = np.diag(self.diagonal) + np.diag(self.beside[:-1], 1) + np.diag(self.beside[:-1], -1)
        return max(0.0, np.linalg.eigvalsh(inner)[0] - self.beside[-1])


def principal_components(product, width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading (eigenvectors, eigenvalues) of a symmetric non-negative matrix.

    product(Q) returns the matrix times Q. Each step multiplies the block by a
    Chebyshev polynomial that stays small between the smallest eigenvalues of the
    matrix and of the block and grows fast above them, makes the columns
    orthogonal and solves the small problem within them (Rayleigh-Ritz). It ends
    once the residual of every wanted pair is at rounding level.
    """
    block = np.linalg.qr(np.random.default_rng(1).normal(size=(width, min(width, BLOCK * components))))[0]
    bound = LowerBound(product, width)
    before = math.inf
    while True:
        image = bound.times(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = slice(0, min(components, width))
        left = np.sqrt(((image - block * values)[:, wanted] ** 2).sum(0)).max()
        # Rounding ends the progress somewhere above zero.
        if left <= 1e-15 * values[0] or left <= 1e-11 * values[0] and left > before / 2:
            return block[:, wanted], values[wanted]
        before = left
        low, high = min(bound.value(), 0.99 * values[-1]), max(values[-1], 1e-14 * values[0])
        middle, half = (high + low) / 2, (high - low) / 2
        growth = (values[0] - middle) / half
        growth += math.sqrt(max(0, growth * growth - 1))
        # The largest component must not drown the others before the next orthogonalisation.
        degree = max(1, min(DEGREE, int(math.log(1e8) / math.log(max(growth, 1.01)))))
        last, now = block, (image - middle * block) / half
        for _ in range(degree - 1):
            last, now = now, 2 * (bound.times(now) - middle * now) / half - last
        block = np.linalg.qr(now / np.sqrt((now * now).sum(0)))[0]


def fit_whitening(table: DataFrame, components: int = 16) -> Whitening | None:
    """Fits on column x (equally long vectors of long integers); None without rows.

    Every pass reads the whole table and sends one small matrix from each task.
    """
    count, width = table.agg(F.count("*"), F.max(F.size("x"))).first()
    if not count:
        return None
    cells = table.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("s"))
    sums = [int(r.s) for r in cells.orderBy("at").collect()]

    def product(block: np.ndarray) -> np.ndarray:
        def part(x):
            x = centred(x, count, sums)
            return x.T @ (x @ block)

        return summed(table, width, block.shape, part) / count

    total = float(summed(table, width, (1,), lambda x: np.array([(centred(x, count, sums) ** 2).sum()]))[0]) / count
    if not total:
        return Whitening(count, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    axes, variances = principal_components(product, width, components)
    found = variances > RANK * variances[0]
    model = Whitening(count, sums, axes[:, found], variances[found], total)

    def spread(x):
        x = whitened(x, model)
        return x.T @ x

    n = len(model.variances)
    model.error = float(np.abs(summed(table, width, (n, n), spread) / count - np.eye(n)).max())
    return model


def whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    return centred(x, model.count, model.sums) @ model.axes / np.sqrt(model.variances)


def whiten(table: DataFrame, model: Whitening) -> DataFrame:
    """Adds `whitened` (one value for each component) and `deviation` to a table with column x.

    deviation is the sum of (count * x - sums)^2 in exact integers, or null beyond the range of long.
    """
    width = len(model.sums)

    def add(batches):
        for batch in batches:
            x = matrix_of(batch.column("x"), width)
            far = x * model.count - np.array(model.sums, np.int64)
            if far.size and float(np.abs(far).max()) ** 2 * width >= 2**63:
                far = far.astype(object)
            squares = [int(v) if v < 2**63 else None for v in (far * far).sum(1)]
            values = whitened(x, model)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "x"]
            names = [name for name in batch.schema.names if name != "x"]
            yield pa.RecordBatch.from_arrays([*rest, lists, pa.array(squares, pa.int64())], [*names, "whitened", "deviation"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema if f.name != "x"]
    return table.mapInArrow(add, ", ".join([*columns, "whitened array<double>", "deviation long"]))


def on_grid(vectors: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, x) of all usable vectors, x = floor(steps * component) + offset.

    Rows whose vector is null or has null or non-finite components are left out;
    shorter vectors are filled with zeros.
    """
    rows = vectors.where(finite("embedding")).select("vec_id", "embedding")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.slice(F.concat(F.col("embedding").cast("array<double>"), F.array_repeat(F.lit(0.0), width)), 1, max(width, 1))
    return rows.select("vec_id", F.transform(filled, lambda c: F.floor(c * steps) + F.lit(offset).cast("long")).alias("x"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 16) -> DataFrame:
    """One row for each usable embedding and component, with the fit's figures.

    Copies of a vector count once in the fit and all get their rows. Directions
    in which the table does not vary have no component, so a table of equal
    vectors gives no rows.
    """
    rows = stored(on_grid(read_table(spark, folder, "embeddings")), "grid-vectors")
    model = fit_whitening(stored(rows.select("x").distinct(), "distinct-vectors"), components)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 1.0)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )
