"""Helpers that several training-data operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.session import scratch_path

#: Hashes are polynomials modulo 2 ** 64 with this odd base.
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

#: Settings while a step is written: its shuffle files go at its end, and Python gets texts in batches of few megabytes,
#: since it holds several copies of a batch.
WHILE_STORED = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes df to a new table under the shared checkpoint folder and reads it back.

    Later steps then start from files that every executor can read, so a lost
    executor never makes earlier work run again. The shuffle files of the write
    are released at its end, since nothing reads them again.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = {key: conf.get(key, None) for key in WHILE_STORED}
    for key, value in WHILE_STORED.items():
        conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of a whole row; only rows equal in every column share it.

    Map columns cannot be hashed and are left out.
    """
    columns = [df[f.name] for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(F.lit(seed), *columns)


def finite(column: str) -> Column:
    """Whether an array is not null and holds no null or non-finite component."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(column).isNotNull() & ~odd


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists without nulls as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    edges has long columns a and b. Returns (id, component_id), one row for each
    id that has an edge to another id, with the smallest id of its component.

    Alternates two star operations: each node links its larger neighbours, then
    its smaller ones, to the smallest node it knows. Rounds grow with the
    logarithm of the longest path. Each round is one aggregation (for the
    minimum, combined before the shuffle) and one join that Spark can split on
    hot nodes, and is written to the shared folder before the next begins.
    """
    pairs = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    pairs = stored(pairs, "edges")
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct(), "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("s"))
            .select(F.col("s.b").alias("a"), F.col("s.m").alias("b"))
        )
        small = stored(small.where("a <> b").distinct(), "small-star")
        if small.exceptAll(pairs).isEmpty() and pairs.exceptAll(small).isEmpty():
            return small.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                small.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        pairs = small


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def powers(n: int, base: int = BASE) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def prefix_sums(df: DataFrame, group: list[str], order: str, value: str, out: str) -> DataFrame:
    """Adds the sum of value over the rows of the group that come before, by order."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long"))
