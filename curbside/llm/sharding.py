"""Uniform shuffling of rows into shards of exact size.

The counts that each block of input rows sends to each shard are drawn first, as
a matrix with fixed row and column sums (multivariate hypergeometric). Every
block then permutes its rows and cuts them by those counts, the rows move, and
each shard permutes what it received. All permutations are equally likely, and
shard sizes differ by one row at most.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.common import prefix_sums, read_table, row_hash

#: The library's sampler accepts populations below this size.
SAMPLER_LIMIT = 1_000_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows drawn without replacement are among the `good`."""
    if good + bad < SAMPLER_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    low, high = max(0, draws - bad), min(good, draws)
    mean = draws * good / (good + bad)
    reach = 12 * np.sqrt(mean * (1 - good / (good + bad)) + 1) + 12
    k = np.arange(max(low, int(mean - reach)), min(high, int(mean + reach)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) / (k[:-1] + 1) * (draws - k[:-1]) / (bad - draws + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1])])


def communication_matrix(block_sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(block_sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in block_sizes:
        row, left, elsewhere = [], size, sum(room)
        for s in range(shards):
            elsewhere -= room[s]
            taken = hypergeometric(rng, room[s], elsewhere, left) if left and room[s] else 0
            row.append(taken)
            left -= taken
        room = [r - t for r, t in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(
    rows: DataFrame, shards: int = 24, blocks: int = 4096, buckets: int = 256, seed: int = 0
) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    Columns of these names in the input are replaced; all others are kept as they
    are. Rows fall into `blocks` hash blocks, so the drawn matrix has a fixed size
    for any input, and no task holds more than a block or a 1/`buckets` part of a
    shard. Random keys are hashes of whole rows: a task that runs again gives the
    same result, and equal rows are interchangeable. Nulls are ordinary values;
    an empty input gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    key = row_hash(rows, seed)
    keyed = rows.select(F.struct(*rows.columns).alias("row"), key.alias("key"))
    keyed = keyed.withColumn("block", F.pmod("key", F.lit(blocks)).cast("int"))
    found = dict(keyed.groupBy("block").count().collect())
    sizes = [found.get(b, 0) for b in range(blocks)]
    cuts = json.dumps(np.cumsum(communication_matrix(sizes, shards, seed), axis=1).tolist())
    parsed = F.from_json(F.lit(cuts), "array<array<bigint>>")
    # One row for each block, whatever the input.
    matrix = F.broadcast(rows.sparkSession.range(1).select(F.posexplode(parsed).alias("block", "cuts")))

    local = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key")
    placed = keyed.withColumn("rank", F.row_number().over(local)).join(matrix, "block")
    shard = sum(((F.col("rank") > F.col("cuts")[s]).cast("int") for s in range(shards - 1)), F.lit(0))
    arrival = F.xxhash64(F.lit(seed + 2), "key")
    placed = placed.select("row", "key", shard.alias("shard"), arrival.alias("arrival")).withColumn(
        "bucket", F.pmod("arrival", F.lit(buckets)).cast("int")
    )
    starts = prefix_sums(placed.groupBy("shard", "bucket").count(), ["shard"], "bucket", "count", "start")
    # At most shards * buckets rows, whatever the input.
    starts = F.broadcast(starts.select("shard", "bucket", "start"))
    again = Window.partitionBy("shard", "bucket").orderBy("arrival", "key")
    return (
        placed.withColumn("rank", F.row_number().over(again))
        .join(starts, ["shard", "bucket"])
        .select("row.*", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document in one of 24 shards, with its stored size and checksum."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
