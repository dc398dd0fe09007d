"""SimHash fingerprints of texts, and search for fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.common import read_table, row_hash, stored

#: A fingerprint is this many 64-bit words.
WORDS = 2
BITS = 64 * WORDS
#: Runs of five words, starting at each word.
SHINGLES = r"(?<!\S)(?=(\S+(?:\s+\S+){4}))"
#: Two counters of 32 bits share a long, so one sum counts the votes for two bits.
PAIR = 0x0000000100000001


def simhash(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each combination of keys, with `fingerprint`: an array of WORDS longs.

    Terms are the five-word runs of column text, or the whole text where it is
    shorter. Each occurrence of a term votes with its hash on every bit, so a
    term weighs as much as it occurs; a bit is set if more than half of the votes
    are for it. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    runs = F.regexp_extract_all(text, F.lit(SHINGLES), F.lit(1))
    terms = texts.select(*keys, F.explode(F.when(F.size(runs) > 0, runs).otherwise(F.array(F.trim(text)))).alias("term"))
    hashed = terms.select(*keys, *(F.xxhash64(F.lit(w), "term").alias(f"h{w}") for w in range(WORDS)))
    votes = [
        F.sum(F.shiftright(f"h{w}", k).bitwiseAND(F.lit(PAIR))).alias(f"v{w}_{k}") for w in range(WORDS) for k in range(32)
    ]
    counted = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_terms"), *votes)

    def word(w: int) -> Column:
        bits = F.lit(0).cast("long")
        for k in range(32):
            low = F.col(f"v{w}_{k}").bitwiseAND(F.lit(0xFFFFFFFF))
            high = F.shiftrightunsigned(f"v{w}_{k}", 32)
            for count, bit in ((low, k), (high, k + 32)):
                value = (1 << bit) - (1 << 64 if bit == 63 else 0)
                bits = bits.bitwiseOR(F.when(count * 2 > F.col("n_terms"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
        return bits

    return counted.select(*keys, F.array(*map(word, range(WORDS))).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return sum((F.bit_count(a[w].bitwiseXOR(b[w])) for w in range(WORDS)), F.lit(0))


def fingerprints_within(queries: DataFrame, table: DataFrame, radius: int = 6, blocks: int = 8) -> DataFrame:
    """Pairs (query_id, id, distance) of fingerprints that differ in radius bits at most.

    Both inputs have columns (id, fingerprint). A fingerprint is cut into blocks;
    at most `radius` of them can hold a difference, so each such pair agrees on
    some blocks - radius of them. One permuted table for each choice of blocks
    turns the search into equality joins, without missing a pair.
    """
    assert 0 < radius < blocks and BITS % blocks == 0 and 64 % (BITS // blocks) == 0
    size = BITS // blocks
    block = lambda b: F.shiftrightunsigned(F.col("fingerprint")[b * size // 64], b * size % 64).bitwiseAND(F.lit((1 << size) - 1))

    def permuted(df: DataFrame, name: str) -> DataFrame:
        tables = [
            F.struct(F.lit(i).alias("choice"), F.xxhash64(*map(block, chosen)).alias("value"))
            for i, chosen in enumerate(combinations(range(blocks), blocks - radius))
        ]
        return df.select(F.col("id").alias(name), F.col("fingerprint").alias(f"{name}_bits"), F.explode(F.array(*tables)).alias("t")).select(
            name, f"{name}_bits", "t.*"
        )

    found = permuted(queries, "query_id").join(permuted(table, "found_id"), ["choice", "value"])
    return (
        found.select("query_id", F.col("found_id").alias("id"), distance(F.col("query_id_bits"), F.col("found_id_bits")).alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )


def ranked(rows: DataFrame, order: str, ranges: int = 1024) -> DataFrame:
    """Adds `part` and `rank`: the row's place by ascending order column, nulls last.

    Cuts from approximate quantiles split the order into ranges of like size, so
    that no task sorts more than one range. Ties follow a hash of the whole row.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.select(F.percentile_approx(order, shares, 10_000)).first()[0] or [0]
    splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
    marked = rows.withColumns({"at": F.coalesce(F.col(order).cast("double"), F.lit(float("nan"))), "tie": row_hash(rows)})
    marked = Bucketizer(splits=splits, inputCol="at", outputCol="part", handleInvalid="keep").transform(marked)
    place = F.row_number().over(Window.partitionBy("part").orderBy(order, "tie"))
    return marked.withColumn("rank", place).drop("at", "tie")


def with_next(rows: DataFrame, column: str) -> DataFrame:
    """Adds `next_<column>` from the row that follows by (part, rank); after the last comes the first."""
    inside = rows.withColumn(f"next_{column}", F.lead(column).over(Window.partitionBy("part").orderBy("rank")))
    last = F.lead("rank").over(Window.partitionBy("part").orderBy("rank")).isNull()
    inside = inside.withColumn("last", last)
    # One row for each range.
    firsts = rows.where("rank = 1").select("part", F.col(column).alias("first"))
    everything = Window.orderBy("part")
    after = F.lead(F.struct("first")).over(everything)
    start = F.first(F.struct("first")).over(everything)
    edges = firsts.select("part", F.coalesce(after, start)["first"].alias("edge"))
    value = F.when(F.col("last"), F.col("edge")).otherwise(F.col(f"next_{column}"))
    return inside.join(edges, "part").withColumn(f"next_{column}", value).drop("last", "edge")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy ends with as many characters of the next document as its
    second half had. Likeness is the share of equal bits.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = with_next(ranked(documents, "doc_id"), "text")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    both = documents.select("part", "rank", "doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    both = both.withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["part", "rank", "doc_id", "n_chars", "edited_sha256"]
    versions = F.explode(F.array(F.struct(F.lit(0).alias("v"), "text"), F.struct(F.lit(1).alias("v"), F.col("edited").alias("text"))))
    prints = simhash(both.select(*keys, versions.alias("s")).select(*keys, "s.*"), [*keys, "v"])
    version = lambda v: F.max(F.when(F.col("v") == v, F.col("fingerprint")))
    pairs = prints.groupBy(*keys).agg(version(0).alias("fingerprint"), version(1).alias("edited_fingerprint"))
    pairs = with_next(stored(pairs, "fingerprints"), "fingerprint")
    text = lambda c: F.concat(*(F.lpad(F.hex(F.col(c)[w]), 16, "0") for w in range(WORDS)))
    alike = lambda c: 1 - distance(F.col("fingerprint"), F.col(c)) / BITS
    return pairs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("fingerprint").alias("fingerprint"),
        text("edited_fingerprint").alias("edited_fingerprint"),
        alike("edited_fingerprint").alias("near_edited"),
        alike("next_fingerprint").alias("near_next"),
    )
