"""Secret scanning through an inverted index of character trigrams.

Each rule's pattern yields a Boolean query over the trigrams that every match
must contain. Posting lists of those trigrams are intersected and united to find
candidate documents, and only these are searched with the pattern itself. A rule
whose pattern has no mandatory trigram searches every document.
"""

from __future__ import annotations

import re._parser as pattern_parser
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.common import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of pattern whose capture group (0: the whole match) has min_length characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of 32 or more; shorter runs cannot overlap one, so they need no match of their own.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

#: Stands for text of any length between known characters.
GAP = "\0"
#: More spellings than this of one part of a pattern count as unknown text.
MAX_SPELLINGS = 64


def _spellings(parsed) -> set[str]:
    """Strings of known characters and gaps, one of which each match fits."""
    parts = []
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            part = {chr(value).lower()}
        elif name == "SUBPATTERN":
            part = _spellings(value[-1])
        elif name == "BRANCH":
            part = set().union(*map(_spellings, value[1]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            part = {""} | _spellings(value[2])
        elif name == "MAX_REPEAT" and value[0] > 0:
            part = {s + GAP for s in _spellings(value[2])}
        else:
            part = {GAP}
        parts.append(part if len(part) <= MAX_SPELLINGS else {GAP})
    found = {""}
    for part in parts:
        found = {a + b for a, b in product(found, part)}
        if len(found) > MAX_SPELLINGS:
            return {GAP}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; each match contains all trigrams of one set.

    An empty list means that some match need not contain any trigram.
    """
    sets = {
        frozenset(run[i : i + 3] for run in s.split(GAP) for i in range(len(run) - 2))
        for s in _spellings(pattern_parser.parse(pattern))
    }
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def posting_lists(texts: DataFrame, trigrams: list[str], per_block: int = 4096) -> DataFrame:
    """Inverted index of the given trigrams over columns (key, text).

    Returns (block, lists): for each block of about per_block documents, a map
    from trigram to the keys of the block's documents that contain it. Blocks
    bound every list, however common its trigram.
    """
    blocks = texts.count() // per_block + 1
    folded = texts.select("key", F.lower("text").alias("text"))
    found = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return (
        folded.select("key", F.explode(found).alias("trigram"))
        .groupBy(F.pmod("key", F.lit(blocks)).alias("block"), "trigram")
        .agg(F.collect_set("key").alias("keys"))
        .groupBy("block")
        .agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("lists"))
    )


def _candidates(query: list[frozenset[str]]) -> Column:
    """Keys that satisfy a rule's trigram query, from a block's posting lists."""
    none = F.array().cast("array<bigint>")
    keys = lambda t: F.coalesce(F.col("lists")[t], none)
    return reduce(F.array_union, (reduce(F.array_intersect, map(keys, sorted(s))) for s in query))


def _spans(rule: Rule, order: int) -> Column:
    """Spans (start, order, kind, end) of a rule's matches in column text, in code points.

    The text between matches and the matches alternate, so running sums of their
    lengths give each match's place.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.char_length).alias("before"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.char_length).alias("long"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.char_length).alias("value"),
    )
    span = "struct<start:int,order:int,kind:string,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(seen: Column, m: Column) -> Column:
        begin = seen["at"] + m["before"]
        end = begin + F.coalesce(m["long"], F.lit(0))
        here = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(m["value"] >= rule.min_length, F.concat(seen["spans"], F.array(here))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), kept.cast(f"array<{span}>").alias("spans"))

    return F.aggregate(matches, start, add, lambda seen: seen["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id") -> DataFrame:
    """Adds `secrets`: spans (start, order, kind, end) of all rules' matches, by start, then rule.

    A column of that name in the input is replaced. Null texts have no secrets;
    repeated rows and repeated or null ids each keep their own row.
    """
    documents = documents.drop("secrets")
    keyed = documents.select(
        F.xxhash64(id_column).alias("key"), F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("row")
    )
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for query in queries.values() for s in query for t in s})
    if trigrams:
        lists = posting_lists(keyed.select("key", "text"), trigrams)
        found = [F.struct(F.lit(kind).alias("kind"), _candidates(query).alias("keys")) for kind, query in queries.items() if query]
        candidates = (
            lists.select(F.inline(F.array(*found)))
            .select("kind", F.explode("keys").alias("key"))
            .groupBy("key")
            .agg(F.collect_set("kind").alias("kinds"))
        )
        keyed = keyed.join(candidates, "key", "left")
    else:
        keyed = keyed.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = []
    for order, rule in enumerate(rules):
        searched = F.col("text").rlike(rule.pattern)
        if queries[rule.kind]:
            searched = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) & searched
        spans.append(F.when(searched, _spans(rule, order)).otherwise(none))
    return keyed.select("row", F.array_sort(F.concat(*spans)).alias("secrets")).select("row.*", "secrets")


def redact_secrets(documents: DataFrame, mask: str = "[secret]", **options) -> DataFrame:
    """The same rows and columns with every secret in text replaced by mask."""
    found = find_secrets(documents, **options)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(seen: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        part = F.when(span["start"] >= seen["at"], F.concat(before, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.concat(seen["parts"], F.array(part)).alias("parts"))

    def rest(seen: Column) -> Column:
        return F.concat(F.array_join(seen["parts"], ""), F.substring(F.col("text"), seen["at"] + 1, F.char_length("text")))

    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, rest)).otherwise(F.col("text"))
    return found.withColumn("text", clean).select(*documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and a digest of all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    named = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.array_join(named, ",").alias("spans"),
    ).select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")
