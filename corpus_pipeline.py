"""Cleans a corpus of documents and packs it for training, one stage after another."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import language, packing, repeats, secrets, similar
from curbside.llm.common import read_table, stored


def counted(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else documents


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language can be told; those without any letter go.

    Without labels to learn languages from, every document with a letter stays.
    """
    model = language.learn_languages(docs) if "lang" in docs.columns else None
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs.withColumn("row", F.struct("*")).select("row", "text"), model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group, once.

    Documents without an id stay.
    """
    kept = similar.similar_texts(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that earlier documents hold; a document of nothing else goes."""
    found = repeats.remove_repeats(docs)
    place = found.columns.index("text")

    def cut(batches):
        for batch in (b.slice(start, 1000) for b in batches for start in range(0, b.num_rows, 1000)):
            texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
            left = [repeats.kept_bytes(t, s).decode("utf-8", "ignore") if s else t for t, s in zip(texts, spans)]
            yield batch.set_column(place, "text", pa.array(left, pa.string()))

    left = found.mapInArrow(cut, found.schema).where((F.size("spans") == 0) | (F.trim("text") != ""))
    return counted(left.drop("spans")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and tokens in the texts."""
    return counted(secrets.redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all texts into sequences that hold the corpus's mixture of sources.

    Each piece has its tokens and a checksum of them.
    """
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
