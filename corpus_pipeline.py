"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and
the folder of landed tables. All but the last return documents with the columns
they came with, whatever these are called; only ``lang``, ``text`` and ``n_chars`` may get new values.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import language_id, near_duplicates, packing, quality_rules, repeats
from candlewick.llm.tables import read_text_table, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and set ``lang`` to the recognised one.

    Where no document names a language to learn from, only texts without a letter are dropped and ``lang`` stays.
    """
    trees = language_id.fit_languages(docs.where(F.col("lang") != language_id.UNKNOWN))
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = language_id.predict_languages(whole, trees).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("document")[c].alias(c)
                          for c in docs.columns])


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere; documents stay, if need be with an empty text."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return packing.pack(docs, Path(packing.tokenizer_path("byte_bpe_50k.json")).read_bytes())


STAGES = [
    ("quality_rules", quality),
    ("language_id", language),
    ("near_duplicates", near_copies),
    ("repeated_passages", repeated_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in turn over the whole table ``documents``, each one's result written before the next reads it."""
    docs = read_text_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
