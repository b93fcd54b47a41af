"""The text and vector operators applied to whole tables, with the parameters used in production."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (byte_pairs, html_text, language_id, lexical_search, near_duplicates, packing, piece_counts,
                            quality_model, quality_rules, repeats, vector_duplicates)
from candlewick.llm.packing import tokenizer_path
from candlewick.llm.tables import read_text_table


def _fold(folds: int):
    """A row's fold by its id, to hold rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_text_table(spark, data_dir, "documents"), ["doc_id"])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of what they decode to."""
    ranks = Path(tokenizer_path("byte_bpe_multi_50k.tiktoken")).read_bytes()
    return byte_pairs.encode_digests(read_text_table(spark, data_dir, "documents"), ranks)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into pieces and packed into sequences of at most 1024 tokens."""
    vocabulary = Path(tokenizer_path("byte_bpe_50k.json")).read_bytes()
    return packing.pack(read_text_table(spark, data_dir, "documents"), vocabulary)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out of training to measure it."""
    docs = read_text_table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    trees = language_id.fit_languages(docs.where("NOT held_out"))
    return language_id.predict_languages(docs.select("doc_id", "held_out", "text"), trees).drop("text")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: at least 85 % of their three-word shingles in common."""
    return near_duplicates.near_duplicates(read_text_table(spark, data_dir, "documents"), size=3, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is part of a 200-byte string found elsewhere, and what remains."""
    return repeats.removal_report(read_text_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_text_table(spark, data_dir, "pages")
    return html_text.extract_text(pages, html_text.fit_weights(pages)).drop("html")


def counted_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words and greedy word pieces."""
    pieces = Path(tokenizer_path("word_bpe_49k.json")).read_bytes()
    return piece_counts.count_pieces(read_text_table(spark, data_dir, "documents"), pieces)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links to vectors of its label at a cosine of 0.93 or more, and its group."""
    return vector_duplicates.vector_duplicates(read_text_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out of training to measure it."""
    docs = read_text_table(spark, data_dir, "documents")
    labels = read_text_table(spark, data_dir, "labels")
    scored = quality_model.score_quality(docs.select("doc_id", "text"),
                                         quality_model.fit_quality(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by the words they hold."""
    return lexical_search.rank_documents(read_text_table(spark, data_dir, "benchmark"),
                                         read_text_table(spark, data_dir, "documents"))
