"""Corpus jobs: each reads the tables of a folder and applies one operator to all of their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm import benchmark_overlap, language, main_text, packing, passages, quality_gate, quality_model, repeated_bytes, simhash, token_alignment, toxicity, url_filter
from shiftlens.llm.frames import crc_fold, stored, table


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    statistics = quality_model.text_statistics(F.col("text"))
    counted = stored(table(spark, folder, "documents").select("doc_id", *(c.alias(n) for n, c in statistics.items())))
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(crc_fold(F.col("doc_id"), 5) != 0)
    model = quality_model.fit_quality(counted.join(labels, "doc_id"))
    return counted.select("doc_id", (crc_fold(F.col("doc_id"), 5) == 0).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_pages(table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return benchmark_overlap.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters that are not held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(documents.where(crc_fold(F.col("doc_id"), 4) != 2))
    return documents.select(
        "doc_id", (crc_fold(F.col("doc_id"), 4) == 2).alias("held_out"), language.predict_language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(crc_fold(F.col("doc_id"), 5) != 0)
    model = toxicity.fit_toxicity(documents, labels)
    return documents.select(
        "doc_id", (crc_fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity.score_toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.repeated_passages(table(spark, folder, "documents")).drop("text_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary_file())


def gated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether the certified rules keep it."""
    return quality_gate.gate_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document occur earlier in the corpus, and a digest of those that stay."""
    cut = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level vocabulary and a piece model cut every document, with a digest of the groups of tokens."""
    piece_model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = token_alignment.align_documents(table(spark, folder, "documents"), vocabulary_file(), piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return token_alignment.rate_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"))).drop("block")
