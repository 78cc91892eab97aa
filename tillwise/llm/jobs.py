"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    decontamination, flatgraph, language, lexical, lm, manifest, packing, pages, privacy, simhash, toxicity, vectors)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the other two folds."""
    return language.identify_languages(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of the other two folds."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vectors.nearest_vectors(table(spark, folder, "embeddings"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a neural model and a word-frequency model."""
    return lm.score_texts(table(spark, folder, "documents"))


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data; the key stands for one from a secret store."""
    return privacy.replace_personal_data(table(spark, folder, "documents"), key="documents")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return pages.extract_text(table(spark, folder, "pages"))


def tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document, where a drill took the line breaks out of every second text: only those that had some fail."""
    hit = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    drill = {"text": F.when(hit, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    found = manifest.verify_documents(table(spark, folder, "documents"), drill)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return flatgraph.near_duplicate_vectors(table(spark, folder, "embeddings"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    return lexical.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
