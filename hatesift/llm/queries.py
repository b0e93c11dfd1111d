"""The corpus operators applied to the tables of a data folder with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatesift.llm import (
    clustering, conversations, decontamination, licenses, main_text, packing, quality_rules,
    simhash, substring_dedup, token_counts, toxicity, url_filters,
)

HOLD_OUT_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_dir() -> str:
    """Folder of vocabulary files, as named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in each document."""
    return licenses.license_matches(read(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy word-piece count of each document, to plan a training budget."""
    return token_counts.token_counts(read(spark, data_dir, "documents"),
                                     os.path.join(tokenizer_dir(), "byte_bpe_50k.tiktoken"))


def training_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Training texts and toxicity labels, without the documents that are held out for testing."""
    return toxicity.training_examples(docs, labels.filter(~held_out(F.col("doc_id"))))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT_FOLDS == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, training_labels(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    return substring_dedup.repeat_digests(read(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_dir())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of each document."""
    judged = quality_rules.apply_policy(quality_rules.quality_ledger(read(spark, data_dir, "documents")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failures")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and a digest of the items found."""
    hits = decontamination.benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict for each page address."""
    return url_filters.judge_urls(read(spark, data_dir, "pages"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest version of each logged conversation as a training text."""
    return conversations.render_chat(conversations.maximal_conversations(read(spark, data_dir, "conversations")))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids for each embedding."""
    return clustering.cluster_vectors(read(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
