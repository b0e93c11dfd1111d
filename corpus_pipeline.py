"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatesift.llm import decontamination, packing, queries, simhash, substring_dedup, toxicity
from hatesift.session import new_run_dir

TOXIC_SCORE = 0.5
# A Python worker gets so many documents at a time; Spark's 10,000 can be a large part of an executor's memory.
DOCUMENTS_AT_A_TIME = 500


def in_small_batches(stage):
    """Have a stage hand few documents at a time to Python workers.

    The session keeps the setting, as a stage's rows are computed after it returns.
    """
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_AT_A_TIME))
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    labelled = queries.training_labels(queries.read(spark, data_dir, "documents"), queries.read(spark, data_dir, "labels"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return toxicity.score_toxicity(rows, labelled).filter(F.col("score") < TOXIC_SCORE).select("row.*")


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return simhash.first_of_groups(docs)


@in_small_batches
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one."""
    return substring_dedup.remove_repeats(docs)


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, queries.read(spark, data_dir, "benchmark"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_dir())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs, folder = queries.read(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
