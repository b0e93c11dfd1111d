"""A folder of fitted models, one of which is published for scoring jobs.

Layout: ``versions/<name>`` holds saved pipelines, and each publication adds
``published/<number>`` with the name of the version it publishes. The highest
number counts, so a reader sees either the old or the new model, and two
publications at once cannot both succeed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatesift.sources.tables import read_if_written

POINTER = "number long, version string"


def save_version(model: PipelineModel, store: str, version: str) -> None:
    """Save a fitted pipeline; an existing version is never overwritten."""
    model.write().save(f"{store}/versions/{version}")


def publications(spark: SparkSession, store: str) -> DataFrame:
    """All publications so far (number, version); none for a new store."""
    return read_if_written(spark, f"{store}/published", POINTER)


def published_version(spark: SparkSession, store: str) -> str | None:
    """Name of the published version, or None."""
    return publications(spark, store).agg(F.max_by("version", "number")).first()[0]


def publish(spark: SparkSession, store: str, version: str) -> None:
    """Make a saved version the one that scoring jobs load."""
    number = (publications(spark, store).agg(F.max("number")).first()[0] or 0) + 1
    (spark.createDataFrame([(number, version)], POINTER).coalesce(1)
     .write.mode("errorifexists").parquet(f"{store}/published/{number}"))


def load_published(spark: SparkSession, store: str) -> PipelineModel:
    """The published model."""
    version = published_version(spark, store)
    if version is None:
        raise ValueError(f"no model has been published in {store}")
    return PipelineModel.load(f"{store}/versions/{version}")
