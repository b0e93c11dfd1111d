"""Columnar (Parquet) tables of the project, read with declared schemas.

A data folder holds one Parquet table per name: ``tweets`` (the annotated
corpus), ``tweet_feed`` (raw landed JSON Lines), ``manifest`` (eligible ids),
``split_ids`` (train/val/test lists) and ``vote_codes``. Every reader declares
its schema, so a drifted file fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hatesift import schemas


@dataclass(frozen=True)
class DataPaths:
    """Where the tables of one data folder live."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def posts(self) -> str:
        return self.table("tweets")

    @property
    def feed(self) -> str:
        return self.table("tweet_feed")

    @property
    def manifest(self) -> str:
        return self.table("manifest")

    @property
    def split_ids(self) -> str:
        return self.table("split_ids")

    @property
    def vote_codes(self) -> str:
        return self.table("vote_codes")


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The annotated corpus with the declared post schema."""
    return spark.read.schema(schemas.POST_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw landed feed: one row per landed line."""
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Manifest lines: one eligible id per line, verbatim."""
    return spark.read.schema(schemas.ID_LIST_SCHEMA).parquet(path)


def read_split_ids(spark: SparkSession, path: str) -> DataFrame:
    """Split list lines tagged with the split (train, val or test) they came from."""
    return spark.read.schema(schemas.SPLIT_IDS_SCHEMA).parquet(path)


def read_vote_codes(spark: SparkSession, path: str) -> DataFrame:
    """The fixed table of annotation codes and their names."""
    return spark.read.schema(schemas.VOTE_CODES_SCHEMA).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table in any of the folders under ``path``; an empty one if nothing has been written yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
