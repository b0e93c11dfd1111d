"""Shared plumbing for the jobs: loading inputs and writing tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hatesift.sources import tables


class Inputs:
    """The tables of a data folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.paths = spark, tables.DataPaths(data_dir)

    @cached_property
    def posts(self) -> DataFrame:
        return tables.read_posts(self.spark, self.paths.posts)

    @cached_property
    def manifest(self) -> DataFrame:
        return tables.read_manifest(self.spark, self.paths.manifest)

    @cached_property
    def split_ids(self) -> DataFrame:
        return tables.read_split_ids(self.spark, self.paths.split_ids)

    @cached_property
    def vote_codes(self) -> DataFrame:
        return tables.read_vote_codes(self.spark, self.paths.vote_codes)

    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.paths.feed)


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The tables of a data folder."""
    return Inputs(spark, data_dir)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet table and return a DataFrame reading it back.

    The default mode refuses to write over an existing path; jobs write into
    fresh run folders. Reading back cuts the lineage: later stages (and retries after a lost
    executor) start from the written files instead of recomputing the plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns) if partition_by else out
