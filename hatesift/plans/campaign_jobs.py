"""Jobs on accounts and campaigns, and the split lists that copied texts would leak through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatesift.operators import bursts, campaigns
from hatesift.operators.influence import influence_scores, mention_links
from hatesift.operators.splits import without_leaks
from hatesift.plans.common import load_inputs, write_table
from hatesift.session import new_run_dir
from hatesift.sources.files import SPLIT_NAMES


def leakage_free_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lists in which no id and no copied text stands twice, also written as one id file per split."""
    src, run_dir = load_inputs(spark, data_dir), new_run_dir(spark, "leakage_free_splits")
    lists = write_table(without_leaks(src.posts, src.manifest, src.split_ids), f"{run_dir}/ids")
    for split in SPLIT_NAMES:
        lists.filter(F.col("split") == split).select("id").write.text(f"{run_dir}/splits/{split}.txt")
    return lists


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts active in the 7 and 28 days up to each day, estimated from stored daily summaries."""
    posts = load_inputs(spark, data_dir).posts
    path = f"{new_run_dir(spark, 'active_accounts')}/days"
    return campaigns.rolling_accounts(write_table(campaigns.daily_account_sketches(posts), path))


def coordinated_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts and images that several accounts posted within ten minutes, each with its busiest ten minutes."""
    return campaigns.coordinated_contents(load_inputs(spark, data_dir).posts)


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag was suddenly used far more than usual, allowing for busy days."""
    return bursts.hashtag_bursts(load_inputs(spark, data_dir).posts)


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by their standing in the network of who mentions whom."""
    return influence_scores(mention_links(load_inputs(spark, data_dir).posts))
