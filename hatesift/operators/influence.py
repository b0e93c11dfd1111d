"""Standing of accounts in the network of who mentions whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatesift.functions.text import account_from_url, mentions
from hatesift.session import new_run_dir

DAMPING = 0.85
# Rounds end when no score moves by more than this share of itself. What later
# rounds could still add is a small multiple of it.
TOLERANCE = 1e-5


def mention_links(posts: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs of lower-cased accounts where a post of one mentions the other."""
    return (posts.filter(F.col("id").isNotNull())
            .select(F.lower(account_from_url("tweet_url")).alias("source"), F.explode(mentions("tweet_text")).alias("target"))
            .filter("source != target").distinct())


def influence_scores(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(account, mentioned_by, score) for every account of distinct ``links`` (source, target).

    A score is the chance that a reader is at the account, who follows a random
    mention of the account read last, or turns to any account with chance
    1 - ``damping``, and always where it mentions nobody. Scores start equal and
    are passed on in rounds. Each round is written, so a lost executor repeats
    one round. An account that very many mention receives one partial sum per task.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "influence")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = kept(links, "links")
    sides = links.select(F.col("source").alias("account"), F.lit(1).alias("out"), F.lit(0).alias("in")).unionByName(
        links.select(F.col("target").alias("account"), F.lit(0).alias("out"), F.lit(1).alias("in")))
    accounts = kept(sides.groupBy("account").agg(F.sum("out").alias("links"), F.sum("in").alias("mentioned_by")), "accounts")
    n = accounts.count()
    scores, number, moved = accounts.withColumn("score", F.lit(1.0 / max(1, n))), 0, 1.0
    idle = accounts.filter("links = 0").count() / max(1, n)     # chance to be where nobody is mentioned
    while n and moved > tolerance:
        shares = scores.filter("links > 0").select(F.col("account").alias("source"), (F.col("score") / F.col("links")).alias("share"))
        received = links.join(shares, "source").groupBy(F.col("target").alias("account")).agg(F.sum("share").alias("received"))
        new = (1 - damping + damping * idle) / n + damping * F.coalesce("received", F.lit(0.0))
        scores = kept(scores.join(received, "account", "left").select(
            "account", "links", "mentioned_by", new.alias("score"), F.col("score").alias("before")), f"round-{number}")
        moved, idle = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")),
                                 F.coalesce(F.sum(F.when(F.col("links") == 0, F.col("score"))), F.lit(0.0))).first()
        number += 1
    return scores.select("account", "mentioned_by", "score")
