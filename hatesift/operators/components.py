"""Groups of ids that share keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatesift.session import new_run_dir


def shared_key_groups(members: DataFrame) -> DataFrame:
    """(id, member_of) for each id of ``members`` (id, key) that shares a key; ``member_of`` is the group's smallest id.

    Every id starts as a group of its own. In each round the keys learn the
    smallest group among their ids, the ids the smallest among their keys, and
    each group is replaced by the group of the id it is named after, which
    shortens long chains quickly. A key with very many ids costs one row per id,
    never a pair. Each round is written, so a lost executor repeats one round.
    """
    spark, folder = members.sparkSession, new_run_dir(members.sparkSession, "groups")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = members.select("id", "key").dropna().distinct()
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("ids")).filter("ids > 1").select("key")
    links = kept(members.join(shared, "key", "left_semi"), "links")
    groups, number = links.select("id", F.col("id").alias("member_of")).distinct(), 0
    while True:
        keys = links.join(groups, "id").groupBy("key").agg(F.min("member_of").alias("member_of"))
        near = kept(links.join(keys, "key").groupBy("id").agg(F.min("member_of").alias("member_of")), f"near-{number}")
        named = near.select(F.col("id").alias("member_of"), F.col("member_of").alias("further"))
        new = kept(near.join(named, "member_of", "left").select("id", F.least("member_of", "further").alias("member_of")),
                   f"round-{number}")
        if new.join(groups, ["id", "member_of"], "left_anti").isEmpty():
            return new
        groups, number = new, number + 1
