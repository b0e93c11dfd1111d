"""Selecting the posts of named splits through the manifest and split lists.

A post belongs to split S when its id equals, exactly (case-sensitive,
untrimmed), a manifest line and a line of S's list. Repeated posts stay
repeated, repeated list lines never multiply posts, a null id never matches,
and a post listed in two splits lands in both.

Both lists grow with the corpus, so they are joined, not collected. The
eligible ids are written once as a table; joining posts with that plain table
lets adaptive execution broadcast it when it is small and split a hot id's
partition when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatesift.functions.labels import majority_label
from hatesift.functions.text import folded_text
from hatesift.operators.components import shared_key_groups
from hatesift.session import new_run_dir


def _split_keys(split_ids: DataFrame, splits=None) -> DataFrame:
    """Distinct (id, split) pairs of the split lists, partitioned by ``id``.

    Grouping by id alone (an id is in at most a few lists) leaves the pairs
    hash-partitioned on the join key, so the joins that follow need no second
    shuffle of the list; repeated lines are reduced map-side first.
    """
    keys = split_ids.select("id", "split")
    if splits is not None:
        keys = keys.filter(F.col("split").isin(list(splits)))
    return (keys.groupBy("id").agg(F.collect_set("split").alias("splits"))
            .select("id", F.explode("splits").alias("split")))


def eligible_split_ids(manifest: DataFrame, split_ids: DataFrame, splits=None) -> DataFrame:
    """Manifest lines whose id is listed in a split: (split, id), manifest repeats kept."""
    return (manifest.select("id")
            .join(_split_keys(split_ids, splits), "id", "inner")
            .select("split", "id"))


def eligible_keys(manifest: DataFrame, split_ids: DataFrame, splits=None) -> DataFrame:
    """Distinct (id, split) pairs whose id is in the manifest and in that split's list.

    Manifest ids are de-duplicated first (map-side), so a line repeated many
    times cannot pile up in one task of the semi-join. The pairs are written to
    a fresh run folder and read back.
    """
    spark = manifest.sparkSession
    path = f"{new_run_dir(spark, 'eligible_keys')}/keys"
    manifest_ids = manifest.select("id").distinct()
    _split_keys(split_ids, splits).join(manifest_ids, "id", "left_semi").write.parquet(path)
    return spark.read.parquet(path)


def select_split_records(posts: DataFrame, manifest: DataFrame, split_ids: DataFrame,
                         split: str = "train") -> DataFrame:
    """The posts of one split, all columns unchanged."""
    ids = eligible_keys(manifest, split_ids, [split]).select("id")
    return posts.join(ids, "id", "left_semi")


def split_records(posts: DataFrame, manifest: DataFrame, split_ids: DataFrame,
                  splits=("train", "val", "test")) -> DataFrame:
    """The posts of several splits, tagged with a ``split`` column."""
    return posts.join(eligible_keys(manifest, split_ids, splits), "id", "inner")


def labelled_split_records(posts: DataFrame, manifest: DataFrame, split_ids: DataFrame,
                           splits=("train", "val", "test")) -> DataFrame:
    """Split posts with the binary majority-vote ``label`` added (null labels kept)."""
    return (split_records(posts, manifest, split_ids, splits)
            .withColumn("label", majority_label("labels")))


def without_leaks(posts: DataFrame, manifest: DataFrame, split_ids: DataFrame,
                  splits=("test", "val", "train")) -> DataFrame:
    """(id, split) for each eligible id of a post, with all ids that share a text in one split.

    Ids are grouped by the normalised texts of all their versions, directly or
    through others. A group goes to the first of ``splits`` that any of its ids
    is eligible in, so nothing leaves the test split.
    """
    place = F.array_position(F.array(*map(F.lit, splits)), F.col("split"))
    listed = (eligible_keys(manifest, split_ids, splits).groupBy("id").agg(F.min(place).alias("place"))
              .join(posts.select("id").distinct(), "id", "left_semi"))
    texts = (posts.select("id", F.md5(folded_text("tweet_text")).alias("key"))
             .join(listed.select("id"), "id", "left_semi"))
    grouped = (listed.join(shared_key_groups(texts), "id", "left")
               .withColumn("member_of", F.coalesce("member_of", "id")))
    best = grouped.groupBy("member_of").agg(F.min("place").alias("place"))
    return grouped.select("id", "member_of").join(best, "member_of").select(
        "id", F.element_at(F.array(*map(F.lit, splits)), F.col("place").cast("int")).alias("split"))
