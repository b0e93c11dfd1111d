"""When a hashtag was used far more than usual."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hatesift.functions.text import hashtags
from hatesift.functions.time import utc_day

BURST = "first_day date, last_day date, posts long, weight double"


def daily_hashtags(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((hashtag, day, tagged), (day, posts)): distinct posts per day, in all and per hashtag."""
    rows = posts.filter(F.col("id").isNotNull()).distinct().select(
        utc_day("created_at").alias("day"), F.array_distinct(hashtags("tweet_text")).alias("tags"))
    return (rows.select("day", F.explode("tags").alias("hashtag")).groupBy("hashtag", "day")
            .agg(F.count(F.lit(1)).alias("tagged")), rows.groupBy("day").agg(F.count(F.lit(1)).alias("posts")))


def burst_spans(gains: list[float], costs: list[float], entry: float) -> list[tuple[int, int]]:
    """Disjoint runs of days with the greatest sum of gains less costs, less ``entry`` per run.

    A two-state automaton reads the days: outside a burst nothing counts, inside
    every day does, and entering costs ``entry``. ``costs[i]`` falls due between
    day i - 1 and day i if a burst spans both. Of equal sums the one with fewer
    days is kept. Returns (first, last) positions.
    """
    outside, inside = (0.0, 0, None), None       # (sum, -days, spans as a linked list)
    for i, (gain, gap) in enumerate(zip(gains, costs)):
        begin = (outside[0] - entry + gain, outside[1] - 1, (i, i, outside[2]))
        if inside is not None:
            first, _, before = inside[2]
            stay = (inside[0] + gain - gap, inside[1] - 1, (first, i, before))
            begin = max(begin, stay, key=lambda s: s[:2])
        inside = begin
        outside = max(outside, inside, key=lambda s: s[:2])
    spans, link = [], outside[2]
    while link is not None:
        first, last, link = link
        spans.append((first, last))
    return spans[::-1]


def _bursts(days: pd.Series, tagged: pd.Series, gains: pd.Series, gaps: pd.Series, entry: pd.Series) -> pd.Series:
    """The bursts of each hashtag, from its days with posts in order."""
    found = []
    for day, n, gain, gap, cost in zip(days, tagged, gains, gaps, entry):
        found.append([{"first_day": day[a], "last_day": day[b], "posts": int(sum(n[a:b + 1])),
                       "weight": float(sum(gain[a:b + 1]) - sum(gap[a + 1:b + 1]))}
                      for a, b in burst_spans(list(gain), list(gap), cost)])
    return pd.Series(found, dtype=object)


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """Runs of days in which a hashtag's odds were nearer to twice its usual share than to that share.

    With share p of all posts, a day with d posts, r of them tagged, weighs
    r ln 2 - d ln(1 + p), and a burst must outweigh the logarithm of the number of
    days. Only days with the hashtag are read; the days between two of them cost
    their number of posts. A hashtag has at most one row per day of the calendar,
    so its days fit in one row.
    """
    tags, days = daily_hashtags(posts)
    calendar = days.agg(F.sum("posts").alias("all"), (F.datediff(F.max("day"), F.min("day")) + 1).alias("n")).first()
    if not calendar["all"]:
        return posts.sparkSession.createDataFrame([], f"hashtag string, {BURST}")
    entry = math.log(calendar["n"])
    # a hashtag used too rarely for any burst needs no look at its days
    often = tags.groupBy("hashtag").agg(F.sum("tagged").alias("uses")).filter(F.col("uses") * math.log(2) > entry)
    until = days.withColumn("until", F.sum("posts").over(Window.orderBy("day")))     # one row per day
    share = F.log1p(F.col("uses") / calendar["all"])
    seen = (tags.join(often, "hashtag").join(F.broadcast(until), "day").groupBy("hashtag", share.alias("rate"))
            .agg(F.sort_array(F.collect_list(F.struct("day", "tagged", "posts", "until"))).alias("d")))
    gains = F.transform("d", lambda x: x["tagged"] * math.log(2) - x["posts"] * F.col("rate"))
    gaps = F.transform("d", lambda x, i: F.when(i == 0, 0.0).otherwise(
        (x["until"] - x["posts"] - F.get("d", i - 1)["until"]) * F.col("rate")))
    find = F.pandas_udf(_bursts, f"array<struct<{BURST}>>")
    return (seen.select("hashtag", F.explode(find(F.col("d.day"), F.col("d.tagged"), gains, gaps, F.lit(entry))).alias("b"))
            .select("hashtag", "b.*"))
