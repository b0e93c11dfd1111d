"""Accounts whose hate posts pile up: three or more in a row, each within days of the one before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hatesift.functions.labels import majority_label
from hatesift.functions.text import account_from_url
from hatesift.operators.feed import ARRIVAL_ORDER

DAY = 86_400_000_000        # in microseconds, like all times here
GAP = 7 * DAY               # the longest time between neighbours in a pile-up
LATEST = 31 * DAY           # posts that arrive later than this after they were written don't count
POSTS = 3                   # the fewest posts of a pile-up


def account_posts(records: DataFrame) -> DataFrame:
    """Valid feed records that can count: their account, when they were written (``at``) and if they are hate."""
    at = F.unix_micros("created_at")
    return (records.filter(F.unix_micros("arrived_at") - at <= LATEST)
            .select(*ARRIVAL_ORDER, "id", at.alias("at"), account_from_url("tweet_url").alias("account"),
                    (majority_label("labels") == 1).alias("hate"))
            .filter(F.col("account").isNotNull()))


def pile_ups(posts: DataFrame) -> DataFrame:
    """(account, first_post, last_post, posts, alerted_at) for each pile-up among ``account_posts``.

    Of posts with equal id and time of writing the first to arrive counts.
    ``alerted_at`` is when three posts that pile up had first arrived. Posts of
    an account within one stretch of ``GAP`` always belong together, so an
    account is reduced to one row per stretch before its rows are put in order.
    Of each stretch only the first three arrivals can bring an alert forward.
    """
    first = F.min_by(F.struct("account", "hate", "arrived_at"), F.struct(*ARRIVAL_ORDER))
    hate = (posts.groupBy("id", "at").agg(first.alias("post")).filter("post.hate")
            .select("id", "at", "post.account", "post.arrived_at", (F.col("at") - F.pmod("at", F.lit(GAP))).alias("stretch")))

    arrival = Window.partitionBy("account", "stretch").orderBy("arrived_at", "at", "id")
    early = hate.withColumn("arrival", F.row_number().over(arrival)).filter(F.col("arrival") <= POSTS)
    written = Window.partitionBy("account").orderBy("at", "id")

    def nearest(step) -> Column:
        """The first arrival among the posts on one side that are near enough; at most five can be."""
        return F.array_min(F.array(*(F.when(F.abs(step("at", i).over(written) - F.col("at")) <= GAP,
                                            step("arrived_at", i).over(written)) for i in range(1, 2 * POSTS))))

    alerts = (early.select("account", "stretch", "arrived_at", nearest(F.lag).alias("before"), nearest(F.lead).alias("after"))
              .dropna().groupBy("account", "stretch")
              .agg(F.min(F.greatest("before", "arrived_at", "after")).alias("alerted_at")))

    stretches = hate.groupBy("account", "stretch").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("posts"))
    order = Window.partitionBy("account").orderBy("stretch")
    apart = F.coalesce(F.col("first") - F.lag("last").over(order) > GAP, F.lit(True))
    return (stretches.join(alerts, ["account", "stretch"], "left").withColumn("apart", apart.cast("int"))
            .withColumn("number", F.sum("apart").over(order)).groupBy("account", "number")
            .agg(F.timestamp_micros(F.min("first")).alias("first_post"), F.timestamp_micros(F.max("last")).alias("last_post"),
                 F.sum("posts").alias("posts"), F.min("alerted_at").alias("alerted_at"))
            .filter(F.col("posts") >= POSTS).drop("number"))
