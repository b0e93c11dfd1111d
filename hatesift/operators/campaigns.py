"""Who posts, and who posts the same at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hatesift.functions.text import account_from_url, folded_text
from hatesift.functions.time import utc_day

SPAN = 10 * 60 * 1_000_000     # microseconds
# Posts of the corpus per task that searches for spans; each becomes up to 20 narrow rows there.
POSTS_PER_TASK = 50_000


def daily_account_sketches(posts: DataFrame) -> DataFrame:
    """(day, accounts): per UTC day a sketch of the accounts that posted, a few kilobytes each.

    Sketches of one day can be added in several rows: whoever reads them merges
    them. So a new day, or late posts, need only their own rows.
    """
    return (posts.filter(F.col("id").isNotNull()).groupBy(utc_day("created_at").alias("day"))
            .agg(F.hll_sketch_agg(account_from_url("tweet_url")).alias("accounts")))


def rolling_accounts(sketches: DataFrame, short: int = 7, long: int = 28) -> DataFrame:
    """(day, accounts_7d, accounts_28d) for every day from the first to the last, from daily sketches.

    Each day sends its sketch to the days whose spans it lies in, so there is no
    window over the whole calendar. Estimates are within a few percent.
    """
    reach = sketches.select("accounts", F.posexplode(F.sequence("day", F.date_add("day", long - 1))).alias("age", "day"))
    spans = reach.groupBy("day").agg(
        F.hll_union_agg(F.when(F.col("age") < short, F.col("accounts"))).alias("short"), F.hll_union_agg("accounts").alias("long"))
    days = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(c).cast("double"), F.lit(0.0))
    return days.join(spans, "day", "left").select(
        "day", estimate("short").alias(f"accounts_{short}d"), estimate("long").alias(f"accounts_{long}d"))


def _contents(posts: DataFrame) -> DataFrame:
    """(kind, content, at, account, id): the image and the text of each distinct post by a known account."""
    text = folded_text("tweet_text")
    both = F.array(F.struct(F.lit("image").alias("kind"), F.col("img_url").alias("content")),
                   F.struct(F.lit("text").alias("kind"), F.when(text != "", text).alias("content")))
    return (posts.filter(F.col("id").isNotNull())
            .select("id", account_from_url("tweet_url").alias("account"), F.unix_micros("created_at").alias("at"),
                    F.explode(both).alias("c"))
            .select("c.*", "at", "account", "id").dropna().distinct())


def coordinated_contents(posts: DataFrame, span: int = SPAN) -> DataFrame:
    """Texts and images that several accounts posted within ``span``, with the span of most accounts.

    A span starts with a post. Counting distinct accounts in each span needs no
    pairs of posts: a post is the first of its account in all spans that begin
    after that account's post before it and reach the post itself. These begin
    within one stretch of time, so a running sum over the ends of all stretches
    gives the accounts of every span. Distinct ids are counted the same way.
    Time is cut into slots of one span, and posts are dealt by content and slot, so
    that a content posted all the time is spread over many tasks.
    """
    contents = _contents(posts)
    key = ["kind", "content"]
    several = (contents.groupBy(*key).agg(F.min("account").alias("a"), F.max("account").alias("b"))
               .filter("a < b").select(*key))
    slot_of = F.floor(F.col("at") / span)
    tasks = max(int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-posts.count() // POSTS_PER_TASK))
    placed = (contents.join(several, key, "left_semi")
              .withColumn("slot", F.explode(F.array(slot_of, slot_of - 1)))
              .repartition(tasks, *key, "slot"))  # the join leaves all slots of a content in one task
    earlier = lambda who: F.lag("at").over(Window.partitionBy(*key, "slot", who).orderBy("at"))
    placed = placed.withColumn("of_account", earlier("account")).withColumn("of_id", earlier("id"))

    def change(at, accounts: int = 0, ids: int = 0, start: bool = False):
        return F.struct(at.alias("at"), F.lit(accounts).alias("accounts"), F.lit(ids).alias("posts"), F.lit(start).alias("start"))

    first_slot, last = F.col("slot") * span, F.least(F.col("at"), (F.col("slot") + 1) * span - 1)
    changes = [F.when(slot_of == F.col("slot"), change(F.col("at"), start=True))]
    for before, who in (("of_account", "accounts"), ("of_id", "ids")):
        begin = F.greatest(first_slot, F.col("at") - span, F.col(before) + 1)
        changes += [F.when(begin <= last, change(begin, **{who: 1})), F.when(begin <= last, change(last + 1, **{who: -1}))]
    so_far = (Window.partitionBy(*key, "slot").orderBy("at", "start")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = (placed.select(*key, "slot", F.explode(F.array_compact(F.array(*changes))).alias("c")).select(*key, "slot", "c.*")
             .withColumn("accounts", F.sum("accounts").over(so_far)).withColumn("posts", F.sum("posts").over(so_far))
             .filter("start AND accounts > 1"))
    best = spans.groupBy(*key).agg(F.max(F.struct("accounts", (-F.col("at")).alias("sooner"), "posts")).alias("s"))
    return best.select(*key, F.timestamp_micros(-F.col("s.sooner")).alias("started_at"), "s.accounts", "s.posts")
