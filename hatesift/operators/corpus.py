"""Analytics over the annotated corpus.

Most reports count *posts*: distinct corpus rows with a non-null id, since
overlapping exports repeat rows exactly. ``distinct`` aggregates partially
before its shuffle, so even a row repeated millions of times costs one row
per map task. Grouped reports rely on the same partial aggregation to
survive skew (a viral image, a bot account, a burst day).
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hatesift.functions.labels import (
    count_of, has_three_valid_votes, majority_category, majority_label, vote_pattern,
)
from hatesift.functions import time as time_fn
from hatesift.functions.text import (
    account_from_url, hashtags, mentions, normalized_text, tokens,
)

# The largest frequent-items sketch that Spark builds.
MAX_SKETCH_ITEMS = 1_000_000


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Each distinct corpus row with a non-null id, once."""
    return posts.filter(F.col("id").isNotNull()).distinct()


def with_label(df: DataFrame) -> DataFrame:
    """Append the binary majority-vote ``label`` column."""
    return df.withColumn("label", majority_label("labels"))


def utc_day(ts: str = "created_at") -> Column:
    """The UTC calendar day of a timestamp column."""
    return time_fn.utc_day(ts)


def code_names(vote_codes: DataFrame) -> Column:
    """A literal code -> name map built from the code table, a dimension that does not grow with the corpus."""
    rows = vote_codes.select("code", "name").collect()
    if not rows:
        return F.create_map().cast("map<bigint,string>")
    codes = F.array(*(F.lit(r["code"]).cast("bigint") for r in rows))
    return F.map_from_arrays(codes, F.array(*(F.lit(r["name"]).cast("string") for r in rows)))


# --- labels -----------------------------------------------------------------

def majority_vote_labels(posts: DataFrame) -> DataFrame:
    """Every corpus row's id, votes and binary label, repeats kept."""
    return posts.select("id", "labels", majority_label("labels").alias("label"))


def majority_category_labels(posts: DataFrame, vote_codes: DataFrame) -> DataFrame:
    """Every corpus row's majority vote code and its name, or null when the votes split."""
    names = code_names(vote_codes)
    category = majority_category("labels")
    return (posts.select("id", category.alias("category"))
            .withColumn("category_name", F.try_element_at(names, F.col("category"))))


def vote_agreement_profile(posts: DataFrame) -> DataFrame:
    """Agreement pattern of three-vote rows, and whether all fall on one side of 0."""
    v = F.col("labels")
    three = v.isNotNull() & (F.size(v) == 3) & (F.size(F.array_compact(v)) == 3)
    zeros = count_of(v, 0)
    return (posts.filter(three)
            .groupBy(vote_pattern("labels").alias("pattern"),
                     ((zeros == 0) | (zeros == 3)).alias("binary_agree"))
            .agg(F.count(F.lit(1)).alias("posts")))


def vote_quality_audit(posts: DataFrame, vote_codes: DataFrame) -> DataFrame:
    """Rows whose votes are malformed or whose vote names disagree with the codes."""
    names = code_names(vote_codes)
    v, s = F.col("labels"), F.col("labels_str")
    mismatch = (s.isNull() | (F.size(s) != F.size(v))
                | F.exists(F.zip_with(v, s, lambda c, n: ~F.try_element_at(names, c).eqNullSafe(n)),
                           lambda bad: bad))
    problem = (F.when(v.isNull(), "null_votes")
               .when(F.size(v) != 3, "wrong_count")
               .when(F.size(F.array_compact(v)) != F.size(v), "null_vote")
               .when((F.array_min(v) < 0) | (F.array_max(v) > 5), "bad_code")
               .when(mismatch, "names_mismatch"))
    return posts.select("id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def vote_category_counts(posts: DataFrame, vote_codes: DataFrame) -> DataFrame:
    """Votes and posts per annotation code; unused codes report 0."""
    per_post = distinct_posts(posts).select(F.explode(F.transform(
        F.array_distinct(F.filter("labels", lambda x: x.isNotNull())),
        lambda c: F.struct(c.alias("code"),
                           F.size(F.filter("labels", lambda x: x == c)).alias("n")))).alias("e"))
    used = per_post.groupBy(F.col("e.code").alias("code")).agg(
        F.sum("e.n").cast("long").alias("votes"), F.count(F.lit(1)).alias("posts"))
    return (vote_codes.select("code", "name").join(used, "code", "left")
            .select("code", "name", F.coalesce("votes", F.lit(0)).alias("votes"),
                    F.coalesce("posts", F.lit(0)).alias("posts")))


def vote_code_cooccurrence(posts: DataFrame, vote_codes: DataFrame) -> DataFrame:
    """Posts in which two different codes were both given, per unordered code pair."""
    names = code_names(vote_codes)
    codes = F.array_sort(F.array_distinct(F.col("labels")))
    pairs = F.filter(
        F.array(*[F.struct(F.get(codes, i).alias("a"), F.get(codes, j).alias("b"))
                  for i, j in ((0, 1), (0, 2), (1, 2))]),
        lambda p: p["b"].isNotNull())
    counted = (distinct_posts(posts).filter(has_three_valid_votes("labels"))
               .select(F.explode(pairs).alias("p"))
               .groupBy(F.col("p.a").alias("code_a"), F.col("p.b").alias("code_b"))
               .agg(F.count(F.lit(1)).alias("posts")))
    return counted.select(
        "code_a", "code_b",
        F.try_element_at(names, F.col("code_a")).alias("name_a"),
        F.try_element_at(names, F.col("code_b")).alias("name_b"), "posts")


def fleiss_kappa(posts: DataFrame, num_codes: int = 6) -> DataFrame:
    """Fleiss' kappa of the three crowd votes, over all codes and over hate/not-hate."""
    rated = posts.filter(has_three_valid_votes("labels"))
    per_code = [count_of(F.col("labels"), k) for k in range(num_codes)]
    agreement = sum(c * c for c in per_code)
    zeros, hate = per_code[0], 3 - per_code[0]
    agg = rated.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((agreement - 3) / 6.0).alias("p_codes"),
        F.sum((zeros * zeros + hate * hate - 3) / 6.0).alias("p_binary"),
        *[F.sum(c).alias(f"c{k}") for k, c in enumerate(per_code)])
    votes = F.col("n") * 3
    pe_codes = sum((F.col(f"c{k}") / votes) ** 2 for k in range(num_codes))
    pe_binary = (F.col("c0") / votes) ** 2 + ((votes - F.col("c0")) / votes) ** 2

    def kappa(p_sum, pe):
        return F.when((F.col("n") > 0) & (pe != 1.0),
                      (p_sum / F.col("n") - pe) / (1.0 - pe))

    return agg.select(F.col("n").alias("posts"),
                      kappa(F.col("p_codes"), pe_codes).alias("kappa_codes"),
                      kappa(F.col("p_binary"), pe_binary).alias("kappa_binary"))


# --- time series ------------------------------------------------------------

def daily_volume_by_label(posts: DataFrame) -> DataFrame:
    """Posts per UTC day of writing and binary label (null label included)."""
    return (with_label(distinct_posts(posts))
            .groupBy(utc_day().alias("day"), "label")
            .agg(F.count(F.lit(1)).alias("posts")))


def weekly_hate_share_trend(posts: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly hate share and its moving share over this and the previous weeks.

    Each week's counts are sent to itself and the following ``weeks - 1``
    weeks and summed per receiving week, which also keeps the week's own
    counts: a distributed moving window with no global sort and no join.
    """
    weekly = (with_label(distinct_posts(posts)).filter(F.col("label").isNotNull())
              .groupBy(time_fn.utc_week_start("created_at").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("posts"), F.sum("label").alias("hate")))
    sent = weekly.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)),
        lambda k: F.struct(F.date_add("week_start", k * 7).alias("week_start"),
                           (k == 0).alias("own"), F.col("posts").alias("posts"),
                           F.col("hate").alias("hate")))).alias("s"))
    own = F.col("s.own")
    received = sent.groupBy(F.col("s.week_start").alias("week_start")).agg(
        F.sum(F.when(own, F.col("s.posts"))).alias("posts"),
        F.sum(F.when(own, F.col("s.hate"))).alias("hate"),
        F.sum("s.posts").alias("window_posts"), F.sum("s.hate").alias("window_hate"))
    return (received.filter(F.col("posts").isNotNull())
            .select("week_start", "posts",
                    (F.col("hate") / F.col("posts")).alias("hate_share"),
                    (F.col("window_hate") / F.col("window_posts")).alias("moving_share")))


def top_per_group(df: DataFrame, group_cols: list, order_cols: list, k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by the given order, ranked 1..k.

    Spark plans a partial per-partition limit before the shuffle for this
    pattern, so a huge group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def top_hashtags_daily(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hashtags in most posts of each UTC day, ranked by posts then tag."""
    tagged = (distinct_posts(posts)
              .select(utc_day().alias("day"),
                      F.explode(F.array_distinct(hashtags("tweet_text"))).alias("hashtag")))
    counts = tagged.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    return (top_per_group(counts, ["day"], [F.desc("posts"), F.asc("hashtag")], k)
            .select("day", F.col("rank").cast("int"), "hashtag", "posts"))


# --- approximate reports ----------------------------------------------------

def approx_distinct_accounts_per_day(posts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct posting accounts per UTC day.

    Repeated rows cannot change a distinct count, so no exact de-duplication
    pass is needed first.
    """
    return (posts.filter(F.col("id").isNotNull())
            .groupBy(utc_day().alias("day"))
            .agg(F.approx_count_distinct(account_from_url("tweet_url"), rsd)
                 .cast("double").alias("accounts")))


def approx_distinct_tokens(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct word tokens per binary label; 0 where no post has any."""
    return (posts.select(majority_label("labels").alias("label"),
                         F.explode_outer(tokens("tweet_text")).alias("token"))
            .groupBy("label")
            .agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens")))


def approx_hashtag_heavy_hitters(posts: DataFrame, support: float = 0.005,
                                 slack: float = 0.0005, max_items: int = MAX_SKETCH_ITEMS) -> DataFrame:
    """Hashtags in more than ``support`` of posts, from a frequent-items sketch.

    One aggregation pass counts posts and feeds every post's distinct tags to
    ``approx_top_k`` (a mergeable frequent-items sketch of bounded size, which
    grows only as far as there are tags). Its error is a few millionths of all
    tags, so it stays below ``slack`` of all posts as long as the average post
    has fewer than about 100 tags. Reporting every tracked tag above
    ``support - slack`` then keeps each true heavy hitter and no tag under
    ``support - 2 * slack``.
    """
    tags = distinct_posts(posts).select(F.array_distinct(hashtags("tweet_text")).alias("tags"))
    per_tag = tags.select(F.posexplode_outer("tags").alias("pos", "hashtag"))
    summary = per_tag.agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_posts"),
        F.expr(f"approx_top_k(hashtag, {max_items}, {max_items}) "
               "FILTER (WHERE hashtag IS NOT NULL)").alias("top"))
    return (summary.select("n_posts", F.explode("top").alias("t"))
            .filter(F.col("t.count") >= (support - slack) * F.col("n_posts"))
            .select(F.col("t.item").alias("hashtag"), F.col("t.count").cast("long").alias("est_posts")))


def text_length_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Posts per label and approximate median, 90th and 99th percentile of their length.

    Length is in Unicode code points; posts without text count as posts but
    have no length, so they do not enter the percentiles.
    """
    lengths = (with_label(distinct_posts(posts))
               .select("label", F.char_length("tweet_text").alias("length")))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("label")
            .agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
            .select("label", "posts", *[F.col("q")[i].cast("long").alias(n)
                                        for i, n in enumerate(("p50", "p90", "p99"))]))


# --- entities: accounts, images, tags ---------------------------------------

def author_label_stats(posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Posts, hate share and first and last post per account with at least ``min_posts`` posts."""
    p = with_label(distinct_posts(posts)).withColumn("account", account_from_url("tweet_url"))
    return (p.filter(F.col("account").isNotNull())
            .groupBy("account")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("label").alias("hate_share"),
                 F.min("created_at").alias("first_post"), F.max("created_at").alias("last_post"))
            .filter(F.col("posts") >= min_posts))


def image_reuse_label_stats(posts: DataFrame, min_posts: int = 50) -> DataFrame:
    """Posts, labelled posts and hate share per image used by at least ``min_posts`` posts."""
    return (with_label(distinct_posts(posts)).filter(F.col("img_url").isNotNull())
            .groupBy("img_url")
            .agg(F.count(F.lit(1)).alias("posts"), F.count("label").alias("labelled"),
                 F.avg("label").alias("hate_share"))
            .filter(F.col("posts") >= min_posts))


def _tag_label_stats(labelled: DataFrame, tag_expr: Column, name: str,
                     min_posts: int) -> DataFrame:
    return (labelled.select("label", F.explode(F.array_distinct(tag_expr)).alias(name))
            .groupBy(name)
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("label").alias("hate_share"))
            .filter(F.col("posts") >= min_posts))


def hashtag_label_stats(posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Posts and hate share per hashtag in at least ``min_posts`` labelled posts."""
    labelled = (posts.filter(F.col("id").isNotNull())
                .select("id", "tweet_text", "labels").distinct()
                .withColumn("label", majority_label("labels"))
                .filter(F.col("label").isNotNull()))
    return _tag_label_stats(labelled, hashtags("tweet_text"), "hashtag", min_posts)


def mention_label_stats(posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Posts and hate share per @mention in at least ``min_posts`` labelled posts."""
    labelled = with_label(distinct_posts(posts)).filter(F.col("label").isNotNull())
    return _tag_label_stats(labelled, mentions("tweet_text"), "mention", min_posts)


def annotator_disagreement_by_account(posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Per account with at least ``min_posts`` three-vote posts: how often annotators split.

    two_one_share and all_different_share are the shares of the account's
    posts (distinct rows with three non-null votes) whose votes were two
    against one or all different.
    """
    v = F.col("labels")
    rated = (distinct_posts(posts)
             .filter(v.isNotNull() & (F.size(v) == 3) & (F.size(F.array_compact(v)) == 3))
             .select(account_from_url("tweet_url").alias("account"),
                     vote_pattern("labels").alias("pattern"))
             .filter(F.col("account").isNotNull()))
    return (rated.groupBy("account").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg((F.col("pattern") == "two_one").cast("double")).alias("two_one_share"),
        F.avg((F.col("pattern") == "all_different").cast("double")).alias("all_different_share"))
        .filter(F.col("posts") >= min_posts))


def duplicate_text_clusters(posts: DataFrame, min_ids: int = 2) -> DataFrame:
    """Normalised texts posted under at least ``min_ids`` different ids.

    Per text: distinct ids, distinct posting accounts, the hate share among its
    labelled posts and whether those labels disagree. Texts are grouped with
    partial aggregation, so a text repeated across a third of the corpus is
    reduced map-side.
    """
    p = (with_label(distinct_posts(posts))
         .select(normalized_text("tweet_text").alias("text"), "id",
                 account_from_url("tweet_url").alias("account"), "label")
         .filter(F.col("text").isNotNull()))
    return (p.groupBy("text").agg(
        F.countDistinct("id").alias("ids"),
        F.countDistinct("account").alias("accounts"),
        F.avg("label").alias("hate_share"),
        (F.min("label") != F.max("label")).alias("labels_disagree"))
        .filter(F.col("ids") >= min_ids))


# --- data quality -----------------------------------------------------------

def duplicate_id_versions(posts: DataFrame) -> DataFrame:
    """Ids on more than one row, with their row count and number of distinct versions."""
    versions = posts.filter(F.col("id").isNotNull()).groupBy(*posts.columns).agg(
        F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("id")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1))


def split_membership_audit(posts: DataFrame, manifest: DataFrame,
                           split_ids: DataFrame) -> DataFrame:
    """Distinct ids per split and issue: double listings, dangling and padded ids, unlisted posts.

    One pass: the split lists, the corpus ids and the manifest are unioned and
    reduced per id to its set of splits and two flags (partial aggregation
    collapses repeated lines map-side); every issue is then a predicate on
    that per-id row, counted per (split, issue).
    """
    nothing = F.lit(None).cast("string")
    sources = (split_ids.select("id", "split", F.lit("list").alias("src"))
               .unionByName(posts.filter(F.col("id").isNotNull())
                            .select("id", nothing.alias("split"), F.lit("post").alias("src")))
               .unionByName(manifest.select("id", nothing.alias("split"),
                                            F.lit("manifest").alias("src"))))
    per_id = sources.groupBy("id").agg(
        F.collect_set("split").alias("splits"),
        F.max(F.col("src") == "post").alias("has_post"),
        F.max(F.col("src") == "manifest").alias("in_manifest"))
    listed = F.size("splits") > 0
    padded = F.col("id").rlike(r"^\s|\s$")

    def issue(name: str, when, split=None):
        return F.when(when, F.struct((split if split is not None else nothing).alias("split"),
                                     F.lit(name).alias("issue")))

    per_split = F.transform("splits", lambda sp: F.array(
        issue("other_split", F.size("splits") > 1, sp),
        issue("no_post", ~F.col("has_post"), sp),
        issue("not_in_manifest", ~F.col("in_manifest"), sp),
        issue("padded", padded, sp)))
    found = F.concat(F.flatten(per_split), F.array(
        issue("in_no_split", F.col("has_post") & ~listed),
        issue("manifest_no_post", F.col("in_manifest") & ~F.col("has_post"))))
    return (per_id.select(F.explode(F.filter(found, lambda x: x.isNotNull())).alias("x"))
            .groupBy(F.col("x.split").alias("split"), F.col("x.issue").alias("issue"))
            .agg(F.count(F.lit(1)).alias("ids")))
