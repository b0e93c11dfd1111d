"""Reports over the corpus, its labels, its texts and its id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatesift.functions.text import account_from_url, normalized_text, tokens
from hatesift.operators import corpus, reliability
from hatesift.operators import features as fx
from hatesift.operators.copies import numbered_copies
from hatesift.operators.splits import (
    eligible_split_ids as _eligible_split_ids, labelled_split_records,
    select_split_records as _select_split_records,
)
from hatesift.plans.common import load_inputs, write_table
from hatesift.session import new_run_dir
from hatesift.sources.files import read_id_lists as _read_id_lists


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_inputs(spark, data_dir).posts


# --- lists and splits -------------------------------------------------------

def read_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest and split lists as one table tagged by list, lines verbatim."""
    src = load_inputs(spark, data_dir)
    return _read_id_lists(src.manifest, src.split_ids)


def eligible_split_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest lines listed in each split, manifest repeats kept."""
    src = load_inputs(spark, data_dir)
    return _eligible_split_ids(src.manifest, src.split_ids, ["train", "val", "test"])


def select_split_records(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Corpus rows of one split (train by default), all columns unchanged."""
    src = load_inputs(spark, data_dir)
    return _select_split_records(src.posts, src.manifest, src.split_ids, split)


def repartition_corpus_by_cores(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """The corpus spread round-robin over ``factor`` x cores partitions (no key, so no hot partition)."""
    cores = spark.sparkContext.defaultParallelism
    return _posts(spark, data_dir).repartition(factor * cores)


def label_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible posts per split and binary label (null label included)."""
    src = load_inputs(spark, data_dir)
    return (labelled_split_records(src.posts, src.manifest, src.split_ids)
            .groupBy("split", "label").agg(F.count(F.lit(1)).alias("posts")))


def split_membership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per split and list problem: double listings, dangling, padded, unlisted."""
    src = load_inputs(spark, data_dir)
    return corpus.split_membership_audit(src.posts, src.manifest, src.split_ids)


def annotator_disagreement_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account with at least 20 three-vote posts: shares of two-to-one and split votes."""
    return corpus.annotator_disagreement_by_account(_posts(spark, data_dir))


def duplicate_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts shared by several post ids, with accounts, hate share and label disagreement."""
    return corpus.duplicate_text_clusters(_posts(spark, data_dir))


def cross_split_text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts found in both eligible train rows and eligible test rows."""
    src = load_inputs(spark, data_dir)
    rows = labelled_split_records(src.posts, src.manifest, src.split_ids, ["train", "test"])
    return (rows.select("split", normalized_text("tweet_text").alias("text"))
            .filter(F.col("text").isNotNull())
            .groupBy("text").agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                 F.count_if(F.col("split") == "test").alias("test_rows"))
            .filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0)))


def split_leakage_by_account(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Per account with at least ``min_posts`` eligible test posts: how many reuse a training text.

    A test post leaks when its normalised text also occurs among the eligible
    training posts. Test posts are counted per account and text before the
    join, so a text that one account repeats is a single row there.
    """
    src = load_inputs(spark, data_dir)
    rows = labelled_split_records(src.posts, src.manifest, src.split_ids, ["train", "test"])
    text = normalized_text("tweet_text")
    train_texts = (rows.filter(F.col("split") == "train").select(text.alias("text"))
                   .filter(F.col("text").isNotNull()).distinct())
    train_texts = write_table(train_texts, f"{new_run_dir(spark, 'split_leakage')}/train_texts")
    test = rows.filter(F.col("split") == "test").select(
        account_from_url("tweet_url").alias("account"), text.alias("text"))
    counted = (test.filter(F.col("account").isNotNull()).groupBy("account", "text")
               .agg(F.count(F.lit(1)).alias("test_posts")))
    none = F.lit(0).cast("long")
    leaked = counted.join(train_texts, "text", "left_semi").select(
        "account", none.alias("test_posts"), F.col("test_posts").alias("leaked"))
    return (counted.select("account", "test_posts", none.alias("leaked")).unionByName(leaked)
            .groupBy("account").agg(F.sum("test_posts").alias("test_posts"), F.sum("leaked").alias("leaked"))
        .filter(F.col("test_posts") >= min_posts)
        .withColumn("leaked_share", F.col("leaked") / F.col("test_posts")))


# --- labels and votes ---------------------------------------------------------

def majority_vote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row's id, votes and binary majority label."""
    return corpus.majority_vote_labels(_posts(spark, data_dir))


def vote_reliability_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's probability of hate, with votes weighed by how reliably annotators recognise each category."""
    return reliability.hate_probabilities(_posts(spark, data_dir))


def majority_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row's majority vote code and its name."""
    src = load_inputs(spark, data_dir)
    return corpus.majority_category_labels(src.posts, src.vote_codes)


def vote_agreement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-vote rows by agreement pattern and whether all votes agree on hate."""
    return corpus.vote_agreement_profile(_posts(spark, data_dir))


def fleiss_kappa_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleiss' kappa of the crowd votes over the six codes and over hate / not hate."""
    return corpus.fleiss_kappa(_posts(spark, data_dir))


def vote_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with malformed votes or mismatched vote names, also written as a quarantine table."""
    from hatesift.plans.common import write_table
    from hatesift.session import new_run_dir

    src = load_inputs(spark, data_dir)
    return write_table(corpus.vote_quality_audit(src.posts, src.vote_codes),
                       f"{new_run_dir(spark, 'vote_quality')}/quarantine")


def vote_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes and posts per annotation code, unused codes reported as 0."""
    src = load_inputs(spark, data_dir)
    return corpus.vote_category_counts(src.posts, src.vote_codes)


def vote_code_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per unordered pair of different codes given together."""
    src = load_inputs(spark, data_dir)
    return corpus.vote_code_cooccurrence(src.posts, src.vote_codes)


def duplicate_id_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids with their row count and number of distinct versions."""
    return corpus.duplicate_id_versions(_posts(spark, data_dir))


# --- time series and entities ---------------------------------------------------

def daily_volume_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day and binary label."""
    return corpus.daily_volume_by_label(_posts(spark, data_dir))


def weekly_hate_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hate share and its four-week moving share."""
    return corpus.weekly_hate_share_trend(_posts(spark, data_dir))


def top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hashtags in most posts of each UTC day."""
    return corpus.top_hashtags_daily(_posts(spark, data_dir))


def author_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account with at least 20 posts: posts, hate share, first and last post."""
    return corpus.author_label_stats(_posts(spark, data_dir))


def image_reuse_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image used by at least 50 posts: posts, labelled posts and hate share."""
    return corpus.image_reuse_label_stats(_posts(spark, data_dir))


def hashtag_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag in at least 20 labelled posts: posts and hate share."""
    return corpus.hashtag_label_stats(_posts(spark, data_dir))


def mention_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per @mention in at least 20 labelled posts: posts and hate share."""
    return corpus.mention_label_stats(_posts(spark, data_dir))


def approx_distinct_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posting accounts per UTC day (HyperLogLog++)."""
    return corpus.approx_distinct_accounts_per_day(_posts(spark, data_dir))


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size per binary label (HyperLogLog++)."""
    return corpus.approx_distinct_tokens(_posts(spark, data_dir))


def approx_hashtag_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags in more than 0.5% of posts, from a bounded frequent-items sketch."""
    return corpus.approx_hashtag_heavy_hitters(_posts(spark, data_dir))


def text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length per label."""
    return corpus.text_length_quantiles(_posts(spark, data_dir))


def stratified_sample_by_label(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                               seed: int = 7) -> DataFrame:
    """Each labelled row kept independently with the same probability in every class.

    The coin is a hash of the seed, the row's content and the copy's number, so
    the same rows and seed give the same sample, however they are stored.
    """
    labelled = numbered_copies(corpus.with_label(_posts(spark, data_dir))
                               .filter(F.col("label").isNotNull())
                               .select("id", "tweet_text", "labels", "label"))
    coin = (F.pmod(F.xxhash64(F.lit(seed), *labelled.columns), F.lit(1 << 30)) / float(1 << 30))
    return labelled.filter(coin < fraction).select("id", "tweet_text", "labels", "label")


# --- tokens -------------------------------------------------------------------

def tokenize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row's id and lower-cased word tokens."""
    return _posts(spark, data_dir).select("id", tokens("tweet_text").alias("tokens"))


def _training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_inputs(spark, data_dir)
    return (labelled_split_records(src.posts, src.manifest, src.split_ids, ["train"])
            .filter(F.col("label").isNotNull())
            .select("label", tokens("tweet_text").alias("tokens")))


def _token_docs(rows: DataFrame) -> DataFrame:
    """Per (token, label): rows containing the token and its total occurrences.

    Distinct tokens of a row count as documents, all of them as occurrences.
    """
    seen = rows.select("label", F.explode(F.array_distinct("tokens")).alias("token"),
                       F.lit(1).alias("docs"), F.lit(0).alias("occurrences"))
    used = rows.select("label", F.explode("tokens").alias("token"),
                       F.lit(0).alias("docs"), F.lit(1).alias("occurrences"))
    return seen.unionByName(used).groupBy("token", "label").agg(
        F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences"))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token and label: training posts containing it and its occurrences."""
    return _token_docs(_training_tokens(spark, data_dir))


def top_terms_per_label(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty tokens in most training posts of each label."""
    docs = _token_docs(_training_tokens(spark, data_dir))
    return (corpus.top_per_group(docs, ["label"], [F.desc("docs"), F.asc("token")], k)
            .select("label", F.col("rank").cast("int"), "token", "docs"))


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words per hash bucket over the whole corpus, with the most frequent one."""
    occurrences = (_posts(spark, data_dir)
                   .select(F.explode(tokens("tweet_text")).alias("token"))
                   .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    bucketed = fx.token_bucket(occurrences, "token", "bucket")
    return (bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.sum("n").alias("occurrences"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("token")))["token"].alias("top_token")))


# --- the results stated in SQL (DuckDB) -----------------------------------------
# Each constant states, independently of the Spark code above, what the report
# of the same name returns, over views named after the tables.

_LABEL = ("CASE WHEN labels IS NULL THEN NULL "
          "WHEN len(list_filter(labels, lambda x: x = 0)) >= 2 THEN 0 ELSE 1 END")
_POSTS = "(SELECT DISTINCT * FROM tweets WHERE id IS NOT NULL)"
_TOKENS = "regexp_extract_all(lower(coalesce(tweet_text, '')), '[a-z0-9_]+')"
_ELIGIBLE = """(SELECT t.*, k.split, {label} AS label FROM tweets t JOIN
  (SELECT DISTINCT s.id, s.split FROM split_ids s WHERE s.id IN (SELECT id FROM manifest)) k
  ON t.id = k.id)""".format(label=_LABEL.replace("labels", "t.labels"))


def _tags_sql(marker: str) -> str:
    return (f"list_distinct(list_transform(regexp_extract_all(coalesce(tweet_text, ''), "
            f"'{marker}([A-Za-z0-9_]+)', 1), lambda t: lower(t)))")


READ_ID_LISTS_SQL = """
SELECT 'manifest' AS list, id FROM manifest
UNION ALL SELECT split AS list, id FROM split_ids"""

ELIGIBLE_SPLIT_IDS_SQL = """
SELECT k.split, m.id FROM manifest m
JOIN (SELECT DISTINCT id, split FROM split_ids) k ON m.id = k.id"""

SELECT_SPLIT_RECORDS_SQL = f"""
SELECT id, img_url, labels, tweet_url, tweet_text, labels_str, created_at
FROM {_ELIGIBLE} WHERE split = 'train'"""

PREPARE_LABELLED_SPLITS_SQL = f"""
SELECT split, id, tweet_text, labels, label FROM {_ELIGIBLE}"""

MAJORITY_VOTE_LABELS_SQL = f"SELECT id, labels, {_LABEL} AS label FROM tweets"

MAJORITY_CATEGORY_LABELS_SQL = """
WITH c AS (
  SELECT id, (SELECT min(v) FROM (SELECT unnest(labels) AS v) u
              WHERE v IS NOT NULL
                AND len(list_filter(labels, lambda x: x = v)) >= 2) AS category
  FROM tweets)
SELECT c.id, c.category, v.name AS category_name
FROM c LEFT JOIN vote_codes v ON v.code = c.category"""

LABEL_BALANCE_BY_SPLIT_SQL = f"""
SELECT split, label, count(*) AS posts FROM {_ELIGIBLE} GROUP BY split, label"""

SPLIT_MEMBERSHIP_AUDIT_SQL = """
WITH listed AS (SELECT DISTINCT split, id FROM split_ids),
     post_ids AS (SELECT DISTINCT id FROM tweets WHERE id IS NOT NULL),
     issues AS (
  SELECT split, 'other_split' AS issue, id FROM listed l
   WHERE (SELECT count(*) FROM listed o WHERE o.id = l.id) > 1
  UNION ALL SELECT split, 'no_post', id FROM listed WHERE id NOT IN (SELECT id FROM post_ids)
  UNION ALL SELECT split, 'not_in_manifest', id FROM listed
   WHERE id NOT IN (SELECT id FROM manifest)
  UNION ALL SELECT split, 'padded', id FROM listed WHERE regexp_matches(id, '^\\s|\\s$')
  UNION ALL SELECT NULL, 'in_no_split', id FROM post_ids
   WHERE id NOT IN (SELECT id FROM split_ids)
  UNION ALL SELECT DISTINCT NULL, 'manifest_no_post', id FROM manifest
   WHERE id NOT IN (SELECT id FROM post_ids))
SELECT split, issue, count(DISTINCT id) AS ids FROM issues GROUP BY split, issue"""

CROSS_SPLIT_TEXT_LEAKAGE_SQL = f"""
WITH n AS (
  SELECT split, trim(regexp_replace(lower(tweet_text), '\\s+', ' ', 'g')) AS text
  FROM {_ELIGIBLE} WHERE tweet_text IS NOT NULL AND split IN ('train', 'test'))
SELECT text, count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows
FROM n GROUP BY text
HAVING count(*) FILTER (WHERE split = 'train') > 0
   AND count(*) FILTER (WHERE split = 'test') > 0"""

VOTE_AGREEMENT_PROFILE_SQL = """
WITH r AS (SELECT labels FROM tweets
           WHERE len(labels) = 3 AND len(list_filter(labels, lambda x: x IS NULL)) = 0)
SELECT CASE len(list_distinct(labels)) WHEN 1 THEN 'unanimous' WHEN 2 THEN 'two_one'
            ELSE 'all_different' END AS pattern,
       len(list_filter(labels, lambda x: x = 0)) IN (0, 3) AS binary_agree,
       count(*) AS posts
FROM r GROUP BY ALL"""

FLEISS_KAPPA_VOTES_SQL = """
WITH r AS (
  SELECT len(list_filter(labels, lambda x: x = 0)) AS c0,
         len(list_filter(labels, lambda x: x = 1)) AS c1,
         len(list_filter(labels, lambda x: x = 2)) AS c2,
         len(list_filter(labels, lambda x: x = 3)) AS c3,
         len(list_filter(labels, lambda x: x = 4)) AS c4,
         len(list_filter(labels, lambda x: x = 5)) AS c5
  FROM tweets
  WHERE len(labels) = 3
    AND len(list_filter(labels, lambda x: x IS NULL OR x < 0 OR x > 5)) = 0),
a AS (
  SELECT count(*) AS n,
         sum((c0*c0 + c1*c1 + c2*c2 + c3*c3 + c4*c4 + c5*c5 - 3) / 6.0) AS p_codes,
         sum((c0*c0 + (3 - c0) * (3 - c0) - 3) / 6.0) AS p_bin,
         sum(c0) AS t0, sum(c1) AS t1, sum(c2) AS t2, sum(c3) AS t3, sum(c4) AS t4,
         sum(c5) AS t5
  FROM r),
e AS (
  SELECT n, p_codes, p_bin,
         ((t0 / (3.0 * n)) ^ 2 + (t1 / (3.0 * n)) ^ 2 + (t2 / (3.0 * n)) ^ 2
          + (t3 / (3.0 * n)) ^ 2 + (t4 / (3.0 * n)) ^ 2 + (t5 / (3.0 * n)) ^ 2) AS pe_codes,
         (t0 / (3.0 * n)) ^ 2 + (1 - t0 / (3.0 * n)) ^ 2 AS pe_bin
  FROM a)
SELECT n AS posts,
       CASE WHEN n > 0 AND pe_codes <> 1 THEN (p_codes / n - pe_codes) / (1 - pe_codes) END
         AS kappa_codes,
       CASE WHEN n > 0 AND pe_bin <> 1 THEN (p_bin / n - pe_bin) / (1 - pe_bin) END
         AS kappa_binary
FROM e"""

VOTE_QUALITY_AUDIT_SQL = """
WITH names AS (SELECT map_from_entries(list({'k': code, 'v': name})) AS m FROM vote_codes)
SELECT id, CASE
  WHEN labels IS NULL THEN 'null_votes'
  WHEN len(labels) <> 3 THEN 'wrong_count'
  WHEN len(list_filter(labels, lambda x: x IS NULL)) > 0 THEN 'null_vote'
  WHEN len(list_filter(labels, lambda x: x < 0 OR x > 5)) > 0 THEN 'bad_code'
  WHEN labels_str IS NULL OR len(labels_str) <> len(labels)
    OR len(list_filter(range(1, 4), lambda i: labels_str[i] IS DISTINCT FROM m[labels[i]])) > 0
    THEN 'names_mismatch' END AS problem
FROM tweets, names
WHERE problem IS NOT NULL"""

VOTE_CATEGORY_COUNTS_SQL = f"""
WITH v AS (SELECT unnest(labels) AS code, id, tweet_text, labels, created_at,
                  img_url, tweet_url, labels_str FROM {_POSTS}),
u AS (SELECT code, count(*) AS votes,
             count(DISTINCT (id, tweet_text, labels, created_at, img_url, tweet_url,
                             labels_str)) AS posts
      FROM v WHERE code IS NOT NULL GROUP BY code)
SELECT c.code, c.name, coalesce(u.votes, 0) AS votes, coalesce(u.posts, 0) AS posts
FROM vote_codes c LEFT JOIN u ON u.code = c.code"""

VOTE_CODE_COOCCURRENCE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS pid, list_distinct(labels) AS codes FROM {_POSTS}
           WHERE len(labels) = 3
             AND len(list_filter(labels, lambda x: x IS NULL OR x < 0 OR x > 5)) = 0),
c AS (SELECT pid, unnest(codes) AS code FROM p)
SELECT a.code AS code_a, b.code AS code_b, va.name AS name_a, vb.name AS name_b,
       count(DISTINCT a.pid) AS posts
FROM c a JOIN c b ON a.pid = b.pid AND a.code < b.code
LEFT JOIN vote_codes va ON va.code = a.code LEFT JOIN vote_codes vb ON vb.code = b.code
GROUP BY ALL"""

DUPLICATE_ID_VERSIONS_SQL = """
SELECT id, count(*) AS rows,
       count(DISTINCT (img_url, labels, tweet_url, tweet_text, labels_str, created_at)) AS versions
FROM tweets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

TOKENIZE_TWEETS_SQL = f"SELECT id, {_TOKENS} AS tokens FROM tweets"

DAILY_VOLUME_BY_LABEL_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, {_LABEL} AS label, count(*) AS posts
FROM {_POSTS} GROUP BY ALL"""

WEEKLY_HATE_SHARE_TREND_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS posts,
         sum({_LABEL}) AS hate
  FROM {_POSTS} WHERE {_LABEL} IS NOT NULL GROUP BY 1)
SELECT w.week_start, w.posts, w.hate / w.posts AS hate_share,
       (SELECT sum(x.hate) / sum(x.posts) FROM w x
         WHERE x.week_start BETWEEN w.week_start - INTERVAL 21 DAY AND w.week_start)
         AS moving_share
FROM w"""

TOP_HASHTAGS_DAILY_SQL = f"""
WITH t AS (SELECT CAST(created_at AS DATE) AS day, unnest({_tags_sql('#')}) AS hashtag
           FROM {_POSTS}),
c AS (SELECT day, hashtag, count(*) AS posts FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS rank
      FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, posts FROM r WHERE rank <= 5"""

AUTHOR_LABEL_STATS_SQL = f"""
WITH p AS (SELECT nullif(regexp_extract(tweet_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)', 1), '')
                    AS account, {_LABEL} AS label, created_at FROM {_POSTS})
SELECT account, count(*) AS posts, avg(label) AS hate_share, min(created_at) AS first_post,
       max(created_at) AS last_post
FROM p WHERE account IS NOT NULL GROUP BY account HAVING count(*) >= 20"""

IMAGE_REUSE_LABEL_STATS_SQL = f"""
SELECT img_url, count(*) AS posts, count({_LABEL}) AS labelled, avg({_LABEL}) AS hate_share
FROM {_POSTS} WHERE img_url IS NOT NULL GROUP BY img_url HAVING count(*) >= 50"""

HASHTAG_LABEL_STATS_SQL = f"""
WITH p AS (SELECT DISTINCT id, tweet_text, labels FROM tweets
           WHERE id IS NOT NULL AND ({_LABEL}) IS NOT NULL),
t AS (SELECT {_LABEL} AS label, unnest({_tags_sql('#')}) AS hashtag FROM p)
SELECT hashtag, count(*) AS posts, avg(label) AS hate_share FROM t
GROUP BY hashtag HAVING count(*) >= 20"""

MENTION_LABEL_STATS_SQL = f"""
WITH t AS (SELECT {_LABEL} AS label, unnest({_tags_sql('@')}) AS mention FROM {_POSTS}
           WHERE ({_LABEL}) IS NOT NULL)
SELECT mention, count(*) AS posts, avg(label) AS hate_share FROM t
GROUP BY mention HAVING count(*) >= 20"""

_TRAIN_TOKENS = f"""(SELECT row_number() OVER () AS rid, label,
  regexp_extract_all(lower(coalesce(tweet_text, '')), '[a-z0-9_]+') AS tokens
  FROM {_ELIGIBLE} WHERE split = 'train' AND label IS NOT NULL)"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS (SELECT rid, label, unnest(tokens) AS token FROM {_TRAIN_TOKENS})
SELECT token, label, count(DISTINCT rid) AS docs, count(*) AS occurrences
FROM t GROUP BY token, label"""

TOP_TERMS_PER_LABEL_SQL = f"""
WITH t AS (SELECT rid, label, unnest(tokens) AS token FROM {_TRAIN_TOKENS}),
d AS (SELECT label, token, count(DISTINCT rid) AS docs FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY docs DESC, token) AS rank FROM d)
SELECT label, CAST(rank AS INTEGER) AS rank, token, docs FROM r WHERE rank <= 20"""

REPARTITION_CORPUS_BY_CORES_SQL = "SELECT * FROM tweets"

DUPLICATE_TEXT_CLUSTERS_SQL = f"""
WITH p AS (
  SELECT trim(regexp_replace(lower(tweet_text), '\\s+', ' ', 'g')) AS text, id,
         nullif(regexp_extract(tweet_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)', 1), '')
           AS account, {_LABEL} AS label
  FROM {_POSTS} WHERE tweet_text IS NOT NULL)
SELECT text, count(DISTINCT id) AS ids, count(DISTINCT account) AS accounts,
       avg(label) AS hate_share, min(label) <> max(label) AS labels_disagree
FROM p GROUP BY text HAVING count(DISTINCT id) >= 2"""

ANNOTATOR_DISAGREEMENT_BY_ACCOUNT_SQL = f"""
WITH p AS (
  SELECT nullif(regexp_extract(tweet_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)', 1), '')
           AS account, len(list_distinct(labels)) AS d
  FROM {_POSTS}
  WHERE len(labels) = 3 AND len(list_filter(labels, lambda x: x IS NULL)) = 0)
SELECT account, count(*) AS posts, avg(CASE WHEN d = 2 THEN 1.0 ELSE 0.0 END) AS two_one_share,
       avg(CASE WHEN d = 3 THEN 1.0 ELSE 0.0 END) AS all_different_share
FROM p WHERE account IS NOT NULL GROUP BY account HAVING count(*) >= 20"""

SPLIT_LEAKAGE_BY_ACCOUNT_SQL = f"""
WITH e AS (
  SELECT split, trim(regexp_replace(lower(tweet_text), '\\s+', ' ', 'g')) AS text,
         nullif(regexp_extract(tweet_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)', 1), '')
           AS account
  FROM {_ELIGIBLE}),
train_texts AS (SELECT DISTINCT text FROM e WHERE split = 'train' AND text IS NOT NULL)
SELECT account, count(*) AS test_posts,
       count(*) FILTER (WHERE text IN (SELECT text FROM train_texts)) AS leaked,
       count(*) FILTER (WHERE text IN (SELECT text FROM train_texts)) / count(*) AS leaked_share
FROM e WHERE split = 'test' AND account IS NOT NULL
GROUP BY account HAVING count(*) >= 5"""
