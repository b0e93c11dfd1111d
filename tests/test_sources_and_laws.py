"""Readers, writers and the laws of the reports whose result is not fixed exactly."""

import os

import pytest
from pyspark.sql import functions as F

from hatesift.functions.text import account_from_url, hashtags, tokens
from hatesift.operators import corpus
from hatesift.plans import classification as cl
from hatesift.plans import corpus_reports as cr
from hatesift.plans import feed_jobs as fj
from tests.conftest import data_root


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.json", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_id_lists_and_repartition(spark, folder):
    n = spark.read.parquet(f"{folder}/manifest.parquet").count() + \
        spark.read.parquet(f"{folder}/split_ids.parquet").count()
    assert cr.read_id_lists(spark, folder).count() == n
    spread = cr.repartition_corpus_by_cores(spark, folder)
    assert spread.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    posts = spark.read.parquet(f"{folder}/tweets.parquet")
    assert spread.count() == posts.count() and spread.exceptAll(posts).count() == 0


def test_cv_folds_law(spark, folder):
    folds = cl.assign_cv_folds(spark, folder)
    n = folds.count()
    train = cl.labelled_rows(spark, folder, ["train"]).filter(F.col("label").isNotNull())
    assert n == train.count()
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and all(0.15 * n <= s <= 0.25 * n for s in sizes)
    assert sorted(folds.collect()) == sorted(cl.assign_cv_folds(spark, folder).collect())


def test_stratified_sample_law(spark, folder):
    sample = cr.stratified_sample_by_label(spark, folder)
    labelled = corpus.with_label(spark.read.parquet(f"{folder}/tweets.parquet")).filter(
        F.col("label").isNotNull())
    assert sample.exceptAll(labelled.select("id", "tweet_text", "labels", "label")).count() == 0
    for r in labelled.groupBy("label").count().collect():
        kept = sample.filter(F.col("label") == r["label"]).count()
        n = r["count"]
        assert abs(kept - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 2
    assert sorted(sample.collect()) == sorted(cr.stratified_sample_by_label(spark, folder).collect())


def test_approximate_reports_within_tolerance(spark, folder):
    posts = spark.read.parquet(f"{folder}/tweets.parquet")
    distinct = corpus.distinct_posts(posts)
    exact_accounts = {r["day"]: r["n"] for r in distinct.groupBy(corpus.utc_day().alias("day")).agg(
        F.countDistinct(account_from_url("tweet_url")).alias("n")).collect()}
    for r in cr.approx_distinct_accounts_per_day(spark, folder).collect():
        assert abs(r["accounts"] - exact_accounts[r["day"]]) <= 0.15 * exact_accounts[r["day"]]
    exact_tokens = {r["label"]: r["n"] for r in corpus.with_label(posts).select(
        "label", F.explode(tokens("tweet_text")).alias("t")).groupBy("label").agg(
        F.countDistinct("t").alias("n")).collect()}
    for r in cr.approx_distinct_tokens(spark, folder).collect():
        assert abs(r["distinct_tokens"] - exact_tokens[r["label"]]) <= 0.15 * exact_tokens[r["label"]]


def test_heavy_hitters_law(spark, folder):
    posts = corpus.distinct_posts(spark.read.parquet(f"{folder}/tweets.parquet"))
    n = posts.count()
    exact = {r["hashtag"]: r["count"] for r in posts.select(
        F.explode(F.array_distinct(hashtags("tweet_text"))).alias("hashtag"))
        .groupBy("hashtag").count().collect()}
    got = {r["hashtag"]: r["est_posts"] for r in cr.approx_hashtag_heavy_hitters(spark, folder).collect()}
    assert {t for t, c in exact.items() if c > 0.005 * n} <= set(got)
    assert all(exact[t] >= 0.004 * n for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.001 * n for t in got)


def test_length_quantiles_rank_law(spark, folder):
    lengths = (corpus.with_label(corpus.distinct_posts(spark.read.parquet(f"{folder}/tweets.parquet")))
               .select("label", F.char_length("tweet_text").alias("n")).collect())
    for r in cr.text_length_quantiles(spark, folder).collect():
        assert r["posts"] == sum(1 for x in lengths if x["label"] == r["label"])
        values = sorted(x["n"] for x in lengths if x["label"] == r["label"] and x["n"] is not None)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(v < r[name] for v in values)
            hi = sum(v <= r[name] for v in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_upsert_job_is_idempotent_and_snapshot_converges(spark, folder):
    first = fj.upsert_feed_into_corpus(spark, folder)
    second = fj.upsert_feed_into_corpus(spark, folder)
    assert first.count() == second.count() and first.exceptAll(second).count() == 0
    assert first.groupBy("id").count().filter(F.col("count") > 1).count() == 0
    late = fj.corpus_snapshot_as_of(spark, folder, "2100-01-01 00:00:00")
    assert late.exceptAll(first).count() == 0
