"""Reports stay exact when one key holds a third of all rows."""

import os

import pytest
from pyspark.sql import functions as F

from hatesift.plans import classification as cl
from hatesift.plans import corpus_reports as cr
from hatesift.plans import feed_jobs as fj
from tests.conftest import data_root
from tests.test_duckdb_sql import _rows, duck

TABLES = ["tweets", "tweet_feed", "manifest", "split_ids", "vote_codes"]


@pytest.fixture(scope="module")
def skewed(spark):
    """sf0.001 tables plus one hot post repeated to a third of the corpus.

    Half of the extra rows are exact copies of one post; the other half reuse
    its id, image and account with changed votes and text, so the hot id, the
    hot image, the hot account and the hot duplicate row all hold about a
    third of the rows. The hot id is listed in the manifest and in train.
    """
    import tempfile

    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="hatesift-skew-")
    posts = spark.read.parquet(f"{src}/tweets.parquet")
    n = posts.count()
    hot = posts.filter(F.col("id").isNotNull() & F.col("img_url").isNotNull()
                       & F.col("tweet_url").isNotNull()).orderBy("id").limit(1)
    copies = hot.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n // 4)))).drop("k")
    variants = (hot.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n // 4))))
                .withColumn("labels", F.array(F.col("k") % 6, F.lit(0), (F.col("k") + 1) % 6))
                .withColumn("tweet_text", F.concat(F.lit("#hot variant "), F.col("k").cast("string")))
                .drop("k"))
    posts.unionByName(copies).unionByName(variants).repartition(4).write.parquet(
        f"{out}/tweets.parquet")
    hot_id = hot.first()["id"]
    for name in ["tweet_feed", "vote_codes"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    manifest = spark.read.parquet(f"{src}/manifest.parquet")
    manifest.unionByName(spark.createDataFrame([(hot_id,)] * 50, "id string")).write.parquet(
        f"{out}/manifest.parquet")
    split_ids = spark.read.parquet(f"{src}/split_ids.parquet")
    split_ids.unionByName(spark.createDataFrame([(hot_id, "train")] * 50, "id string, split string")
                          ).write.parquet(f"{out}/split_ids.parquet")
    return out


CASES = {
    "image_reuse_label_stats": (cr.image_reuse_label_stats, cr.IMAGE_REUSE_LABEL_STATS_SQL),
    "author_label_stats": (cr.author_label_stats, cr.AUTHOR_LABEL_STATS_SQL),
    "duplicate_id_versions": (cr.duplicate_id_versions, cr.DUPLICATE_ID_VERSIONS_SQL),
    "select_split_records": (cr.select_split_records, cr.SELECT_SPLIT_RECORDS_SQL),
    "top_hashtags_daily": (cr.top_hashtags_daily, cr.TOP_HASHTAGS_DAILY_SQL),
    "label_balance_by_split": (cr.label_balance_by_split, cr.LABEL_BALANCE_BY_SPLIT_SQL),
    "term_document_frequency": (cr.term_document_frequency, cr.TERM_DOCUMENT_FREQUENCY_SQL),
    "label_change_audit": (fj.label_change_audit, fj.LABEL_CHANGE_AUDIT_SQL),
    "test_accuracy_naive_bayes": (cl.test_accuracy_naive_bayes, cl.TEST_ACCURACY_NAIVE_BAYES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_exact_under_skew(spark, skewed, name):
    query, sql = CASES[name]
    assert _rows(query(spark, skewed).collect()) == _rows(duck(skewed).sql(sql).fetchall())


def test_upsert_one_row_per_id_under_skew(spark, skewed):
    merged = fj.upsert_feed_into_corpus(spark, skewed)
    assert merged.groupBy("id").count().filter(F.col("count") > 1).count() == 0
    posts = spark.read.parquet(f"{skewed}/tweets.parquet")
    assert merged.filter(F.col("source") == "corpus").count() <= posts.select("id").distinct().count()
