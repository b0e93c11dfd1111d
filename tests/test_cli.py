import os

from hatesift.__main__ import jobs, main
from tests.conftest import data_root


def test_every_job_is_listed():
    names = set(jobs())
    assert {"classify_tweets_tuned_mlp", "upsert_feed_into_corpus", "stream_dedup_feed",
            "weekly_hate_share_trend"} <= names
    assert "split_counts" not in names and "fit_and_score" not in names


def test_runs_a_job_and_writes_its_result(spark, scratch):
    out = os.path.join(scratch, "labels")
    main(["majority_vote_labels", os.path.join(data_root(), "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["id", "labels", "label"]
    assert written.count() == spark.read.parquet(
        os.path.join(data_root(), "sf0.001", "tweets.parquet")).count()
