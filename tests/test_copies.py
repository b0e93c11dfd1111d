"""Samples and folds depend on the rows alone; hot ids can be split."""

import pytest
from pyspark.sql import functions as F

from hatesift.operators import copies, tuning
from hatesift.operators.splits import labelled_split_records
from hatesift.plans import corpus_reports as cr


def _sorted(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("block", [3, 1000])
def test_copies_are_numbered_from_zero(spark, monkeypatch, block):
    monkeypatch.setattr(copies, "BLOCK", block)
    rows = [("a", [1])] * 7 + [(None, None)] * 3 + [("b", [2])]
    got = copies.numbered_copies(spark.createDataFrame(rows, "id string, votes array<int>")).collect()
    want = [("a", [1], i) for i in range(7)] + [(None, None, i) for i in range(3)] + [("b", [2], 0)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_sample_and_folds_ignore_how_rows_are_stored(spark, sf0001, scratch):
    posts = spark.read.parquet(f"{sf0001}/tweets.parquet")
    posts.repartition(3).write.parquet(f"{scratch}/a/tweets.parquet")
    posts.withColumn("part", F.length("id") % 2).write.partitionBy("part").parquet(f"{scratch}/b/tweets.parquet")
    first = _sorted(cr.stratified_sample_by_label(spark, sf0001))
    assert first and first == _sorted(cr.stratified_sample_by_label(spark, f"{scratch}/a"))
    assert first == _sorted(cr.stratified_sample_by_label(spark, f"{scratch}/b"))
    rows = posts.select("id", "tweet_text")
    folds = tuning.fold_rows(rows)
    assert _sorted(folds) == _sorted(tuning.fold_rows(rows.repartition(5)))
    assert _sorted(folds.drop("fold")) == _sorted(rows)


def test_a_hot_id_is_split_over_tasks(spark, scratch):
    hot = F.when(F.col("id") % 2 == 0, F.lit("7")).otherwise(F.col("id").cast("string"))
    (spark.range(200_000).select(hot.alias("id"), F.array(F.lit(0), F.lit(0), F.lit(1)).alias("labels"),
                                 F.sha2(F.col("id").cast("string"), 512).alias("tweet_text"))
     .repartition(8).write.parquet(f"{scratch}/posts"))
    ids = spark.range(20_000).select(F.col("id").cast("string"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1MB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1MB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = labelled_split_records(spark.read.parquet(f"{scratch}/posts"), ids,
                                      ids.withColumn("split", F.lit("train")))
        assert len(rows.collect()) == 110_000
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
