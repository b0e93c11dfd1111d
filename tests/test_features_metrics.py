import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from hatesift.operators import features as fx
from hatesift.operators import metrics


def test_idf_cutoff_and_weights(spark):
    # Made-up documents: one word in all six, one in exactly five, one in four.
    texts = ["the data spark"] * 4 + ["the data data", "the"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, tweet_text string")
    counted = fx.add_counts(df)
    model = fx.idf_stage().fit(counted)
    buckets = {r["token"]: r["bucket"] for r in fx.token_bucket(
        spark.createDataFrame([("the",), ("data",), ("spark",)], "token string"), "token").collect()}
    idf = model.idf.toArray()
    assert idf[buckets["the"]] == 0.0
    assert idf[buckets["spark"]] == 0.0
    assert idf[buckets["data"]] == pytest.approx(math.log(7 / 6))
    assert model.docFreq[buckets["data"]] == 5 and model.numDocs == 6
    weighted = model.transform(counted).filter(F.col("id") == 4).first()[fx.FEATURES_COL]
    assert weighted[buckets["data"]] == pytest.approx(2 * math.log(7 / 6))
    assert weighted.size == fx.NUM_FEATURES


PAIRS = [(0, 0.0)] * 5 + [(0, 1.0)] + [(1, 0.0)] * 2 + [(1, 1.0)] * 2


def test_accuracy_and_weighted_f1(spark):
    scored = spark.createDataFrame(PAIRS, "label int, prediction double")
    s = metrics.accuracy_and_f1(scored).first()
    assert s["n_test"] == 10
    assert s["accuracy"] == pytest.approx(0.7)
    assert s["weighted_f1"] == pytest.approx(0.690110, abs=1e-6)
    mllib = MulticlassClassificationEvaluator(metricName="f1").evaluate(
        metrics.prediction_pairs(scored))
    assert s["weighted_f1"] == pytest.approx(mllib)


def test_per_class_metrics_and_empty_classes(spark):
    scored = spark.createDataFrame(PAIRS, "label int, prediction double")
    rows = {r["label"]: r for r in metrics.per_class_metrics(metrics.confusion_counts(scored)).collect()}
    assert rows[0]["support"] == 6 and rows[0]["precision"] == pytest.approx(5 / 7)
    assert rows[1]["recall"] == pytest.approx(0.5) and rows[1]["f1"] == pytest.approx(4 / 7)
    only_zero = spark.createDataFrame([(0, 0.0)] * 3, "label int, prediction double")
    r = {x["label"]: x for x in metrics.per_class_metrics(metrics.confusion_counts(only_zero)).collect()}
    assert r[1]["support"] == 0 and r[1]["precision"] is None and r[1]["recall"] is None
    assert r[1]["f1"] is None
    empty = spark.createDataFrame([], "label int, prediction double")
    e = metrics.accuracy_and_f1(empty).first()
    assert e["n_test"] == 0 and e["accuracy"] is None
