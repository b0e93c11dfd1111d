"""The classification jobs as a whole: which rows they score, and that predictions follow from the stored model."""

import shutil

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hatesift.operators import features as fx
from hatesift.operators import tuning
from hatesift.plans import classification as cl


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def test_posts(spark, sf0001):
    return cl.labelled_rows(spark, sf0001, ["test"]).filter("label IS NOT NULL").cache()


@pytest.fixture(scope="module")
def tuned(spark, sf0001):
    """One run of the default job, with its whole grid."""
    return cl.tuned_run(spark, sf0001)


def test_default_job(spark, sf0001, test_posts, tuned):
    scored = cl.classify_tweets_tuned_mlp(spark, sf0001, tuned)
    assert scored.columns == ["id", "label", "prediction"]
    assert rows(scored, "id", "label") == rows(test_posts, "id", "label")

    # forward pass in NumPy through the stored weights
    model = PipelineModel.load(f"{tuned}/model")
    x = np.array([r[0] for r in PipelineModel(model.stages[:-1]).transform(test_posts)
                  .select(vector_to_array(fx.FEATURES_COL)).collect()])
    ids = [r["id"] for r in test_posts.select("id").collect()]
    weights, at, layers = model.stages[-1].weights.toArray(), 0, (fx.NUM_FEATURES, 64, 16, 2)
    for a, b in zip(layers, layers[1:]):
        w, bias = weights[at:at + a * b].reshape(a, b), weights[at + a * b:at + a * b + b]
        x, at = x @ w + bias, at + a * b + b
        x = 1 / (1 + np.exp(-x)) if b != 2 else np.exp(x) / np.exp(x).sum(axis=1, keepdims=True)
    probabilities = cl.mlp_test_probabilities(spark, sf0001, tuned)
    got = sorted((r["id"], r["probability"]) for r in probabilities.collect())
    want = sorted(zip(ids, x[:, 1]))
    assert [i for i, _ in got] == [i for i, _ in want]
    assert [p for _, p in got] == pytest.approx([p for _, p in want], abs=1e-9)
    assert probabilities.filter("(probability > 0.5) != (prediction = 1)").isEmpty()

    accuracy = spark.read.parquet(f"{tuned}/accuracy").first()
    assert accuracy["accuracy"] == pytest.approx(scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0])


def test_smoothing_grid_equals_plain_folds(spark, sf0001):
    """Every candidate's mean F1 again, from the same folds, fitted one by one."""
    from pyspark.ml import Pipeline

    from hatesift.operators import metrics, models
    from hatesift.session import new_run_dir

    got = {r["smoothing"]: r["avg_f1"] for r in cl.cross_validated_nb_smoothing(spark, sf0001).collect()}
    train = cl.split_counts(spark, sf0001, new_run_dir(spark, "folds"), ("train",), with_folds=True)["train"].cache()
    scores = []
    for fold in range(tuning.NUM_FOLDS):
        model = Pipeline(stages=[fx.idf_stage(), models.naive_bayes(10.0)]).fit(train.filter(F.col("fold") != fold))
        scores.append(metrics.accuracy_and_f1(model.transform(train.filter(F.col("fold") == fold))).first()["weighted_f1"])
    assert got.keys() == {0.1, 1.0, 10.0} and got[10.0] == pytest.approx(np.mean(scores))


@pytest.fixture(scope="module")
def other_test_texts(spark, sf0001, tmp_path_factory):
    """The tables with other texts and votes in all test posts, made up for the test."""
    folder = str(tmp_path_factory.mktemp("changed"))
    for name in ("manifest", "split_ids"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    lists = spark.read.parquet(f"{sf0001}/split_ids.parquet")
    only_test = lists.filter("split = 'test'").join(lists.filter("split = 'train'"), "id", "left_anti").select("id").distinct()
    posts = spark.read.parquet(f"{sf0001}/tweets.parquet").join(only_test.withColumn("is_test", F.lit(True)), "id", "left")
    (posts.withColumn("tweet_text", F.when(F.col("is_test"), F.lit("quite another text")).otherwise(F.col("tweet_text")))
     .withColumn("labels", F.when(F.col("is_test"), F.array(*map(F.lit, (1, 1, 1))).cast("array<long>")).otherwise(F.col("labels")))
     .drop("is_test").write.parquet(f"{folder}/tweets.parquet"))
    return folder


@pytest.mark.parametrize("train, classify", [(cl.train_linear_svm_model, cl.classify_tweets_linear_svm),
                                             (cl.train_logistic_model, cl.classify_tweets_logistic)])
def test_linear_models(spark, sf0001, test_posts, other_test_texts, train, classify):
    """Predictions recomputed from the returned weights equal the scored rows; test posts leave the weights alone."""
    values = {(r["kind"], r["position"]): r["value"] for r in train(spark, sf0001).collect()}
    weights = np.array([values["coefficient", j] for j in range(fx.NUM_FEATURES)])
    idf = np.array([r["weight"] for r in cl.idf_weights(spark, sf0001).orderBy("bucket").collect()])
    counts = fx.add_counts(test_posts).select("id", "label", vector_to_array(fx.COUNTS_COL).alias("x")).collect()
    want = sorted((r["id"], r["label"], float(np.array(r["x"]) * idf @ weights + values["intercept", None] > 0)) for r in counts)
    assert rows(classify(spark, sf0001), "id", "label", "prediction") == sorted(want, key=str)
    changed = {(r["kind"], r["position"]): r["value"] for r in train(spark, other_test_texts).collect()}
    assert changed == pytest.approx(values, abs=1e-9)


def test_untuned_network_and_comparison(spark, sf0001, test_posts):
    scored = cl.classify_tweets_mlp_untuned(spark, sf0001)
    assert rows(scored, "id", "label") == rows(test_posts, "id", "label")
    weights = cl.train_mlp_model(spark, sf0001)
    assert weights.count() == 150 * 64 + 64 + 64 * 16 + 16 + 16 * 2 + 2
    table = {r["model"]: r for r in cl.compare_classifiers(spark, sf0001).collect()}
    assert table.keys() == {"mlp", "linear_svm", "logistic", "naive_bayes"}
    assert {r["n_test"] for r in table.values()} == {test_posts.count()}
    accuracy = cl.test_accuracy_naive_bayes(spark, sf0001).first()["accuracy"]
    assert table["naive_bayes"]["accuracy"] == pytest.approx(accuracy)


def test_unused_columns_are_not_carried_along(spark, scratch):
    # made-up rows: a repeated id, a missing text, a missing label and an empty text
    rows = spark.createDataFrame(
        [("train", "1", "one two two", "u", [0, 0, 1], 0), ("train", "1", "one two two", "u", [0, 0, 1], 0),
         ("train", "2", None, None, [1, 1, 1], 1), ("test", "3", "three", "u", None, None), ("test", "4", "", "u", [0, 0, 0], 0)],
        "split string, id string, tweet_text string, tweet_url string, labels array<bigint>, label int")
    unused = ("tweet_text", "tweet_url", "labels")
    full, narrow = cl.write_counts(rows, f"{scratch}/full"), cl.write_counts(rows, f"{scratch}/narrow", without=unused)
    for split, n in (("train", 3), ("test", 1)):
        assert narrow[split].columns == ["split", "id", "label", "rawFeatures"]
        assert narrow[split].count() == n
        assert sorted(narrow[split].collect(), key=str) == sorted(full[split].drop(*unused).collect(), key=str)
