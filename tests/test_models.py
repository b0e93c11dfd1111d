import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hatesift.operators import features as fx
from hatesift.operators import models, tuning

# Made-up short posts: class 1 uses one vocabulary, class 0 another, with a
# shared filler word, so every classifier should separate them.
HATE_WORDS = ["grom", "vask", "trel", "dunk", "plix"]
CALM_WORDS = ["sunny", "bread", "river", "happy", "garden"]


def _corpus(spark, n=240):
    rows = []
    for i in range(n):
        label = i % 2
        words = HATE_WORDS if label else CALM_WORDS
        text = " ".join(words[(i + k) % 5] for k in range(3 + i % 3)) + " the"
        rows.append((str(i), text, label, i))
    return spark.createDataFrame(rows, "id string, tweet_text string, label int, row_origin long")


def test_naive_bayes_matches_closed_form(spark):
    data = fx.add_counts(_corpus(spark)).cache()
    model = models.fit(models.weighted_pipeline(models.naive_bayes()), data)
    idf, nb = model.stages[0], model.stages[-1]
    feats = np.array([r[0].toArray() for r in idf.transform(data).select(fx.FEATURES_COL).collect()])
    labels = np.array([r[0] for r in data.select("label").collect()])
    n, a, d = len(labels), 1.0, feats.shape[1]
    for c in (0, 1):
        nc = (labels == c).sum()
        assert nb.pi[c] == pytest.approx(np.log((nc + a) / (n + 2 * a)))
        s = feats[labels == c].sum(axis=0)
        assert np.allclose(nb.theta.toArray()[c], np.log((s + a) / (s.sum() + d * a)))
    scored = model.transform(data).select(vector_to_array("rawPrediction").alias("raw"),
                                          "prediction", fx.FEATURES_COL).collect()
    for r in scored:
        want = np.array(nb.pi) + nb.theta.toArray() @ r[fx.FEATURES_COL].toArray()
        assert np.allclose(r["raw"], want)
        assert r["prediction"] == float(want[1] > want[0])


@pytest.mark.parametrize("name", ["mlp", "linear_svm", "naive_bayes"])
def test_classifiers_beat_majority_on_separable_text(spark, name):
    data = fx.add_counts(_corpus(spark))
    train, test = data.filter(F.col("row_origin") % 4 != 0), data.filter(F.col("row_origin") % 4 == 0)
    model = models.fit(models.weighted_pipeline(models.CLASSIFIERS[name]()), train)
    acc = model.transform(test).select(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_logistic_predictions_follow_weights(spark):
    data = fx.add_counts(_corpus(spark))
    model = models.fit(models.weighted_pipeline(models.logistic_regression(reg_param=0.02)), data)
    lr = model.stages[-1]
    rows = model.transform(data).select(fx.FEATURES_COL, "prediction").collect()
    w, b = lr.coefficients.toArray(), lr.intercept
    for r in rows:
        p = 1 / (1 + np.exp(-(r[fx.FEATURES_COL].toArray() @ w + b)))
        assert r["prediction"] == float(p > 0.5)


def test_training_ignores_unlabelled_rows_and_fails_without_any(spark):
    data = fx.add_counts(_corpus(spark, 40)).withColumn("label", F.lit(None).cast("int"))
    with pytest.raises(ValueError):
        models.fit(models.weighted_pipeline(models.naive_bayes()), data)


def test_folds_disjoint_cover_and_balanced(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("id"),
                                  F.col("id").alias("row_origin"))
    folded = tuning.assign_folds(df, F.col("row_origin"))
    counts = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2, 3, 4} and sum(counts.values()) == 5000
    assert all(0.15 * 5000 <= c <= 0.25 * 5000 for c in counts.values())
    again = tuning.assign_folds(df.repartition(7), F.col("row_origin"))
    assert sorted(folded.collect()) == sorted(again.collect())


def test_cross_validation_prefers_first_on_ties(spark):
    data = tuning.assign_folds(fx.add_counts(_corpus(spark)), F.col("row_origin")).cache()
    mlp = models.neural_network()
    grid = tuning.mlp_grid(mlp)
    means, best, model = tuning.cross_validate(fx.idf_stage(), mlp, grid, data, parallelism=3)
    assert means[3] == means[4] == means[5]
    assert best == max(range(6), key=lambda j: (means[j], -j))
    assert model.stages[-1].getSolver() == grid[best][mlp.solver]
