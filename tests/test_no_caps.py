"""Reports stay complete when there are many tags, codes or labels without words."""
from hatesift.operators import corpus, tuning
from hatesift.schemas import POST_SCHEMA


def posts(spark, rows):
    """Posts invented for the test, from (id, votes, text)."""
    return spark.createDataFrame([(i, None, votes, None, text, None, None) for i, votes, text in rows], POST_SCHEMA)


def test_every_heavy_hashtag_is_reported(spark):
    """250 tags, each in 2% of posts, five tags per post."""
    rows = [(str(i), [0, 0, 0], " ".join(f"#t{(5 * i + k) % 250}" for k in range(5))) for i in range(1000)]
    found = corpus.approx_hashtag_heavy_hitters(posts(spark, rows)).collect()
    assert {r["hashtag"].lstrip("#"): r["est_posts"] for r in found} == {f"t{k}": 20 for k in range(250)}


def test_large_code_table(spark):
    codes = spark.createDataFrame([(i, f"code {i}") for i in range(2000)], "code long, name string")
    names = corpus.code_names(codes)
    assert spark.range(1).select(names[1999].alias("name")).first()["name"] == "code 1999"


def test_labels_without_tokens_are_listed(spark):
    rows = [("1", [0, 0, 0], "two words"), ("2", [1, 1, 1], "!!!"), ("3", None, None)]
    found = {r["label"]: r["distinct_tokens"] for r in corpus.approx_distinct_tokens(posts(spark, rows)).collect()}
    assert found == {0: 2.0, 1: 0.0, None: 0.0}


def test_every_candidate_is_fitted_on_every_fold(spark):
    """Six candidates on five folds; the refit of the best is the 31st."""
    from hatesift.operators import features, models
    from pyspark.ml.linalg import Vectors

    rows = spark.createDataFrame([(Vectors.dense([float(i % 2)] * features.NUM_FEATURES), i % 2, i % 5) for i in range(40)],
                                 ["rawFeatures", "label", "fold"])
    mlp, fits = models.neural_network(), []
    plain = type(mlp)._fit
    try:
        type(mlp)._fit = lambda self, data: fits.append(1) or plain(self, data)
        means, _, _ = tuning.cross_validate(features.idf_stage(), mlp, tuning.mlp_grid(mlp), rows)
    finally:
        type(mlp)._fit = plain
    assert (len(means), len(fits)) == (6, 31)
