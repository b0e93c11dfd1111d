"""The classification jobs: splits to features, models, scores and metrics.

Every job selects the train and test posts through the manifest and split
lists, labels them by majority vote, and builds hashed TF-IDF features whose
IDF weights are fitted on training rows only; test rows never influence a
model. Token counts do not depend on training data, so each job computes them
once and writes them (partitioned by split) before any fitting; every fit and
every fold then reads that table instead of re-running the joins.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hatesift.functions.labels import vote_pattern
from hatesift.functions.text import account_from_url
from hatesift.operators import features as fx
from hatesift.operators import metrics, models, tuning
from hatesift.operators.splits import labelled_split_records
from hatesift.plans.common import load_inputs, write_table
from hatesift.plans.feed_jobs import CLASSIFIED_FEED_SQL
from hatesift.session import new_run_dir
from hatesift.sources import files

SPLITS = ("train", "val", "test")
# Training rows per partition.
ROWS_PER_PARTITION = 100_000
# Trained networks scored at once when each has work for all cores.
LARGE_FITS = 2


# --- shared steps -----------------------------------------------------------

def labelled_rows(spark: SparkSession, data_dir: str, splits=SPLITS) -> DataFrame:
    """Eligible posts of the given splits with their binary label (null labels kept)."""
    src = load_inputs(spark, data_dir)
    return labelled_split_records(src.posts, src.manifest, src.split_ids, splits)


def split_counts(spark: SparkSession, data_dir: str, run_dir: str,
                 splits=("train", "test"), with_folds: bool = False, without=()) -> dict:
    """Labelled rows of each split with token counts, written once and read back per split.

    ``with_folds`` adds each row's cross-validation ``fold``. ``without`` names
    columns that the job has no use for, so that they are not carried along.
    """
    return write_counts(labelled_rows(spark, data_dir, splits), run_dir, splits, with_folds, without=without)


def write_counts(rows: DataFrame, run_dir: str, splits=("train", "test"), with_folds: bool = False, more=(),
                 without=()) -> dict:
    """As ``split_counts``, for given split rows with their label; ``more`` names further columns to keep."""
    rows = (rows.filter(F.col("label").isNotNull())
            .select("split", "id", "tweet_text", "tweet_url", "labels", "label", *more))
    if with_folds:
        rows = tuning.fold_rows(rows)
    counted = fx.add_counts(rows).drop(fx.TOKENS_COL, *without)
    table = write_table(counted, f"{run_dir}/counts", partition_by=["split"])
    return {s: table.filter(F.col("split") == s) for s in splits}


def training_frame(rows: DataFrame) -> DataFrame:
    """Rows that iterative fits read many times: spread over every core and cached.

    The written counts table may come back as a few large files; iterative
    optimisers run one task per partition per iteration, so the rows are
    dealt round-robin over the cluster's cores once and kept in memory (and
    on disk when memory runs short) for all fits. Beyond ``ROWS_PER_PARTITION``
    rows a core there are more partitions, so what one task reads stays bounded.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = max(cores, -(-rows.count() // ROWS_PER_PARTITION))
    return rows.repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)


def model_input(rows: DataFrame) -> DataFrame:
    """The columns that a classifier learns from."""
    return rows.select("label", fx.COUNTS_COL)


def _report_run(scored: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write scored rows and the accuracy row; return both read back."""
    out = write_table(scored.select("id", "label", F.col("prediction").cast("double")),
                      f"{run_dir}/scored")
    acc = write_table(metrics.accuracy_and_f1(out), f"{run_dir}/accuracy")
    return out, acc


def fit_and_score(spark: SparkSession, data_dir: str, classifier, job: str):
    """Fit IDF and a classifier on train, score test; returns (run_dir, model, scored)."""
    run_dir = new_run_dir(spark, job)
    parts = split_counts(spark, data_dir, run_dir)
    train = training_frame(model_input(parts["train"]))
    try:
        model = models.fit(models.weighted_pipeline(classifier), train)
    finally:
        train.unpersist()
    return run_dir, model, model.transform(parts["test"])


def _naive_bayes_scored(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    _, _, scored = fit_and_score(spark, data_dir, models.naive_bayes(), job)
    return scored


def _classify(spark: SparkSession, data_dir: str, classifier, job: str) -> DataFrame:
    run_dir, _, scored = fit_and_score(spark, data_dir, classifier, job)
    out, _ = _report_run(scored, run_dir)
    return out


# --- splits and features ----------------------------------------------------

def prepare_labelled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, val and test posts with their binary label, stored partitioned by split."""
    rows = labelled_rows(spark, data_dir).select("split", "id", "tweet_text", "labels", "label")
    return write_table(rows, f"{new_run_dir(spark, 'labelled_splits')}/posts",
                       partition_by=["split"])


def assign_cv_folds(spark: SparkSession, data_dir: str, num_folds: int = tuning.NUM_FOLDS) -> DataFrame:
    """Training rows dealt into disjoint folds by what they hold; a few copies of a row stay together."""
    rows = (labelled_rows(spark, data_dir, ["train"]).filter(F.col("label").isNotNull())
            .select("split", "id", "tweet_text", "tweet_url", "labels", "label"))
    return tuning.fold_rows(rows, num_folds).select("id", "fold")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and hash bucket hit, how many of the post's tokens fall in it."""
    posts = load_inputs(spark, data_dir).posts.filter(F.col("id").isNotNull())
    counted = fx.add_counts(posts.select("id", "tweet_text"))
    return fx.explode_vector(counted, fx.COUNTS_COL, ["id"], value_col="count")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF weight of each bucket, fitted on the training split."""
    parts = split_counts(spark, data_dir, new_run_dir(spark, "idf_weights"), ("train",))
    model = fx.idf_stage().fit(parts["train"])
    weights = model.idf.toArray()
    rows = [(j, int(model.docFreq[j]), int(model.numDocs), float(weights[j]))
            for j in range(len(weights))]
    return spark.createDataFrame(
        rows, "bucket int, doc_freq bigint, num_docs bigint, weight double")


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows as (bucket, tf-idf) cells, with IDF learned from train only."""
    parts = split_counts(spark, data_dir, new_run_dir(spark, "tfidf_features"),
                         without=("tweet_text", "tweet_url", "labels"))
    model = fx.idf_stage().fit(parts["train"])
    both = parts["train"].unionByName(parts["test"])
    weighted = model.transform(both)
    cells = fx.explode_vector(weighted, fx.COUNTS_COL, ["split", "id"], value_col="count",
                              extra={"tfidf": fx.FEATURES_COL})
    return cells.select("split", "id", "bucket", "tfidf")


# --- naive Bayes family -----------------------------------------------------

def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model as (label, bucket, log_prior, log_likelihood) rows."""
    run_dir = new_run_dir(spark, "naive_bayes_parameters")
    parts = split_counts(spark, data_dir, run_dir, ("train",))
    model = models.fit(models.weighted_pipeline(models.naive_bayes()), parts["train"])
    nb = model.stages[-1]
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    rows = [(c, j, float(pi[c]), float(theta[c][j]))
            for c in range(len(pi)) for j in range(theta.shape[1])]
    return spark.createDataFrame(
        rows, "label int, bucket int, log_prior double, log_likelihood double")


def score_test_split_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts with both class scores (log prior plus weighted log likelihoods) and the prediction."""
    scored = _naive_bayes_scored(spark, data_dir, "score_test_nb")
    return models.with_class_scores(scored).select(
        "id", "label", "score_0", "score_1", F.col("prediction").cast("double"))


def prediction_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored naive Bayes test rows narrowed to prediction and label, both doubles."""
    return metrics.prediction_pairs(_naive_bayes_scored(spark, data_dir, "prediction_pairs"))


def confusion_matrix_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes test rows counted per (label, prediction) pair."""
    return metrics.confusion_counts(_naive_bayes_scored(spark, data_dir, "confusion_nb"))


def weighted_f1_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 and accuracy of naive Bayes on the test split."""
    summary = metrics.accuracy_and_f1(_naive_bayes_scored(spark, data_dir, "weighted_f1_nb"))
    return summary.select("weighted_f1", "accuracy")


def per_class_metrics_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, precision, recall and F1 of each class for naive Bayes on the test split."""
    confusion = metrics.confusion_counts(_naive_bayes_scored(spark, data_dir, "per_class_nb"))
    return metrics.per_class_metrics(confusion)


def misclassified_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts naive Bayes gets wrong, with their text, votes, label and prediction."""
    scored = _naive_bayes_scored(spark, data_dir, "misclassified_nb")
    return (scored.filter(F.col("prediction") != F.col("label").cast("double"))
            .select("id", "tweet_text", "labels", "label", F.col("prediction").cast("double")))


def accuracy_by_vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes test accuracy for unanimous, two-to-one and split annotator votes."""
    scored = _naive_bayes_scored(spark, data_dir, "accuracy_by_agreement")
    hit = (F.col("prediction") == F.col("label").cast("double")).cast("double")
    return (scored.groupBy(vote_pattern("labels").alias("pattern"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy")))


def test_accuracy_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's reported figure: training rows, test rows and held-out accuracy."""
    run_dir, _, scored = fit_and_score(spark, data_dir, models.naive_bayes(), "test_accuracy_nb")
    out, _ = _report_run(scored, run_dir)
    train = spark.read.parquet(f"{run_dir}/counts").filter(F.col("split") == "train")
    hit = (F.col("prediction") == F.col("label").cast("double")).cast("double")
    both = (train.select(F.lit(True).alias("is_train"), F.lit(None).cast("double").alias("hit"))
            .unionByName(out.select(F.lit(False).alias("is_train"), hit.alias("hit"))))
    return both.agg(F.count_if("is_train").alias("n_train"),
                    F.count_if(~F.col("is_train")).alias("n_test"),
                    F.avg("hit").alias("accuracy"))


def classify_tweets_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes fitted on train and scored on test; writes scores and the accuracy row."""
    return _classify(spark, data_dir, models.naive_bayes(), "classify_nb")


def classify_tweets_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM fitted on train and scored on test; writes scores and the accuracy row."""
    return _classify(spark, data_dir, models.linear_svm(), "classify_svm")


def classify_tweets_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression fitted on train and scored on test; writes scores and the accuracy row."""
    return _classify(spark, data_dir, models.logistic_regression(), "classify_logistic")


def classify_tweets_mlp_untuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural network fitted once on train and scored on test; writes scores and the accuracy row."""
    return _classify(spark, data_dir, models.neural_network(), "classify_mlp")


# --- tuned neural network ---------------------------------------------------

def tune_mlp(spark: SparkSession, data_dir: str, job: str, parallelism: int = 16,
             fold_parallelism: int = tuning.NUM_FOLDS):
    """Five-fold grid search of the neural network; returns (run_dir, table, model, scored test)."""
    run_dir = new_run_dir(spark, job)
    parts = split_counts(spark, data_dir, run_dir, with_folds=True)
    return run_dir, *tune_on(parts, parallelism, fold_parallelism)


def tune_on(parts: dict, parallelism: int = 16, fold_parallelism: int = tuning.NUM_FOLDS):
    """Grid search on counted ``parts`` (train with folds, test); returns (table, model, scored test)."""
    spark = parts["train"].sparkSession
    train = training_frame(parts["train"].select("label", fx.COUNTS_COL, "fold"))
    try:
        if train.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism:
            # One fold's networks keep all cores busy; the features of more folds would only take memory.
            parallelism, fold_parallelism = min(parallelism, LARGE_FITS), 1
        mlp = models.neural_network()
        grid = tuning.mlp_grid(mlp)
        means, best, model = tuning.cross_validate(
            fx.idf_stage(), mlp, grid, train, parallelism=parallelism, fold_parallelism=fold_parallelism)
    finally:
        train.unpersist()
    table = tuning.scores_table(spark, grid, means, best, {
        "solver": (mlp.solver, T.StringType()),
        "step_size": (mlp.stepSize, T.DoubleType())})
    return table, model, model.transform(parts["test"])


def tuned_run(spark: SparkSession, data_dir: str) -> str:
    """Tune the neural network and score the test split; returns the folder with all results.

    It holds ``grid_scores``, the fitted ``model`` (from text to prediction),
    ``probabilities`` (id, label, probability, prediction) and ``accuracy``.
    Jobs that report on one tuned model take this folder instead of tuning again.
    """
    run_dir, table, model, scored = tune_mlp(spark, data_dir, "tuned_mlp")
    write_table(table, f"{run_dir}/grid_scores")
    PipelineModel([*fx.count_stages(), *model.stages]).write().save(f"{run_dir}/model")
    out = write_table(scored.select("id", "label", models.positive_probability().alias("probability"),
                                    F.col("prediction").cast("double")), f"{run_dir}/probabilities")
    write_table(metrics.accuracy_and_f1(out), f"{run_dir}/accuracy")
    return run_dir


def classify_tweets_tuned_mlp(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The default job: tune the neural network by cross-validation, score the test split."""
    return mlp_test_probabilities(spark, data_dir, run_dir).drop("probability")


def tuned_grid_scores_mlp(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Mean weighted F1 of each neural-network candidate over the folds, and the chosen one."""
    return spark.read.parquet(f"{run_dir or tuned_run(spark, data_dir)}/grid_scores")


def mlp_test_probabilities(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Class-1 probability and prediction of the tuned neural network for each test post."""
    return spark.read.parquet(f"{run_dir or tuned_run(spark, data_dir)}/probabilities")


# --- comparisons, saved models, smoothing grid ------------------------------

def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four classifiers fitted on the same TF-IDF training features, scored on test."""
    run_dir = new_run_dir(spark, "compare_classifiers")
    parts = split_counts(spark, data_dir, run_dir)
    idf = fx.idf_stage().fit(parts["train"])
    train = training_frame(write_table(
        idf.transform(parts["train"]).select("label", fx.FEATURES_COL),
        f"{run_dir}/train_features"))
    test = idf.transform(parts["test"]).select("label", fx.FEATURES_COL)

    def report(item):
        name, make = item
        scored = make().fit(train).transform(test)
        return write_table(metrics.accuracy_and_f1(scored).select(
            F.lit(name).alias("model"), "n_test", "accuracy", "weighted_f1"),
            f"{run_dir}/metrics/{name}")

    try:
        with ThreadPoolExecutor(max_workers=len(models.CLASSIFIERS)) as pool:
            reports = list(pool.map(report, models.CLASSIFIERS.items()))
    finally:
        train.unpersist()
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return write_table(out, f"{run_dir}/comparison")


def _model_coefficients(spark: SparkSession, data_dir: str, classifier, job: str) -> DataFrame:
    run_dir = new_run_dir(spark, job)
    parts = split_counts(spark, data_dir, run_dir, ("train",))
    train = training_frame(model_input(parts["train"]))
    try:
        model = models.fit(models.weighted_pipeline(classifier), train)
    finally:
        train.unpersist()
    model.write().save(f"{run_dir}/model")
    fitted = model.stages[-1]
    if hasattr(fitted, "weights"):
        values = [("weight", i, float(w)) for i, w in enumerate(fitted.weights.toArray())]
    else:
        values = [("intercept", None, float(fitted.intercept))]
        values += [("coefficient", j, float(w)) for j, w in enumerate(fitted.coefficients.toArray())]
    return spark.createDataFrame(values, "kind string, position int, value double")


def train_mlp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neural network's flattened weights (and the saved pipeline model)."""
    return _model_coefficients(spark, data_dir, models.neural_network(), "train_mlp")


def train_linear_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear SVM's intercept and coefficients (and the saved pipeline model)."""
    return _model_coefficients(spark, data_dir, models.linear_svm(), "train_svm")


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic regression's intercept and coefficients (and the saved pipeline model)."""
    return _model_coefficients(spark, data_dir, models.logistic_regression(), "train_logistic")


def fit_text_model(spark: SparkSession, data_dir: str, path: str, classifier=None) -> PipelineModel:
    """Fit the full text pipeline (tokenize, hash, IDF, classifier) on train and save it.

    The split join and tokenizing run once: the fits read the written token counts.
    """
    train = split_counts(spark, data_dir, new_run_dir(spark, "fit_text_model"), ("train",))["train"]
    fitted = models.fit(models.weighted_pipeline(classifier or models.naive_bayes()), train)
    model = PipelineModel([*fx.count_stages(), *fitted.stages])
    model.write().save(path)
    return model


def score_val_split_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on train, save it, reload it and score the validation split."""
    run_dir = new_run_dir(spark, "score_val_saved")
    fit_text_model(spark, data_dir, f"{run_dir}/model")
    reloaded = PipelineModel.load(f"{run_dir}/model")
    val = (labelled_rows(spark, data_dir, ["val"]).filter(F.col("label").isNotNull())
           .select("id", "tweet_text", "label"))
    scored = reloaded.transform(val).select("id", "label", F.col("prediction").cast("double"))
    return write_table(scored, f"{run_dir}/scored")


def cross_validated_nb_smoothing(spark: SparkSession, data_dir: str,
                                 smoothings=(0.1, 1.0, 10.0)) -> DataFrame:
    """Five-fold grid search over naive Bayes smoothing; mean weighted F1 per candidate."""
    from pyspark.ml.tuning import ParamGridBuilder

    run_dir = new_run_dir(spark, "nb_smoothing")
    parts = split_counts(spark, data_dir, run_dir, ("train",), with_folds=True)
    train = training_frame(parts["train"].select("label", fx.COUNTS_COL, "fold"))
    try:
        nb = models.naive_bayes()
        grid = ParamGridBuilder().addGrid(nb.smoothing, list(smoothings)).build()
        means, best, _ = tuning.cross_validate(fx.idf_stage(), nb, grid, train,
                                               parallelism=len(grid) * tuning.NUM_FOLDS,
                                               fold_parallelism=tuning.NUM_FOLDS)
    finally:
        train.unpersist()
    return tuning.scores_table(spark, grid, means, best,
                               {"smoothing": (nb.smoothing, T.DoubleType())})


# --- sizing and error analysis ------------------------------------------------

def hash_width_sweep(spark: SparkSession, data_dir: str,
                     widths=(150, 1024, 65536)) -> DataFrame:
    """Naive Bayes test accuracy and weighted F1 at several hash widths.

    150 buckets drown many words in collisions; the sweep shows what a wider
    hashed vocabulary buys on this corpus. Tokens are computed once; each width
    hashes, fits IDF on the training rows and fits the model independently.
    """
    run_dir = new_run_dir(spark, "hash_width_sweep")
    rows = (labelled_rows(spark, data_dir, ("train", "test"))
            .filter(F.col("label").isNotNull())
            .select("split", "label", "tweet_text"))
    tokens = write_table(fx.tokenizer_stage().transform(rows).drop("tweet_text"),
                         f"{run_dir}/tokens", partition_by=["split"])
    train = training_frame(tokens.filter(F.col("split") == "train"))
    test = tokens.filter(F.col("split") == "test")

    def report(width: int) -> DataFrame:
        pipeline = Pipeline(stages=[fx.hashing_stage(width), fx.idf_stage(),
                                    models.naive_bayes()])
        scored = models.fit(pipeline, train).transform(test)
        return write_table(metrics.accuracy_and_f1(scored).select(
            F.lit(width).alias("num_features"), "n_test", "accuracy", "weighted_f1"),
            f"{run_dir}/widths/{width}")

    try:
        with ThreadPoolExecutor(max_workers=len(widths)) as pool:
            reports = list(pool.map(report, widths))
    finally:
        train.unpersist()
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def account_error_rate(spark: SparkSession, data_dir: str, min_posts: int = 10) -> DataFrame:
    """Naive Bayes test error per posting account with at least ``min_posts`` scored posts."""
    _, _, scored = fit_and_score(spark, data_dir, models.naive_bayes(), "account_errors")
    wrong = (F.col("prediction") != F.col("label").cast("double")).cast("double")
    return (scored.withColumn("account", account_from_url("tweet_url"))
            .filter(F.col("account").isNotNull())
            .groupBy("account")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg(wrong).alias("error_rate"),
                 F.avg("label").alias("hate_share"))
            .filter(F.col("posts") >= min_posts))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hash bucket: its share of training-split tokens and of valid feed-post tokens.

    The streaming scorer applies a model fitted on the training split to new
    feed posts; buckets whose share moves a lot mark words the model weighs
    on stale evidence. Token counts are summed from hashed count vectors, so
    the shares sum to 1 on each side.
    """
    from hatesift.operators import feed as fd

    feed_rows = load_inputs(spark, data_dir).feed
    train = (labelled_rows(spark, data_dir, ["train"]).filter(F.col("label").isNotNull())
             .select(F.lit("train").alias("side"), "tweet_text"))
    feed = (fd.valid_records(fd.scan_feed_lines(feed_rows))
            .select(F.lit("feed").alias("side"), "tweet_text"))
    cells = fx.explode_vector(fx.add_counts(train.unionByName(feed)), fx.COUNTS_COL, ["side"],
                              value_col="count")
    per_bucket = cells.groupBy("bucket").agg(
        F.sum(F.when(F.col("side") == "train", F.col("count"))).cast("long").alias("train_tokens"),
        F.sum(F.when(F.col("side") == "feed", F.col("count"))).cast("long").alias("feed_tokens"))
    # At most one row per bucket, so a window over the whole table is bounded
    # by the hash width, not by the data.
    everything = Window.partitionBy()
    shares = per_bucket.select(
        "bucket", F.coalesce("train_tokens", F.lit(0)).alias("train_tokens"),
        F.coalesce("feed_tokens", F.lit(0)).alias("feed_tokens"))
    train_share = F.col("train_tokens") / F.sum("train_tokens").over(everything)
    feed_share = F.col("feed_tokens") / F.sum("feed_tokens").over(everything)
    return (shares.select("bucket", "train_tokens", "feed_tokens",
                          train_share.alias("train_share"), feed_share.alias("feed_share"))
            .withColumn("share_ratio", F.when(F.col("train_share") > 0,
                                              F.col("feed_share") / F.col("train_share"))))


def feed_label_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC week: training posts and hate share (by week written) beside valid feed
    records and hate share (by week arrived).

    Shows whether the class balance the streaming scorer sees drifts from what
    the model was fitted on. Feed records count every valid landed line,
    redeliveries included. Two weekly aggregates joined on the week.
    """
    from hatesift.functions.labels import majority_label
    from hatesift.functions.time import utc_week_start
    from hatesift.operators import feed as fd

    train = (labelled_rows(spark, data_dir, ["train"]).filter(F.col("label").isNotNull())
             .groupBy(utc_week_start("created_at").alias("week_start"))
             .agg(F.count(F.lit(1)).alias("train_posts"),
                  F.avg("label").alias("train_hate_share")))
    feed = (fd.valid_records(fd.scan_feed_lines(load_inputs(spark, data_dir).feed))
            .groupBy(utc_week_start("arrived_at").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("feed_records"),
                 F.avg(majority_label("labels")).alias("feed_hate_share")))
    return (train.join(feed, "week_start", "full_outer")
            .select("week_start", F.coalesce("train_posts", F.lit(0)).alias("train_posts"),
                    "train_hate_share",
                    F.coalesce("feed_records", F.lit(0)).alias("feed_records"),
                    "feed_hate_share"))


# --- the whole job from the corpus file layout ---------------------------------

def file_rows(spark: SparkSession, base_dir: str, splits=("train", "test")) -> DataFrame:
    """Eligible posts of the given splits with their label, read from the corpus file layout.

    ``base_dir`` holds ``info_texts.json`` (JSON Lines posts), ``texts_list.txt``
    and ``splits/<name>.txt`` (one id per line), as written by
    ``hatesift.sources.files.write_corpus_layout``.
    """
    posts = files.read_json_posts(spark, f"{base_dir}/info_texts.json")
    manifest = files.read_id_file(spark, f"{base_dir}/texts_list.txt")
    split_ids = reduce(DataFrame.unionByName, [
        files.read_id_file(spark, f"{base_dir}/splits/{s}.txt").withColumn("split", F.lit(s)) for s in splits])
    return labelled_split_records(posts, manifest, split_ids, splits)


def classify_from_files(spark: SparkSession, base_dir: str, classifier=None) -> DataFrame:
    """Naive Bayes (or another classifier) on the corpus file layout: n_train, n_test and accuracy."""
    parts = write_counts(file_rows(spark, base_dir), new_run_dir(spark, "classify_files"))
    model = models.fit(models.weighted_pipeline(classifier or models.naive_bayes()), parts["train"])
    scored = model.transform(parts["test"])
    hit = (F.col("prediction") == F.col("label").cast("double")).cast("double")
    both = (parts["train"].select(F.lit(True).alias("is_train"), F.lit(None).cast("double").alias("hit"))
            .unionByName(scored.select(F.lit(False).alias("is_train"), hit.alias("hit"))))
    return both.agg(F.count_if("is_train").alias("n_train"),
                    F.count_if(~F.col("is_train")).alias("n_test"),
                    F.avg("hit").alias("accuracy"))


def tune_from_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default job on the corpus file layout: tune the neural network, score the test split.

    Writes the grid scores, the scored rows and the accuracy row, and prints the accuracy.
    """
    run_dir = new_run_dir(spark, "tune_files")
    table, _, scored = tune_on(write_counts(file_rows(spark, base_dir), run_dir, with_folds=True))
    write_table(table, f"{run_dir}/grid_scores")
    out, accuracy = _report_run(scored, run_dir)
    print(f"test accuracy: {accuracy.first()['accuracy']}")
    return out


# --- the results stated in SQL (DuckDB) -----------------------------------------
# These constants restate, in plain SQL over views named after the tables, what
# the hashed TF-IDF and naive Bayes jobs return. The hash bucket of a token is
# MurmurHash3 x86 32-bit (seed 42) of its bytes, computed in 64/128-bit integer
# arithmetic modulo 2^32; tokens are ASCII, so a byte is the character code.

_M32 = "4294967296"


def _mul32(a: str, c: str) -> str:
    return f"CAST((CAST({a} AS HUGEINT) * {c}) % {_M32} AS BIGINT)"


def _rotl32(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) & 4294967295)"


def _mix_block(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, "3432918353"), 15), "461845907")


def _block(i: str) -> str:
    return " + ".join(f"ascii(substr(t, 4 * {i} + {j + 1}, 1)) * {256 ** j}" for j in range(4))


_FOLD = ("list_reduce(list_transform(range(length(t) // 4), lambda b: {mixed}), "
         "lambda h, k: CAST((CAST({rot} AS HUGEINT) * 5 + 3864292196) % {m} AS BIGINT), 42)"
         ).format(mixed=_mix_block(f"({_block('b')})"),
                  rot=_rotl32("xor(h, k)", 13), m=_M32)
_TAIL = _mix_block(f"({_block('(length(t) // 4)')})")


def _fmix(h: str) -> str:
    h1 = f"xor({h}, {h} >> 16)"
    h2 = _mul32(h1, "2246822507")
    h3 = f"xor({h2}, {h2} >> 13)"
    h4 = _mul32(h3, "3266489909")
    return f"xor({h4}, {h4} >> 16)"


_HASHED = _fmix(
    f"xor(CASE WHEN length(t) % 4 > 0 THEN xor({_FOLD}, {_TAIL}) ELSE {_FOLD} END, length(t))")

def token_buckets_sql(texts: str) -> str:
    """(t, bucket) for every distinct token of the ``tweet_text`` column of ``texts``."""
    return f"""
SELECT t, CAST(((CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) % 150 + 150) % 150
              AS INTEGER) AS bucket
FROM (SELECT t, {_HASHED} AS u FROM (SELECT DISTINCT unnest(
  regexp_extract_all(lower(coalesce(tweet_text, '')), '[a-z0-9_]+')) AS t FROM {texts}))"""


TOKEN_BUCKETS_SQL = token_buckets_sql("tweets")

_NAIVE_BAYES_MODEL_TEMPLATE = """
eligible AS (
  SELECT tw.id, tw.tweet_text, tw.tweet_url, tw.labels, tw.created_at, k.split,
         CASE WHEN tw.labels IS NULL THEN NULL
              WHEN len(list_filter(tw.labels, lambda x: x = 0)) >= 2 THEN 0 ELSE 1 END AS label
  FROM tweets tw JOIN (SELECT DISTINCT id, split FROM split_ids
                       WHERE id IN (SELECT id FROM manifest)) k ON tw.id = k.id),
rows AS (SELECT row_number() OVER () AS rid, * FROM eligible WHERE label IS NOT NULL),
buckets AS ({buckets}),
cells AS (
  SELECT r.rid, b.bucket, count(*) AS cnt
  FROM (SELECT rid, unnest(regexp_extract_all(lower(coalesce(tweet_text, '')),
                                              '[a-z0-9_]+')) AS t FROM rows) r
  JOIN buckets b ON b.t = r.t GROUP BY ALL),
m AS (SELECT count(*) AS m FROM rows WHERE split = 'train'),
idf AS (
  SELECT g.bucket, coalesce(d.df, 0) AS df, m.m,
         CASE WHEN coalesce(d.df, 0) >= 5 THEN ln((m.m + 1.0) / (d.df + 1.0)) ELSE 0.0 END AS w
  FROM (SELECT unnest(range(150)) AS bucket) g CROSS JOIN m
  LEFT JOIN (SELECT c.bucket, count(*) AS df FROM cells c JOIN rows r USING (rid)
             WHERE r.split = 'train' GROUP BY c.bucket) d USING (bucket)),
feats AS (SELECT c.rid, c.bucket, c.cnt, c.cnt * i.w AS x FROM cells c JOIN idf i USING (bucket)),
classes AS (SELECT label, count(*) AS nc FROM rows WHERE split = 'train' GROUP BY label),
sums AS (
  SELECT k.label, g.bucket, coalesce(sum(f.x), 0.0) AS s
  FROM classes k CROSS JOIN (SELECT unnest(range(150)) AS bucket) g
  LEFT JOIN (SELECT f.bucket, f.x, r.label FROM feats f JOIN rows r USING (rid)
             WHERE r.split = 'train') f ON f.label = k.label AND f.bucket = g.bucket
  GROUP BY ALL),
params AS (
  SELECT s.label, s.bucket, ln((k.nc + 1.0) / ((SELECT m FROM m) + 2.0)) AS log_prior,
         ln((s.s + 1.0) / (sum(s.s) OVER (PARTITION BY s.label) + 150.0)) AS log_likelihood
  FROM sums s JOIN classes k USING (label)),
scored AS (
  SELECT r.rid, r.id, r.label, r.tweet_text, r.labels,
         (SELECT max(log_prior) FROM params WHERE label = 0)
           + coalesce((SELECT sum(f.x * p.log_likelihood) FROM feats f JOIN params p
                       ON p.bucket = f.bucket AND p.label = 0 WHERE f.rid = r.rid), 0) AS score_0,
         (SELECT max(log_prior) FROM params WHERE label = 1)
           + coalesce((SELECT sum(f.x * p.log_likelihood) FROM feats f JOIN params p
                       ON p.bucket = f.bucket AND p.label = 1 WHERE f.rid = r.rid), 0) AS score_1
  FROM rows r WHERE r.split = '{scored_split}'),
predicted AS (
  SELECT *, CASE WHEN score_1 > score_0 THEN 1.0 ELSE 0.0 END AS prediction FROM scored)
"""


def naive_bayes_model_sql(scored_split: str = "test") -> str:
    """CTEs fitting the model on train rows and scoring the rows of ``scored_split``."""
    return _NAIVE_BAYES_MODEL_TEMPLATE.format(buckets=TOKEN_BUCKETS_SQL,
                                              scored_split=scored_split)


NAIVE_BAYES_MODEL_SQL = naive_bayes_model_sql("test")
_ROWS = NAIVE_BAYES_MODEL_SQL

SCORE_VAL_SPLIT_WITH_SAVED_MODEL_SQL = (
    f"WITH {naive_bayes_model_sql('val')} SELECT id, label, prediction FROM predicted")

HASHED_TERM_COUNTS_SQL = f"""
WITH buckets AS ({TOKEN_BUCKETS_SQL}),
r AS (SELECT row_number() OVER () AS rid, id,
             regexp_extract_all(lower(coalesce(tweet_text, '')), '[a-z0-9_]+') AS toks
      FROM tweets WHERE id IS NOT NULL),
t AS (SELECT rid, id, unnest(toks) AS t FROM r)
SELECT t.id, b.bucket, CAST(count(*) AS DOUBLE) AS count
FROM t JOIN buckets b ON b.t = t.t GROUP BY t.rid, t.id, b.bucket"""

HASH_BUCKET_COLLISIONS_SQL = f"""
WITH buckets AS ({TOKEN_BUCKETS_SQL}),
occ AS (SELECT t, count(*) AS n FROM (SELECT unnest(regexp_extract_all(
          lower(coalesce(tweet_text, '')), '[a-z0-9_]+')) AS t FROM tweets) GROUP BY t)
SELECT b.bucket, count(*) AS distinct_tokens, sum(o.n) AS occurrences,
       arg_min(o.t, (-o.n, o.t)) AS top_token
FROM occ o JOIN buckets b USING (t) GROUP BY b.bucket"""

IDF_WEIGHTS_SQL = f"""WITH {_ROWS}
SELECT CAST(bucket AS INTEGER) AS bucket, df AS doc_freq, m AS num_docs, w AS weight FROM idf"""

TFIDF_FEATURES_SQL = f"""WITH {_ROWS}
SELECT r.split, r.id, CAST(f.bucket AS INTEGER) AS bucket, f.x AS tfidf
FROM feats f JOIN rows r USING (rid) WHERE r.split IN ('train', 'test')"""

NAIVE_BAYES_PARAMETERS_SQL = f"""WITH {_ROWS}
SELECT CAST(label AS INTEGER) AS label, CAST(bucket AS INTEGER) AS bucket, log_prior,
       log_likelihood FROM params"""

SCORE_TEST_SPLIT_NAIVE_BAYES_SQL = f"""WITH {_ROWS}
SELECT id, label, score_0, score_1, prediction FROM predicted"""

CLASSIFY_TWEETS_NAIVE_BAYES_SQL = f"WITH {_ROWS} SELECT id, label, prediction FROM predicted"

PREDICTION_LABEL_PAIRS_SQL = f"""WITH {_ROWS}
SELECT prediction, CAST(label AS DOUBLE) AS label FROM predicted"""

CONFUSION_MATRIX_NAIVE_BAYES_SQL = f"""WITH {_ROWS}
SELECT label, prediction, count(*) AS rows FROM predicted GROUP BY ALL"""

MISCLASSIFIED_TEST_POSTS_SQL = f"""WITH {_ROWS}
SELECT id, tweet_text, labels, label, prediction FROM predicted WHERE prediction <> label"""

TEST_ACCURACY_NAIVE_BAYES_SQL = f"""WITH {_ROWS}
SELECT (SELECT m FROM m) AS n_train, count(*) AS n_test,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM predicted"""

_PER_CLASS = """
per_class AS (
  SELECT c.label, (SELECT count(*) FROM predicted p WHERE p.label = c.label) AS support,
         (SELECT count(*) FROM predicted p WHERE p.prediction = c.label) AS predicted_n,
         (SELECT count(*) FROM predicted p WHERE p.label = c.label AND p.prediction = c.label) AS tp
  FROM (SELECT unnest([0, 1]) AS label) c)"""

PER_CLASS_METRICS_NAIVE_BAYES_SQL = f"""WITH {_ROWS}, {_PER_CLASS}
SELECT CAST(label AS INTEGER) AS label, support,
       CASE WHEN predicted_n > 0 THEN tp / predicted_n END AS precision,
       CASE WHEN support > 0 THEN tp / support END AS recall,
       CASE WHEN support + predicted_n > 0 THEN 2.0 * tp / (support + predicted_n) END AS f1
FROM per_class"""

WEIGHTED_F1_NAIVE_BAYES_SQL = f"""WITH {_ROWS}, {_PER_CLASS}
SELECT sum(CASE WHEN support > 0 THEN support * 2.0 * tp / (support + predicted_n) ELSE 0 END)
         / (SELECT count(*) FROM predicted) AS weighted_f1,
       (SELECT avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FROM predicted) AS accuracy
FROM per_class"""

ACCOUNT_ERROR_RATE_SQL = f"""WITH {_ROWS}
SELECT account, count(*) AS posts,
       avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) AS error_rate,
       avg(label) AS hate_share
FROM (SELECT p.*, nullif(regexp_extract(t.tweet_url,
        '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)', 1), '') AS account
      FROM predicted p JOIN rows t USING (rid))
WHERE account IS NOT NULL GROUP BY account HAVING count(*) >= 10"""

ACCURACY_BY_VOTE_AGREEMENT_SQL = f"""WITH {_ROWS}
SELECT CASE WHEN labels IS NULL OR len(labels) <> 3
                 OR len(list_filter(labels, lambda x: x IS NULL)) > 0 THEN 'other'
            WHEN len(list_distinct(labels)) = 1 THEN 'unanimous'
            WHEN len(list_distinct(labels)) = 2 THEN 'two_one' ELSE 'all_different' END AS pattern,
       count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM predicted GROUP BY ALL"""

VOCABULARY_DRIFT_SQL = f"""
WITH {_ROWS},
feed AS (SELECT tweet_text FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL),
feed_buckets AS ({token_buckets_sql('feed')}),
feed_counts AS (
  SELECT b.bucket, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(lower(coalesce(tweet_text, '')), '[a-z0-9_]+')) AS t
        FROM feed) f JOIN feed_buckets b USING (t) GROUP BY b.bucket),
train_counts AS (
  SELECT c.bucket, sum(c.cnt) AS n FROM cells c JOIN rows r USING (rid)
  WHERE r.split = 'train' GROUP BY c.bucket),
joined AS (
  SELECT coalesce(t.bucket, f.bucket) AS bucket, coalesce(t.n, 0) AS train_tokens,
         coalesce(f.n, 0) AS feed_tokens
  FROM train_counts t FULL OUTER JOIN feed_counts f USING (bucket))
SELECT CAST(bucket AS INTEGER) AS bucket, CAST(train_tokens AS BIGINT) AS train_tokens,
       CAST(feed_tokens AS BIGINT) AS feed_tokens,
       train_tokens / sum(train_tokens) OVER () AS train_share,
       feed_tokens / sum(feed_tokens) OVER () AS feed_share,
       CASE WHEN train_tokens > 0 THEN (feed_tokens / sum(feed_tokens) OVER ())
            / (train_tokens / sum(train_tokens) OVER ()) END AS share_ratio
FROM joined"""

FEED_LABEL_DRIFT_WEEKLY_SQL = f"""
WITH {_ROWS},
train AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS train_posts,
         avg(label) AS train_hate_share
  FROM rows WHERE split = 'train' GROUP BY 1),
feed AS (
  SELECT CAST(date_trunc('week', arrived_at) AS DATE) AS week_start, count(*) AS feed_records,
         avg(CASE WHEN len(list_filter(labels, lambda x: x = 0)) >= 2 THEN 0 ELSE 1 END)
           AS feed_hate_share
  FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL GROUP BY 1)
SELECT coalesce(t.week_start, f.week_start) AS week_start,
       coalesce(t.train_posts, 0) AS train_posts, t.train_hate_share,
       coalesce(f.feed_records, 0) AS feed_records, f.feed_hate_share
FROM train t FULL OUTER JOIN feed f ON t.week_start = f.week_start"""
