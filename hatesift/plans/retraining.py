"""Jobs that judge labels and models by training on other rows: which labels to doubt, when to retrain."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatesift.functions.labels import majority_label
from hatesift.functions.time import utc_day
from hatesift.operators import bucket_totals as bt
from hatesift.operators import feed as fd
from hatesift.operators import features as fx
from hatesift.operators import metrics, models
from hatesift.operators.model_store import publish, save_version
from hatesift.plans.classification import labelled_rows, split_counts
from hatesift.plans.common import load_inputs, write_table
from hatesift.session import new_run_dir


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts whose label a model fitted without their id contradicts, with the margin of its verdict.

    The further the margin is from 0, the more doubtful the label.
    """
    train = split_counts(spark, data_dir, new_run_dir(spark, "suspect_labels"), ("train",),
                         without=("tweet_text", "tweet_url"))["train"]
    judged = bt.leave_one_out(train).withColumn("margin", bt.margin(fx.COUNTS_COL, "odds", "prior"))
    return (judged.filter((F.col("margin") > 0).cast("int") != F.col("label"))
            .select("id", "labels", "label", "margin"))


def monthly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a model retrained at the start of each UTC month would have judged that month's posts."""
    src = load_inputs(spark, data_dir)
    posts = (src.posts.join(src.manifest.select("id").distinct(), "id", "left_semi")
             .select(F.trunc(utc_day("created_at"), "month").alias("month"), "tweet_text", majority_label("labels").alias("label"))
             .filter("label IS NOT NULL AND month IS NOT NULL"))
    counted = write_table(fx.add_counts(posts).drop("tweet_text", fx.TOKENS_COL),
                          f"{new_run_dir(spark, 'monthly_backtest')}/counts")
    # one model per month of the calendar
    scored = counted.join(F.broadcast(bt.monthly_models(counted)), "month").withColumn(
        "prediction", (bt.margin(fx.COUNTS_COL, "odds", "prior") > 0).cast("int"))
    n, hits = F.count(F.lit(1)), lambda c: F.count_if((F.col("label") == c) & (F.col("prediction") == c))
    f1 = lambda c: (F.count_if(F.col("label") == c) / n) * F.coalesce(
        2 * hits(c) / F.nullif(F.count_if(F.col("label") == c) + F.count_if(F.col("prediction") == c), F.lit(0)), F.lit(0.0))
    return scored.groupBy("month", "n_train").agg(
        n.alias("n_test"), ((hits(0) + hits(1)) / n).alias("accuracy"), (f1(0) + f1(1)).alias("weighted_f1"))


def newly_annotated(feed: DataFrame, split_ids: DataFrame) -> DataFrame:
    """(id, tweet_text, label) of the latest valid feed record of each id that no val or test list holds."""
    held_out = split_ids.filter(F.col("split").isin("val", "test")).select("id").distinct()
    latest = fd.latest_records(fd.valid_records(fd.scan_feed_lines(feed)), ["tweet_text", "labels"])
    return (latest.join(held_out, "id", "left_anti")
            .select("id", "rec.tweet_text", majority_label("rec.labels").alias("label")))


def retrain_with_feed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit the text model with and without new feed records, publish the better one, and report both.

    Both models are saved in ``store`` (a fresh run folder by default), from
    which ``model_store.load_published`` gives scoring jobs the published one.
    """
    src, run_dir = load_inputs(spark, data_dir), new_run_dir(spark, "retrain")
    store = store or f"{run_dir}/models"
    new = write_table(fx.add_counts(newly_annotated(src.feed, src.split_ids)).select("id", "label", fx.COUNTS_COL),
                      f"{run_dir}/new_records")
    # posts meet the new ids where they met the split lists, so that their counts need no shuffle of their own
    rows = (labelled_rows(spark, data_dir).filter("label IS NOT NULL").select("split", "id", "tweet_text", "label")
            .join(new.select("id", F.lit(True).alias("renewed")), "id", "left"))
    counts = write_table(fx.add_counts(rows).drop("id", "tweet_text", fx.TOKENS_COL), f"{run_dir}/counts", partition_by=["split"])
    train, val, test = (counts.filter(F.col("split") == s).select("label", fx.COUNTS_COL, "renewed") for s in ("train", "val", "test"))
    training = {"current": train, "refreshed": train.filter("renewed IS NULL").drop("renewed").unionByName(new.drop("id"))}

    version = run_dir.rsplit("-", 1)[-1]
    reports = []
    for name, rows in training.items():
        model = models.fit(models.weighted_pipeline(models.naive_bayes()), rows)
        save_version(PipelineModel([*fx.count_stages(), *model.stages]), store, f"{version}-{name}")
        on_val, on_test = (metrics.accuracy_and_f1(model.transform(part)).first() for part in (val, test))
        reports.append([name, rows.count(), on_val["weighted_f1"], on_test["accuracy"]])
    better = None not in (reports[0][2], reports[1][2]) and reports[1][2] > reports[0][2]
    chosen = "refreshed" if better else "current"
    publish(spark, store, f"{version}-{chosen}")
    return spark.createDataFrame([(*r, r[0] == chosen) for r in reports],
                                 "model string, n_train long, val_f1 double, test_accuracy double, published boolean")
