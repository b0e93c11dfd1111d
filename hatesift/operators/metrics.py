"""Evaluation tables computed with DataFrame aggregates.

Scored rows reduce to a confusion table of at most classes x classes rows
(partial aggregation happens before the shuffle), and every metric is
derived from it, so no metric pulls scored rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prediction_pairs(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """The two columns evaluators read, both as doubles."""
    return scored.select(F.col(prediction).cast("double").alias("prediction"),
                         F.col(label).cast("double").alias("label"))


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row per (label, prediction) pair that occurs, with its row count."""
    return (scored.groupBy(F.col(label).alias("label"),
                           F.col(prediction).cast("double").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _class_table(confusion: DataFrame, classes=None) -> DataFrame:
    """Per class: support (true rows), predicted rows and true positives."""
    c = confusion.withColumn("label_d", F.col("label").cast("double"))
    truth = c.groupBy(F.col("label_d").alias("cls")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("label_d") == F.col("prediction"), F.col("rows"))
              .otherwise(F.lit(0))).alias("tp"))
    predicted = c.groupBy(F.col("prediction").alias("cls")).agg(
        F.sum("rows").alias("predicted"))
    table = truth.join(predicted, "cls", "full_outer")
    if classes is not None:
        spark = confusion.sparkSession
        wanted = spark.createDataFrame([(float(k),) for k in classes], "cls double")
        table = wanted.join(table, "cls", "left")
    return table.select(
        "cls",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"))


def per_class_metrics(confusion: DataFrame, classes=(0, 1)) -> DataFrame:
    """Precision, recall and F1 per class; each null when its denominator is 0."""
    t = _class_table(confusion, classes)
    tp = F.col("tp").cast("double")
    return t.select(
        F.col("cls").cast("int").alias("label"),
        F.col("support"),
        F.when(F.col("predicted") > 0, tp / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, tp / F.col("support")).alias("recall"),
        F.when(F.col("support") + F.col("predicted") > 0,
               2 * tp / (F.col("support") + F.col("predicted"))).alias("f1"))


def summary(confusion: DataFrame) -> DataFrame:
    """One row: rows scored, accuracy and support-weighted F1.

    Weighted F1 sums, over true classes with rows, (n_c / n) * 2TP / (2TP + FP + FN);
    accuracy is the share of rows whose prediction equals the label. Both are
    null when nothing was scored.
    """
    t = _class_table(confusion)
    f1 = F.when(F.col("support") + F.col("predicted") > 0,
                2 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
    agg = t.agg(F.sum("support").alias("n"),
                F.sum("tp").alias("correct"),
                F.sum(F.col("support") * f1).alias("weighted"))
    return agg.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_test"),
        F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"),
        F.when(F.col("n") > 0, F.col("weighted") / F.col("n")).alias("weighted_f1"))


def accuracy_and_f1(scored: DataFrame, label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Convenience: ``summary`` straight from scored rows."""
    return summary(confusion_counts(scored, label, prediction))
