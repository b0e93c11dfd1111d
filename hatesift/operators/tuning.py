"""Cross-validated grid search with deterministic, key-derived folds.

Folds come from a hash of what each row holds, so the same rows always get the
same folds, however they are stored, and a lost executor recomputes exactly
the rows it lost. Each candidate is fitted on four folds
and scored on the fifth; the best mean score (first in grid order on ties)
is refitted on all rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hatesift.operators.copies import numbered_copies

NUM_FOLDS = 5
# So many copies of a row share a fold; more of them are dealt over several.
COPIES_TOGETHER = 10


def fold_of(key: Column, num_folds: int = NUM_FOLDS, seed: int = 0) -> Column:
    """Fold number 0..num_folds-1 from a hash of the row identity."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_folds)).cast("int")


def assign_folds(df: DataFrame, key: Column, num_folds: int = NUM_FOLDS,
                 fold_col: str = "fold", seed: int = 0) -> DataFrame:
    """Append a fold column derived from a hash of the row identity ``key``."""
    return df.withColumn(fold_col, fold_of(key, num_folds, seed))


def fold_rows(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Append ``fold``, from the row's content and, for much repeated rows, the copy's number.

    Copies of a post in both the fitted and the scored part would inflate the
    score, so they share a fold, unless they are enough to unbalance the folds.
    """
    group = F.floor(F.col("copy") / COPIES_TOGETHER)
    return (assign_folds(numbered_copies(df), F.xxhash64(*df.columns, group), num_folds)
            .drop("copy"))


def mlp_grid(mlp) -> list:
    """Solver gd or l-bfgs crossed with step size 0.03, 0.02, 0.01, in that order."""
    return (ParamGridBuilder()
            .addGrid(mlp.solver, ["gd", "l-bfgs"])
            .addGrid(mlp.stepSize, [0.03, 0.02, 0.01])
            .build())


def weighted_f1_evaluator() -> MulticlassClassificationEvaluator:
    """Support-weighted F1 over the true classes, the tuning objective."""
    return MulticlassClassificationEvaluator(metricName="f1", labelCol="label",
                                             predictionCol="prediction")


def cross_validate(features, classifier, param_maps: list, rows: DataFrame,
                   num_folds: int = NUM_FOLDS, fold_col: str = "fold",
                   evaluator=None, parallelism: int = 1, fold_parallelism: int = 1):
    """Mean validation score of each candidate over the folds, and the refitted best model.

    ``features`` is an estimator (IDF, say) refitted on each fold's training
    part; the grid only varies ``classifier``, so each fold fits its feature
    model once, caches the fold's features and fits every candidate on them.
    ``rows`` must carry ``fold_col``. Returns (scores, best_index, best_model),
    where scores lists the mean metric per candidate in grid order and
    best_model is a ``PipelineModel`` of the feature model and the classifier,
    both refitted on all rows.

    Every candidate is fitted on every fold; a classifier with its own
    ``fitMultiple`` may train a fold's candidates side by side. ``parallelism``
    bounds the folds, fits and scorings running at once; ``fold_parallelism``
    bounds how many folds' features are cached at once (memory grows with it,
    about one copy of ``rows`` per fold).
    """
    from pyspark import StorageLevel
    from pyspark.ml import Pipeline

    evaluator = evaluator or weighted_f1_evaluator()
    keep = [classifier.getFeaturesCol(), classifier.getLabelCol()]
    candidates = range(len(param_maps))
    by_fold: dict = {}

    def prepare(i: int):
        fold_model = features.fit(rows.filter(F.col(fold_col) != i))
        level = StorageLevel.MEMORY_AND_DISK
        train = fold_model.transform(rows.filter(F.col(fold_col) != i)).select(*keep).persist(level)
        valid = fold_model.transform(rows.filter(F.col(fold_col) == i)).select(*keep).persist(level)
        return train, valid

    def start_fits(i: int):
        return classifier.fitMultiple(prepared[i][0], param_maps)

    def score(i: int) -> tuple:
        candidate, model = next(fits[i])
        return (i, candidate), evaluator.evaluate(model.transform(prepared[i][1]))

    step = max(1, fold_parallelism)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for start in range(0, num_folds, step):
            group = list(range(start, min(num_folds, start + step)))
            prepared = dict(zip(group, pool.map(prepare, group)))
            try:
                fits = dict(zip(group, pool.map(start_fits, group)))
                by_fold.update(pool.map(score, [i for i in group for _ in candidates]))
            finally:
                for train, valid in prepared.values():
                    train.unpersist()
                    valid.unpersist()
    means = [sum(by_fold[(i, k)] for i in range(num_folds)) / num_folds for k in candidates]
    best = max(range(len(means)), key=lambda j: (means[j], -j))
    best_model = Pipeline(stages=[features, classifier]).fit(rows, param_maps[best])
    return means, best, best_model


def scores_table(spark: SparkSession, param_maps: list, means: list, best: int,
                 columns: dict) -> DataFrame:
    """Candidates as rows: the chosen parameter values, the mean score and ``chosen``.

    ``columns`` maps an output column to (param, Spark data type).
    """
    fields = [T.StructField(name, kind) for name, (_, kind) in columns.items()]
    fields += [T.StructField("avg_f1", T.DoubleType()),
               T.StructField("chosen", T.BooleanType())]
    rows = []
    for j, pm in enumerate(param_maps):
        values = [pm[param] for param, _ in columns.values()]
        rows.append((*values, float(means[j]), j == best))
    return spark.createDataFrame(rows, T.StructType(fields))
