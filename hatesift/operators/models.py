"""The four text classifiers and the pipeline that feeds them.

Defaults are the project's settings:

* neural network   layers features-64-16-2, 10 iterations, block 128, seed 1234
* linear SVM       hinge loss, 10 iterations, regularisation 0.1
* logistic         elastic net, 10 iterations, regularisation 0.3, L1 share 0.8
* naive Bayes      multinomial, smoothing 1 (closed form; ties go to class 0)

Every model reads ``features`` and ``label`` and appends ``rawPrediction``
and ``prediction`` (plus ``probability`` where the model has one).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatesift.operators import features as fx
from hatesift.operators.neural_network import NeuralNetwork

HIDDEN_LAYERS = (64, 16)
NUM_CLASSES = 2


def neural_network(num_features: int = fx.NUM_FEATURES, solver: str = "l-bfgs",
                   step_size: float = 0.03, max_iter: int = 10, block_size: int = 128,
                   seed: int = 1234) -> NeuralNetwork:
    """Feed-forward network features-64-16-2 (sigmoid hidden layers, softmax output)."""
    return NeuralNetwork(
        layers=[num_features, *HIDDEN_LAYERS, NUM_CLASSES], maxIter=max_iter,
        blockSize=block_size, seed=seed, solver=solver, stepSize=step_size,
        featuresCol=fx.FEATURES_COL, labelCol="label")


def linear_svm(max_iter: int = 10, reg_param: float = 0.1) -> LinearSVC:
    """Linear support-vector classifier (hinge loss, intercept, threshold 0 on the margin)."""
    return LinearSVC(maxIter=max_iter, regParam=reg_param,
                     featuresCol=fx.FEATURES_COL, labelCol="label")


def logistic_regression(max_iter: int = 10, reg_param: float = 0.3,
                        elastic_net: float = 0.8) -> LogisticRegression:
    """Binomial elastic-net logistic regression (threshold 0.5 on the probability)."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param,
                              elasticNetParam=elastic_net, family="binomial",
                              featuresCol=fx.FEATURES_COL, labelCol="label")


class TwoClassNaiveBayes(NaiveBayes):
    """Naive Bayes that knows classes 0 and 1 even when all training rows are of one class.

    Both classes get an empty row whose weight is too small to change any sum.
    """

    def _fit(self, dataset: DataFrame):
        features, label = self.getFeaturesCol(), self.getLabelCol()
        rows = dataset.select(features, F.col(label).cast("double").alias(label), F.lit(1.0).alias("weight"))
        empty = SparseVector(rows.select(features).first()[0].size, {})
        both = dataset.sparkSession.createDataFrame([(empty, float(c), 1e-100) for c in range(NUM_CLASSES)], rows.schema)
        return super(TwoClassNaiveBayes, self.copy({self.weightCol: "weight"}))._fit(rows.unionByName(both))


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes over classes 0 and 1 with additive smoothing."""
    return TwoClassNaiveBayes(smoothing=smoothing, modelType="multinomial",
                      featuresCol=fx.FEATURES_COL, labelCol="label")


CLASSIFIERS = {
    "mlp": neural_network,
    "linear_svm": linear_svm,
    "logistic": logistic_regression,
    "naive_bayes": naive_bayes,
}


def text_pipeline(classifier, text_col: str = "tweet_text",
                  num_features: int = fx.NUM_FEATURES,
                  min_doc_freq: int = fx.MIN_DOC_FREQ) -> Pipeline:
    """Tokenize, hash, weight by IDF and classify, as one estimator."""
    return Pipeline(stages=[*fx.count_stages(text_col, num_features),
                            fx.idf_stage(min_doc_freq), classifier])


def weighted_pipeline(classifier, min_doc_freq: int = fx.MIN_DOC_FREQ) -> Pipeline:
    """IDF and classifier over rows that already carry hashed counts.

    Tokens and counts do not depend on training data, so tuning computes them
    once; the IDF weights are still refitted with every classifier.
    """
    return Pipeline(stages=[fx.idf_stage(min_doc_freq), classifier])


def fit(estimator, rows: DataFrame) -> PipelineModel:
    """Fit on rows with a non-null label, failing clearly when there are none."""
    training = rows.filter(F.col("label").isNotNull())
    if training.isEmpty():
        raise ValueError("no labelled training rows to fit on")
    return estimator.fit(training)


def with_class_scores(scored: DataFrame, column: str = "rawPrediction",
                      prefix: str = "score_") -> DataFrame:
    """Unpack a two-class score vector into ``score_0`` and ``score_1``."""
    scores = vector_to_array(F.col(column))
    return (scored.withColumn(f"{prefix}0", F.get(scores, 0))
            .withColumn(f"{prefix}1", F.get(scores, 1)))


def positive_probability(column: str = "probability"):
    """The probability of class 1 from a probability vector."""
    return F.get(vector_to_array(F.col(column)), 1)
