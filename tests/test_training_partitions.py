"""However large the training split is, one task of a fit reads a bounded number of its rows."""

from functools import partial
from threading import Lock

import pytest
from pyspark.ml.linalg import Vectors

from hatesift.operators import features, models
from hatesift.plans import classification as cl


@pytest.mark.parametrize("job", [
    "compare_classifiers",
    "train_mlp_model",
    "classify_tweets_mlp_untuned",
])
def test_tasks_read_bounded_training_rows(spark, sf0001, monkeypatch, job):
    frames, make = [], cl.training_frame

    def recorded(rows):
        frame = make(rows)
        frames.append((rows.count(), frame.rdd.getNumPartitions()))
        return frame

    monkeypatch.setattr(cl, "ROWS_PER_PARTITION", 20)
    monkeypatch.setattr(cl, "training_frame", recorded)
    getattr(cl, job)(spark, sf0001).collect()
    assert frames and all(rows <= 20 * partitions for rows, partitions in frames)


def test_few_large_networks_are_fitted_at_once(spark, monkeypatch):
    """Each keeps a dense copy of its rows, so tuning on many rows holds few copies; all 31 fits are still made."""
    rows = spark.createDataFrame([(Vectors.dense([float(i % 2)] * features.NUM_FEATURES), i % 2, i % 5) for i in range(80)],
                                 ["rawFeatures", "label", "fold"])
    lock, running, at_once = Lock(), [0], []
    network = type(models.neural_network())
    plain = network._fit

    def counted(self, data):
        with lock:
            running[0] += 1
            at_once.append(running[0])
        try:
            return plain(self, data)
        finally:
            with lock:
                running[0] -= 1

    monkeypatch.setattr(network, "_fit", counted, raising=False)
    monkeypatch.setattr(models, "neural_network", partial(models.neural_network, max_iter=1))
    monkeypatch.setattr(cl, "ROWS_PER_PARTITION", 80 // (spark.sparkContext.defaultParallelism + 1))
    cl.tune_on({"train": rows, "test": rows})
    assert len(at_once) == 31 and max(at_once) <= cl.LARGE_FITS
