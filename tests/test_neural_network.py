"""Networks trained side by side equal those that MLlib trains one by one."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from hatesift.operators import features, models, tuning


@pytest.fixture(scope="module")
def rows(spark):
    """Counts invented for the test, some stored as dense vectors, in partitions that do not fill their last block."""
    random = np.random.default_rng(5)
    data = []
    for i in range(700):
        label = int(random.random() < 0.4)
        cells = np.unique(random.integers(0, 100, 8) + 50 * label)
        vector = Vectors.sparse(features.NUM_FEATURES, cells.tolist(), random.integers(1, 4, len(cells)).astype(float).tolist())
        data.append((Vectors.dense(vector.toArray()) if i % 3 == 0 else vector, label, i % 5))
    return spark.createDataFrame(data, ["features", "label", "fold"]).repartition(3).cache()


def by_mllib(network, params):
    """MLlib's own fit with the same parameters."""
    plain = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label")
    chosen = network.copy(params)
    for param in chosen.params:
        if chosen.isSet(param):
            plain.set(plain.getParam(param.name), chosen.getOrDefault(param))
    return plain


def test_every_candidate_gets_the_weights_of_its_own_fit(rows):
    network = models.neural_network()
    grid = tuning.mlp_grid(network)
    found = dict(network.fitMultiple(rows, grid))
    assert sorted(found) == list(range(6))
    for i, params in enumerate(grid):
        want = by_mllib(network, params).fit(rows)
        assert found[i].weights.toArray() == pytest.approx(want.weights.toArray(), abs=1e-7)
        assert (found[i].getSolver(), found[i].getStepSize(), found[i].getMaxIter()) == (
            params[network.solver], params[network.stepSize], 10)


def test_candidates_share_their_passes_over_the_rows(rows, monkeypatch):
    """Six networks read the rows as often as the one that needs most steps, not six times as often."""
    passes, reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", lambda self, *rest: passes.append(1) or reduce(self, *rest))
    network = models.neural_network()
    network.fit(rows)
    alone = len(passes)
    list(network.fitMultiple(rows, tuning.mlp_grid(network)))
    assert 10 <= alone == len(passes) - alone
