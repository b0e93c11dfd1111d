import os
import random

import numpy as np
import pytest
from pyspark.sql.types import StructType

from hatesift.operators import features as fx
from hatesift.operators import models


@pytest.mark.parametrize("only", [0, 1])
def test_naive_bayes_knows_both_classes_from_rows_of_one(spark, only):
    rows = fx.add_counts(spark.createDataFrame([(f"word{i} text", only) for i in range(20)], "tweet_text string, label int"))
    model = models.fit(models.weighted_pipeline(models.naive_bayes()), rows)
    pi = model.stages[-1].pi.toArray()
    assert pi[only] == pytest.approx(np.log(21 / 22)) and pi[1 - only] == pytest.approx(np.log(1 / 22))
    assert {r["prediction"] for r in model.transform(rows).collect()} == {float(only)}
