"""The perceptron trained on sparse rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from tarmac.models import estimators as est


def _rows(spark, n: int = 1000, slots: int = 40):
    """Rows with a few set slots; some are stored dense."""
    draw = np.random.default_rng(7)
    rows = []
    for i in range(n):
        a, b, x = int(draw.integers(1, 20)), int(draw.integers(20, slots)), float(draw.normal())
        v = Vectors.sparse(slots, {0: x, a: 1.0, b: 1.0})
        rows.append((Vectors.dense(v.toArray()) if i % 10 == 0 else v, int(a % 3 if x > -1 else b % 3)))
    return spark.createDataFrame(rows, ["features", "label"]).repartition(3).cache()


def test_same_weights_as_training_on_dense_rows(spark):
    rows = _rows(spark)
    mine = est.mlp_classifier(40)
    dense = MultilayerPerceptronClassifier(layers=[40, 5, 4, 3], maxIter=10, blockSize=128, tol=1e-6, seed=est.SEED)
    np.testing.assert_allclose(mine.fit(rows).weights.toArray(), dense.fit(rows).weights.toArray(), rtol=1e-6, atol=1e-8)


def test_training_keeps_no_dense_copy_of_the_rows(spark, monkeypatch):
    """Whatever MLlib's own training is given is turned into dense blocks, so it may not get the table."""
    given, fit = [], MultilayerPerceptronClassifier._fit

    def watched(self, dataset):
        given.append(dataset.count())
        return fit(self, dataset)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit", watched)
    model = est.mlp_classifier(40).fit(_rows(spark))
    assert max(given, default=1000) == 1
    assert model.getMaxIter() == 10
