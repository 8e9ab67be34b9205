"""Networks trained on counted rows."""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from halyard.operators.networks import _loss_and_gradient, fit_network


def test_counted_rows_train_like_repeated_ones(spark):
    # one input differs from the other: no single layer can tell
    rows = spark.createDataFrame([(0., 0., 0, 3), (0., 1., 1, 2), (1., 0., 1, 1), (1., 1., 0, 4), (1., 1., 1, 1)], "a double, b double, y int, n int")
    counted = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    repeated = counted.withColumn("n", F.explode(F.sequence(F.lit(1), "n"))).withColumn("n", F.lit(1))
    scores = []
    for table in (counted, repeated):
        p = fit_network(table, "y", "n", (8, 4), steps=100)
        scores.append([r.p[1] for r in counted.orderBy("a", "b", "y").select(p("features").alias("p")).collect()])
    np.testing.assert_allclose(scores[0], [0, 1, 1, 0.2, 0.2], atol=0.03)
    np.testing.assert_allclose(scores[0], scores[1], atol=0.03)


def test_gradient():
    rng = np.random.default_rng(1)
    sizes, x, y, n = [3, 4, 2], rng.normal(size=(5, 3)), np.array([0, 1, 1, 0, 1]), np.array([1., 2, 3, 1, 5])
    w = rng.normal(size=4 * 4 + 5 * 2)
    loss = lambda v: _loss_and_gradient(v, sizes, x, y, n)[0]
    steps = np.eye(len(w)) * 1e-6
    np.testing.assert_allclose(_loss_and_gradient(w, sizes, x, y, n)[1:], [(loss(w + s) - loss(w - s)) / 2e-6 for s in steps], atol=1e-5)
