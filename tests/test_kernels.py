"""Kernel maps ahead of a linear classifier, and resampling inside a fit."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql import functions as F

from halyard.operators.kernels import RandomFourierFeatures, ResampledPipeline


def rings(spark, n, seed):
    rng = np.random.default_rng(seed)
    label = (np.arange(n) % 5 == 0).astype(float)  # the inner ring has fewer points
    angle, radius = rng.uniform(0, 2 * np.pi, n), np.where(label == 1, 1.0, 2.0) + rng.normal(0, 0.1, n)
    return spark.createDataFrame(np.column_stack((radius * np.cos(angle), radius * np.sin(angle), label)).tolist(), "x double, y double, label double")


def test_rings_are_learnt_and_the_sampler_stays_out_of_the_model(spark, tmp_path):
    seen = []

    def balanced(rows):
        copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, 4).otherwise(1))))
        seen.append({r["label"]: r["count"] for r in copies.groupBy("label").count().collect()})
        return copies

    train, test = rings(spark, 600, 1), rings(spark, 500, 2)
    model = ResampledPipeline(
        [VectorAssembler(inputCols=["x", "y"], outputCol="raw"), MinMaxScaler(inputCol="raw", outputCol="scaled"),
         RandomFourierFeatures(inputCol="scaled", outputCol="features", gamma=8.0)],
        balanced, [LinearSVC(regParam=1e-3, maxIter=60)]).fit(train)
    assert seen == [{0.0: 480, 1.0: 480}]
    model.write().save(str(tmp_path / "model"))
    scored = PipelineModel.load(str(tmp_path / "model")).transform(test).cache()
    assert scored.count() == 500 and len(seen) == 1
    assert scored.where("prediction = label").count() >= 475
    assert scored.select("prediction").collect() == model.transform(test).select("prediction").collect()
