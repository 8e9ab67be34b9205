"""Support-vector churn classifiers with linear, radial and polynomial kernels.

The kernels are feature maps ahead of a linear classifier. Each fold's rows are
scaled and balanced once; then all candidates are fitted in the same passes.
"""

from __future__ import annotations

from pyspark import RDD, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import MinMaxScaler, PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.kernels import RandomFourierFeatures, ResampledPipeline, fourier_features, squares_and_products
from halyard.operators.margins import margin_accuracies
from halyard.operators.networks import matrix_blocks
from halyard.plans.churn_models import (K_FOLDS, LABEL, category_levels, encoder_stages, feature_names, folded_table, in_parallel,
                                        sized, smote)
from halyard.session import fresh_path

KERNELS = ("linear", "rbf", "poly")
PENALTIES = (0.01, 0.1, 0.5, 1.0)
RADIAL = {"gamma": 1.0, "size": 128}
# what kernel_stages maps vectors to, for blocks of rows
KERNEL_MAPS = {"linear": lambda x: x, "rbf": lambda x: fourier_features(x, **RADIAL), "poly": squares_and_products}


def kernel_stages(kernel: str, c: float, rows: int) -> list:
    """Feature map and classifier on the vectors in ``scaled``; ``c`` weighs
    the errors of ``rows`` training rows against the margin."""
    maps = {"linear": [], "rbf": [RandomFourierFeatures(inputCol="scaled", outputCol="mapped", **RADIAL)],
            "poly": [PolynomialExpansion(degree=2, inputCol="scaled", outputCol="mapped")]}[kernel]
    return [*maps, LinearSVC(featuresCol="mapped" if maps else "scaled", labelCol=LABEL, regParam=1 / (c * max(rows, 1)), maxIter=30)]


def scaling(table: DataFrame) -> list:
    return [*encoder_stages(category_levels(table)), MinMaxScaler(inputCol="raw_features", outputCol="scaled")]


def balanced(scaled: DataFrame) -> DataFrame:
    """Both classes in equal numbers, with synthetic rows of the rarer one."""
    size = len(feature_names(category_levels(scaled)))
    rows = scaled.select("subscription_id", LABEL, vector_to_array("scaled").alias("x"))
    return smote(rows, features="x", size=size).select(LABEL, array_to_vector("features").alias("scaled"))


def compare_kernels(train: DataFrame, folds: int = K_FOLDS) -> list[tuple[str, float, float]]:
    """Kernel, c and mean accuracy over the folds of every candidate, best
    first. Nothing is fitted on the rows that judge it."""
    stages = scaling(train)

    def prepared(fold: int) -> list[RDD]:
        own = train.where(F.col("fold") != fold)
        scaler = Pipeline(stages=stages).fit(own)
        out = []
        for rows in (balanced(scaler.transform(own)), scaler.transform(train.where(F.col("fold") == fold))):
            rows, _ = sized(rows.select("scaled", LABEL))
            out.append(matrix_blocks(rows).map(lambda block: (fold, block)).persist(StorageLevel.MEMORY_AND_DISK))
            out[-1].count()
            rows.unpersist()
        return out

    rows, held = zip(*in_parallel([lambda f=f: prepared(f) for f in range(folds)]))
    context = train.sparkSession.sparkContext
    accuracies = margin_accuracies(context.union(list(rows)), context.union(list(held)), {k: KERNEL_MAPS[k] for k in KERNELS}, PENALTIES)
    for part in (*rows, *held):
        part.unpersist()
    return sorted(((k, c, sum(accuracies.get((f, k, c), 0.0) for f in range(folds)) / folds) for k in KERNELS for c in PENALTIES),
                  key=lambda r: (-r[2], r[1], r[0]))


def kernel_svm_of(table: DataFrame, out: str) -> DataFrame:
    """Choose a kernel on the training rows, refit it on all of them and score
    every subscription with the saved model. ``out`` gets the model and the
    accuracies of all candidates (``comparison``)."""
    spark = table.sparkSession
    table = table.withColumn("split", F.when(F.col("eligible"), F.col("split")))
    train, _ = sized(table.where("split = 'train'"))
    ranked = compare_kernels(train)
    spark.createDataFrame(ranked, "kernel string, c double, accuracy double").write.parquet(out + "/comparison")
    kernel, c, _ = ranked[0]
    majority = train.groupBy(LABEL).count().agg(F.max("count")).first()[0]
    ResampledPipeline(scaling(train), balanced, kernel_stages(kernel, c, 2 * majority)).fit(train).write().save(out + "/model")
    train.unpersist()
    scored = PipelineModel.load(out + "/model").transform(table)
    margin = vector_to_array("rawPrediction")[1]
    return scored.select("subscription_id", "split", LABEL, F.lit(kernel).alias("kernel"), F.lit(c).alias("c"),
                         margin.alias("margin"), (margin > 0).cast("int").alias("predicted"))


def churn_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_svm_of(folded_table(spark, data_dir), fresh_path(spark, "churn_svm"))
