"""Kernel feature maps and a pipeline that resamples its training rows.

A linear classifier on mapped features separates what a kernel machine would
separate, and trains at any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf


def fourier_features(x: np.ndarray, gamma: float = 1.0, size: int = 256, seed: int = 7) -> np.ndarray:
    """Random features of the rows whose dot products approximate exp(-gamma |x - y|²)."""
    rng = np.random.default_rng(seed)
    turn = rng.uniform(0, 2 * np.pi, size)
    directions = rng.normal(0, np.sqrt(2 * gamma), (x.shape[1], size))
    return float(np.sqrt(2 / size)) * np.cos(x @ directions.astype(x.dtype) + turn.astype(x.dtype))


def squares_and_products(x: np.ndarray) -> np.ndarray:
    """The columns and the products of any two of them, each with itself included."""
    i, j = np.triu_indices(x.shape[1])
    columns = np.ascontiguousarray(x.T)  # whole columns multiply several times faster
    return np.vstack((columns, columns[i] * columns[j])).T


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Features whose dot products approximate exp(-gamma |x - y|²).

    The random directions follow from the seed, so a saved transformer needs its
    parameters only."""

    gamma = Param(Params._dummy(), "gamma", "how fast similarity falls with distance", TypeConverters.toFloat)
    size = Param(Params._dummy(), "size", "number of features", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, gamma=1.0, size=256, seed=7):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(gamma=1.0, size=256, seed=7)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        gamma, size, seed = self.getOrDefault("gamma"), self.getOrDefault("size"), self.getOrDefault("seed")

        @pandas_udf("array<double>")
        def mapped(rows: pd.Series) -> pd.Series:
            x = np.vstack(rows.to_numpy()) if len(rows) else np.zeros((0, 1))
            return pd.Series(list(fourier_features(x, gamma, size, seed)))

        return dataset.withColumn(self.getOutputCol(), array_to_vector(mapped(vector_to_array(self.getInputCol()))))


class ResampledPipeline(Estimator):
    """Fits ``before``, resamples the transformed rows and fits ``after`` on
    them. The fitted model has no sampler: it scores every row as it is."""

    def __init__(self, before: list, sampler: Callable[[DataFrame], DataFrame], after: list):
        super().__init__()
        self.before, self.sampler, self.after = before, sampler, after

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        prepared = Pipeline(stages=self.before).fit(dataset)
        rows = self.sampler(prepared.transform(dataset)).cache()
        try:
            return PipelineModel([*prepared.stages, *Pipeline(stages=self.after).fit(rows).stages])
        finally:
            rows.unpersist()
