"""Two-class sentiment of posts: stemmed words, TF-IDF and logistic regression.

The word preparation is saved as the first stage of the model, which therefore
scores raw text anywhere.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from halyard.functions.porter import stem
from halyard.plans.news import score_with, stratified_split, word_list
from halyard.session import fresh_path

#: The target code of positive posts.
POSITIVE = 4
#: Every stem of the training posts is a feature; this is the longest vector
#: that MLlib can hold.
ALL_STEMS = 2 ** 31 - 1


@lru_cache(1 << 16)
def known_stem(word: str) -> str:
    """The word's stem, remembered for words that come again."""
    return stem(word)


@arrow_udf(ArrayType(StringType()))
def stem_words(words: pa.Array) -> pa.Array:
    """Stems of lists of words. Each different word of a batch becomes a Python
    string once; the lists themselves stay in Arrow."""
    coded = words.values.dictionary_encode()
    stems = pa.array([known_stem(w) for w in coded.dictionary.to_pylist()], pa.string())
    return pa.ListArray.from_arrays(words.offsets, stems.take(coded.indices))


class StemmedWords(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Stems of a text's words without stop words; none for a null text."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.coalesce(F.col(self.getInputCol()), F.lit(""))
        return dataset.withColumn(self.getOutputCol(), stem_words(word_list(text)))


def train_sentiment(posts: DataFrame, model_path: str, report_path: str, c: float = 1.0,
                    seed: int = 42) -> DataFrame:
    """Fit on a stratified 80% of ``posts`` (``article_id``, ``text``,
    ``target``: 4 positive, 0 negative).

    Saves the model with its word preparation at ``model_path`` and the accuracy
    on training and test posts at ``report_path``, two folders that must not
    exist yet. Returns every post with its split, target (1 or 0), the
    probability of 1 and the prediction. Null and empty texts count as posts
    without words."""
    spark = posts.sparkSession
    words = StemmedWords(inputCol="text", outputCol="_stems")
    coded = posts.select("article_id", "text", F.when(F.col("target") == POSITIVE, 1).otherwise(0).alias("target"))
    path = fresh_path(spark, "sentiment_posts")
    words.transform(stratified_split(coded, "target", "article_id", seed=seed)).drop("text").write.parquet(path)
    data = spark.read.parquet(path)
    train = data.where(F.col("split") == "train")

    tf = CountVectorizer(inputCol="_stems", outputCol="_tf", vocabSize=ALL_STEMS).fit(train)
    idf = IDF(inputCol="_tf").fit(tf.transform(train)).idf.toArray() + 1
    weigh = ElementwiseProduct(scalingVec=Vectors.dense(np.asarray(idf)), inputCol="_tf", outputCol="_tfidf")
    features = PipelineModel(stages=[tf, weigh, Normalizer(p=2.0, inputCol="_tfidf", outputCol="features")])
    fitted = LogisticRegression(
        featuresCol="features", labelCol="target", regParam=1.0 / (c * train.count()), standardization=False,
        maxIter=200, probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred",
    ).fit(features.transform(train))
    PipelineModel(stages=[words, *features.stages, fitted]).save(model_path)

    scored = score_with(PipelineModel(stages=[*features.stages, fitted]), data).select(
        "article_id", "split", "target", "probability", "predicted")
    (scored.groupBy("split").agg(F.count(F.lit(1)).alias("posts"),
                                 F.avg((F.col("target") == F.col("predicted")).cast("double")).alias("accuracy"))
     .write.parquet(report_path))
    return scored
