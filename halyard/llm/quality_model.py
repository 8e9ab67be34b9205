"""A learned quality score from document statistics.

A Gaussian kernel over a few standardised statistics separates clean text from
junk; random Fourier features stand in for the kernel, so that the fit is a
ridge regression with a fixed number of terms. Each task sums the normal
equations of its rows, Spark adds those sums up, and the driver solves one small
system. Isotonic calibration then turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.symbols import text_steps
from halyard.llm.text_stats import text_counts
from halyard.session import fresh_path
from halyard.sources.tables import table_path

FEATURES, WIDTH, RIDGE, SEED = 192, 2.5, 1e-3, 11
#: Calibration works on this many bins of fitted values.
BINS = 2000


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of shares and log sizes per text."""
    c = {k: v.astype(float) for k, v in text_counts(data, bounds).items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]), chars / words, c["n_repeat_words"] / words, c["n_stutters"] / words,
        np.log1p(words / lines), c["n_dup_lines"] / lines, np.minimum(c["n_marks"] / words, 2),
        c["n_shouts"] / words, c["n_symbols"] / chars, c["n_upper"] / chars, c["n_lower"] / chars,
        c["n_digits"] / chars], axis=1)


def fourier(x: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows, and a constant."""
    rng = np.random.default_rng(SEED)
    turn = rng.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
    phase = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(np.clip(x, -8, 8) @ turn + phase), np.ones((len(x), 1))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("stats").flatten().to_numpy()
    return flat.reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 12))


def normal_equations(train: DataFrame, mean: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of features times features and features times labels, added up
    within each task and then over all tasks."""
    size = FEATURES + 1

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = fourier((_matrix(batch) - mean) / spread)
            total += z.T @ np.hstack([z, batch.column("label").to_numpy()[:, None]])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    rows = train.mapInArrow(part, "cell long, value double").groupBy("cell").agg(F.sum("value")).toPandas()
    total = np.zeros(size * (size + 1))
    total[rows.iloc[:, 0]] = rows.iloc[:, 1]
    total = total.reshape(size, size + 1)
    return total[:, :-1], total[:, -1]


def isotonic(value: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps closest to the labels: neighbours that fall are pooled.
    ``value`` is ascending; returns each pool's mean value and mean label."""
    pools: list[list[float]] = []
    for x, y, w in zip(value, label, weight):
        pools.append([x * w, y * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    p = np.array(pools)
    return p[:, 0] / p[:, 2], p[:, 1] / p[:, 2]


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Probability that each text is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk, null ignored);
    documents for which ``held_out`` is true are scored but not learned from.
    The score reads the text alone. Returns ``doc_id``, ``held_out`` and
    ``score``. Null and empty texts have statistics of zero and are scored like
    any other. Without labels of both kinds, every score is the mean label, or
    0.5 with no label at all. Other columns are ignored."""
    spark = documents.sparkSession

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_steps(batches):
            stats = statistics(data, bounds)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * stats.shape[1]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "stats": pa.ListArray.from_arrays(pa.array(offsets), pa.array(stats.ravel()))})

    path = fresh_path(spark, "text_statistics")
    (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
     .mapInArrow(describe, "doc_id long, held_out boolean, stats array<double>").write.parquet(path))
    stats = spark.read.parquet(path)

    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    train = stats.where("not held_out").join(known, "doc_id").select("stats", "label")
    moments = train.select("label", F.posexplode("stats")).groupBy("pos").agg(
        F.avg("col"), F.stddev_pop("col"), F.avg("label")).orderBy("pos").collect()
    share = moments[0][3] if moments else 0.5
    if not moments or not 0 < share < 1:
        return stats.select("doc_id", "held_out", F.lit(float(share)).alias("score"))
    mean = np.array([r[1] for r in moments])
    spread = np.maximum([r[2] for r in moments], 1e-6)
    gram, target = normal_equations(train, mean, spread)
    beta = np.linalg.solve(gram + RIDGE * gram[-1, -1] * np.eye(len(gram)), target)

    def fitted(extra: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                value = fourier((_matrix(batch) - mean) / spread) @ beta
                yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in extra.split()}, "value": value})
        return run

    binned = (train.mapInArrow(fitted("label"), "label double, value double")
              .groupBy(F.round(F.least(F.greatest("value", F.lit(-0.5)), F.lit(1.5)) * (BINS / 2)).alias("bin"))
              .agg(F.avg("value"), F.avg("label"), F.count(F.lit(1))).orderBy("bin").collect())
    at, level = isotonic(*np.array([r[1:] for r in binned], float).T)

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fitted("doc_id held_out")(batches):
            value = batch.column("value").to_numpy()
            # a touch of the fitted value keeps an order within the flat steps
            score = 0.98 * np.interp(value, at, level) + 0.02 / (1 + np.exp(-4 * (value - 0.5)))
            yield batch.drop_columns(["value"]).append_column("score", pa.array(np.clip(score, 0, 1)))

    return stats.mapInArrow(calibrate, "doc_id long, held_out boolean, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out."""
    scored = score_quality(spark.read.parquet(table_path(data_dir, "documents")),
                           spark.read.parquet(table_path(data_dir, "labels")),
                           F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
