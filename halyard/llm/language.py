"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and each bit has its own binary
classifier over hashed letter trigrams: the log odds between the languages
with a 1 and those with a 0 there. A text's language is the one whose codeword
has the least logistic loss over all bits, so a few wrong bits are outvoted. The
trigram counts behind the classifiers come from all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.symbols import text_steps
from halyard.llm.text_stats import per_text
from halyard.sources.tables import table_path

#: Hashed trigram buckets, bits of a codeword at most, and what stands for
#: "no language".
BUCKETS, MOST_BITS, UNKNOWN = 8192, 31, "und"
#: Texts scored at once; each takes a row of BUCKETS numbers.
STEP_ROWS = 256

_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def codewords(n: int) -> np.ndarray:
    """One row of bits per class: every way to part the classes in two if
    that fits into ``MOST_BITS``, else the most distant of random draws."""
    if 2 ** (n - 1) - 1 <= MOST_BITS:
        splits = np.arange(1, 2 ** (n - 1))
        return (splits[None, :] >> np.arange(n)[:, None] & 1).astype(np.int8)
    rng, best, most = np.random.default_rng(3), None, -1
    for _ in range(200):
        code = rng.integers(0, 2, (n, MOST_BITS), dtype=np.int8)
        apart = (code[:, None] != code[None]).sum(axis=2)[np.triu_indices(n, 1)].min()
        if apart > most and (code.min(axis=0) != code.max(axis=0)).all():
            best, most = code, apart
    return best


def trigram_counts(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Hashed counts of letter trigrams per text, case folded; everything that
    is no letter counts as a space."""
    folded = _FOLD[data]
    accent = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    folded[accent] += 32  # capital to small letter in Latin-1
    grams = folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77) + folded[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(19)
    grams[(folded[:-2] == 32) & (folded[1:-1] == 32)] = BUCKETS  # runs of spaces say nothing
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.bincount(grams[a:max(a, b - 2)], minlength=BUCKETS + 1)[:BUCKETS]


def count_by_language(labelled: DataFrame) -> DataFrame:
    """Trigram counts (``lang``, ``bucket``, ``n``) of texts with a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch, data, bounds in text_steps(batches):
            for lang, counts in zip(batch.column("lang").to_pylist(), trigram_counts(data, bounds)):
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                totals[lang] += counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                              "bucket": seen, "n": counts[seen]})
    rows = labelled.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    return rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def identify_language(documents: DataFrame, training: Column, close: float = 0.6,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Predict the language of every whole text.

    Learns from the rows where ``training`` is true and ``lang`` is not null;
    a prediction reads the text alone. Returns ``doc_id``, the columns that
    ``carry`` names, ``lang_pred``,
    ``score`` (0 to 1, the share of the best language in the decoded
    likelihood) and ``ambiguous`` (score below ``close``). A text that is null
    or has no letter gets ``und`` with score 0, as does every text if there is
    nothing to learn from. Other columns are ignored."""
    counts = count_by_language(documents.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    rows = counts.toPandas()  # at most BUCKETS rows per language
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, rows["lang"]) if len(rows) else [], rows["bucket"].to_numpy(int)] = rows["n"]
    shares = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages)) if len(languages) > 1 else np.zeros((len(languages), 0), np.int8)
    odds = np.array([np.log(shares[bit == 1].mean(axis=0)) - np.log(shares[bit == 0].mean(axis=0))
                     for bit in code.T]).reshape(-1, BUCKETS).T
    sign = 2.0 * code - 1

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for batch, data, bounds in text_steps(batches, most=STEP_ROWS):
            grams = np.array(list(trigram_counts(data, bounds)), np.float64).reshape(-1, BUCKETS)
            lettered = per_text(_IS_LETTER[data], bounds) > 0
            for i in np.flatnonzero(~lettered & (bounds[1:] > bounds[:-1])):
                lettered[i] = any(c.isalpha() for c in batch.column("text")[int(i)].as_py())
            best, score = np.full(len(grams), len(languages)), np.zeros(len(grams))
            if len(languages):
                # evidence grows with the square root of the length: the
                # trigrams of a text are not independent
                margin = grams @ odds / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
                loss = np.logaddexp(0, -margin[:, None, :] * sign[None]).sum(axis=2)
                weight = np.exp(loss.min(axis=1, keepdims=True) - loss)
                best = np.where(lettered, loss.argmin(axis=1), best)
                score = np.where(lettered, 1 / weight.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **{c: batch.column(c) for c in carry},
                "lang_pred": pa.array(names[best], pa.string()), "score": score})

    kept = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in carry)
    return (documents.select("doc_id", *{"text": None, **dict.fromkeys(carry)})
            .mapInArrow(predict, f"doc_id long, {kept}lang_pred string, score double")
            .withColumn("ambiguous", F.col("score") < close))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out."""
    bucket = F.crc32(F.col("doc_id").cast("string")) % 4
    found = identify_language(spark.read.parquet(table_path(data_dir, "documents")), bucket != 2)
    return found.select("doc_id", (bucket == 2).alias("held_out"), "lang_pred", "score", "ambiguous")
