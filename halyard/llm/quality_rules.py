"""Rule-based quality filtering as a short-circuit cascade.

Each rule looks at a text's counts and rejects it or passes it on. On a sample,
every rule's running time and share of rejections are measured; rules then run
in the order of rejections per second, and each sees only the texts that all
rules before it passed. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halyard.llm.symbols import text_steps, word_hashes, word_spans
from halyard.llm.text_stats import (KINDS, byte_histograms, per_text, repeated_lines, text_counts)
from halyard.sources.tables import table_path

Texts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Rule:
    """``fails`` takes the bytes and bounds of some texts and says which fail."""
    name: str
    fails: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _share(data: np.ndarray, bounds: np.ndarray, part: str) -> np.ndarray:
    counts = byte_histograms(data, bounds)
    total = counts[:, list(KINDS["word_chars"])].sum(axis=1)
    return counts[:, list(KINDS[part])].sum(axis=1) / np.maximum(total, 1)


def _dup_line_share(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts, ends, _ = word_spans(data, bounds)
    solid = np.zeros(len(data) + 1, np.int8)
    solid[starts] = 1
    solid[ends] -= 1
    lines, repeated = repeated_lines(data, bounds, np.cumsum(solid[:-1], dtype=np.int8))
    return repeated / np.maximum(lines, 1)


def _stutter_share(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts, ends, at = word_spans(data, bounds)
    words = word_hashes(data, starts, ends)
    twice = np.concatenate((words[1:] == words[:-1], [False])) if len(words) else np.zeros(0, bool)
    twice[at[1:][at[1:] > at[:-1]] - 1] = False
    return per_text(twice, at) / np.maximum(np.diff(at), 1)


#: Shares above which a text is junk: stray symbols, capitals and
#: exclamations per word character, repeated lines per line, and words that
#: repeat the word before them.
RULES = (
    Rule("symbols", lambda d, b: _share(d, b, "n_symbols") > 0.05),
    Rule("capitals", lambda d, b: _share(d, b, "n_upper") > 0.4),
    Rule("exclamations", lambda d, b: _share(d, b, "n_shouts") > 0.1),
    Rule("repeated lines", lambda d, b: _dup_line_share(d, b) > 0.4),
    Rule("stutter", lambda d, b: _stutter_share(d, b) > 0.3),
)


def take_texts(data: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> Texts:
    """Bytes and bounds of some of the texts."""
    sizes = (bounds[1:] - bounds[:-1])[rows]
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    return data[np.arange(cuts[-1]) + np.repeat(bounds[:-1][rows] - cuts[:-1], sizes)], cuts


def run_cascade(data: np.ndarray, bounds: np.ndarray, rules: Sequence[Rule], alive: np.ndarray) -> np.ndarray:
    """Number of the first rule that rejects each text, -1 if none does.
    Texts that are not ``alive`` are not looked at."""
    verdict = np.full(len(bounds) - 1, -1)
    rows = np.flatnonzero(alive)
    texts = take_texts(data, bounds, rows)
    for nth, rule in enumerate(rules):
        if not len(rows):
            break
        failed = rule.fails(*texts)
        if failed.any():
            verdict[rows[failed]] = nth
            texts = take_texts(*texts, np.flatnonzero(~failed))
            rows = rows[~failed]
    return verdict


def order_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """Rules by rejections per second on about ``sample_rows`` texts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules))
        for _, data, bounds in text_steps(batches):
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[i] += rule.fails(data, bounds).sum()
                spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": np.arange(len(rules)), "spent": spent, "rejected": rejected})

    rows = (documents.select("text").where("text is not null").limit(sample_rows)
            .mapInArrow(measure, "rule long, spent double, rejected double")
            .groupBy("rule").sum("spent", "rejected").collect())
    gain = {r[0]: (r[2] + 0.5) / (r[1] + 1e-6) for r in rows}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def quality_verdicts(documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """Counts and verdict of every text.

    The base rules reject texts of fewer than 50 words and texts in which more
    than half of the words lie in repeated three-word windows; the cascade
    judges the others. Returns ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``rejected_by`` (a rule's name, ``base`` or null). Null and
    empty texts have no words and fail the base rules. Other columns are
    ignored."""
    ordered = order_rules(documents, rules, sample_rows)
    names = np.array([*(r.name for r in ordered), None], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_steps(batches):
            c = text_counts(data, bounds)
            base = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
            first = run_cascade(data, bounds, ordered, ~base)
            by = names[first]
            by[base] = "base"
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                **{k: c[k].astype(np.int64) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")},
                "base_failed": base, "kept": ~base & (first < 0), "rejected_by": pa.array(by, pa.string())})

    return documents.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(spark.read.parquet(table_path(data_dir, "documents")))
