"""Exact removal of repeated text.

:func:`drop_repeated_bytes` removes every byte inside a 100-byte string that
already started earlier in the table; :func:`drop_repeated_words` does the same
for windows of 20 words. "Earlier" means a smaller ``doc_id``, or the same
document and an earlier start. The two share the search for places that can
repeat (:mod:`halyard.llm.repeats`) and differ in the index that finds equal
windows among them.

Null and empty texts come back with nothing removed. A document without an id
is kept whole and never counts as an earlier copy. Rows that repeat a
``doc_id`` with its text count as one document. Other columns are ignored
unless named in ``carry``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import bwt_merge, fm_index
from halyard.llm.repeats import repeated_spans, without_repeats
from halyard.sources.tables import table_path


def _merged_transforms(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    pieces = [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    place, group = bwt_merge.equal_windows(pieces, length)
    # without the end marks between the pieces
    return place - np.searchsorted(bounds[1:] + np.arange(1, len(bounds)), place, "right"), group


def drop_repeated_bytes(documents: DataFrame, length: int = 100, carry: Sequence[str] = (),
                        with_text: bool = False) -> DataFrame:
    """Remove bytes covered by a ``length``-byte string that also starts
    earlier; places are judged on the input, not on what is left.

    Shards of the candidate text get their own Burrows-Wheeler transform, and
    the transforms are merged by refining their interleave. Returns ``doc_id``,
    ``carry``, ``n_symbols`` (bytes), ``n_removed``, ``n_spans`` and
    ``kept_sha256``, or ``kept_text`` with ``with_text``."""
    docs = documents.select("doc_id", *carry, "text")
    spans = repeated_spans(docs, length, gram=length // 4, narrow=length * 4 // 5, words=False,
                           equal_windows=_merged_transforms)
    return without_repeats(docs, spans, length, words=False, with_text=with_text)


def drop_repeated_words(documents: DataFrame, length: int = 20, carry: Sequence[str] = (),
                        with_text: bool = False) -> DataFrame:
    """Remove words covered by a window of ``length`` words that also starts
    earlier; kept words are joined by one space.

    Each group of candidate text gets a compressed full-text index, against
    which its windows are matched backwards. Returns the same columns as
    :func:`drop_repeated_bytes`, with words as symbols."""
    docs = documents.select("doc_id", *carry, "text")
    spans = repeated_spans(docs, length, gram=max(1, length // 4), narrow=length * 4 // 5, words=True,
                           equal_windows=fm_index.equal_windows)
    return without_repeats(docs, spans, length, words=True, with_text=with_text)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed, digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_repeated_bytes(docs).select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed, digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_repeated_words(docs).select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", "kept_sha256")
