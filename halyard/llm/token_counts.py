"""Token counts of whole texts without encoding whole texts.

A tokenizer whose pieces never reach over a space or a line break splits each
stretch between them on its own. So every distinct stretch (pre-token) is
encoded once, its piece count is joined to how often each document has it, and
the products are summed. Token ids of documents are never built.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.symbols import byte_codes, running_hash, span_hashes, text_steps
from halyard.sources.tables import table_path

#: Pre-tokens whose counts a task remembers from one step to the next.
REMEMBERED = 1_000_000


def pre_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each pre-token, and each text's first one. A pre-token is a
    line break, or a run of spaces with what follows up to the next one."""
    space, line = data == 0x20, data == 0x0A
    new = line.copy()
    new[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    new[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    return starts, np.searchsorted(starts, bounds)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text under a SentencePiece ``.model``.

    Counts equal the library's own for the whole text, without begin or end
    tokens. The model must leave texts as they are (identity normalisation, a
    space put in front) and have no piece that reaches over a space or a line
    break, which is checked. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty: 0
    bytes, 0 tokens. Other columns are ignored. The
    driver reads ``model_path`` and sends it to the executors."""
    spark = documents.sparkSession
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())  # one vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in names):
            raise ValueError("the model has pieces that reach over a space or a line break")
        known: dict[int, int] = {}
        for batch, data, bounds in text_steps(batches):
            if b"\xe2\x96\x81" in data.tobytes():
                # the library's own mark for a space, found in a text
                texts = [t.replace("▁", " ") if t else "" for t in batch.column("text").to_pylist()]
                raw = [t.encode() for t in texts]
                data = np.frombuffer(b"".join(raw), np.uint8)
                sizes = np.diff(bounds)
                bounds = np.concatenate(([0], np.cumsum([len(r) for r in raw])))
            else:
                sizes = np.diff(bounds)
            starts, at = pre_tokens(data, bounds)
            keys = span_hashes(running_hash(byte_codes(data)), starts, np.append(starts[1:], len(data)))
            leading = at[:-1][at[1:] > at[:-1]]
            keys[leading] += np.uint64(1)  # a text's first pre-token gets one more space
            first = np.zeros(len(starts) + 1, bool)
            first[leading] = True
            distinct, where, nth = np.unique(keys, return_index=True, return_inverse=True)
            counts = np.array([known.get(k, -1) for k in distinct.tolist()], np.int64)
            new = np.flatnonzero(counts < 0)
            stops, text = np.append(starts[1:], len(data)), data.tobytes()
            # a line break in front keeps the library from adding a space, and
            # costs two tokens: that space and the break
            ask = [("" if first[i] else "\n") + text[starts[i]:stops[i]].decode() for i in where[new].tolist()]
            if ask:
                counts[new] = [len(x) for x in pieces.encode(ask, num_threads=1)]
                counts[new] -= 2 * ~first[where[new]]
                if len(known) > REMEMBERED:
                    known.clear()
                known.update(zip(distinct[new].tolist(), counts[new].tolist()))
            total = np.concatenate(([0], np.cumsum(counts[nth])))
            tokens = total[at[1:]] - total[at[:-1]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": sizes.astype(np.int64),
                                              "n_tokens": tokens})

    return (documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizers`` is the folder with
    ``piece_bpe_32k.model``, by default the one TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")),
                        os.path.join(folder, "piece_bpe_32k.model"))
