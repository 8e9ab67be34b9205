"""Find and remove text that already occurred earlier, across a whole table.

Both removal operators ask the same question: does this window (100 bytes,
20 words) also start earlier, in a document with a smaller id or earlier in
the same document? Documents are cut into cells keyed by a content-defined
anchor (see :mod:`halyard.llm.cells`), so equal windows meet in one shuffle of
small rows without text. Most cells are alone and stop there. Cells that repeat
as a whole are settled by their order. Only cells that share an anchor but
differ somewhere need their text, and go in bounded groups to an index that
finds their equal windows; which index is the operator's choice. An anchor with
more such text than a group may hold, as a line that many documents share has,
is cut down to single windows, which meet by their hash and without text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halyard.llm.cells import cells
from halyard.llm.symbols import (byte_codes, running_hash, span_hashes, text_arrays, text_steps, word_hashes, word_spans)
from halyard.session import fresh_path

#: Takes symbol codes, bounds of the pieces and the window length; returns
#: places of windows that occur more than once and the number of their group.
EqualWindows = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]

#: Bytes and words of text that one index group gets, about.
GROUP_BYTES, GROUP_WORDS = 600_000, 100_000


def _symbols(data: np.ndarray, bounds: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    if not words:
        return byte_codes(data), bounds
    starts, ends, per_text = word_spans(data, bounds)
    return word_hashes(data, starts, ends), per_text


def _to_cells(length: int, gram: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_steps(batches):
            codes, per_text = _symbols(data, bounds, words)
            c = cells(codes, per_text, length, gram)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "anchor": c["anchor"].view(np.int64), "content": c["content"].view(np.int64),
                "doc_id": ids[c["seq"]].astype(np.int64), "start": c["start"].astype(np.int32),
                "count": (c["count"] * 2 + c["inner"]).astype(np.int32)})
    return run


CELL_SCHEMA = "anchor long, content long, doc_id long, start int, count int"


def _pieces(length: int, words: bool):
    """Cut the text of contested cells out of their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_steps(batches):
            wanted = batch.column("cells")
            flat, per_row = wanted.flatten(), wanted.value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(batch.num_rows), per_row)
            start = flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
            stop = start + flat.field("count").to_numpy(zero_copy_only=False) // 2 + length - 1
            if words:
                first, last, per_text = word_spans(data, bounds)
                begin, end = first[per_text[row] + start], last[per_text[row] + stop - 1]
            else:
                begin, end = bounds[row] + start, bounds[row] + stop
            raw = data.tobytes()
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [flat.field("group"), pa.array(ids[row]), flat.field("start"),
                 pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                ["group", "doc_id", "start", "piece"])
    return run


def _windows(length: int, words: bool):
    """Hash of every window of the contested cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_steps(batches):
            codes, per_text = _symbols(data, bounds, words)
            wanted = batch.column("cells")
            flat, per_row = wanted.flatten(), wanted.value_lengths().to_numpy(zero_copy_only=False)
            count = flat.field("count").to_numpy(zero_copy_only=False).astype(np.int64) // 2
            row = np.repeat(np.repeat(np.arange(batch.num_rows), per_row), count)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = np.repeat(flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64), count) + nth
            place = per_text[row] + start
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "window": span_hashes(running_hash(codes), place, place + length).view(np.int64),
                "doc_id": ids[row].astype(np.int64), "start": start.astype(np.int32)})
    return run


def _runs(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of consecutive places."""
    if not len(place):
        return place, place
    new = np.concatenate(([True], np.diff(place) != 1))
    first = np.flatnonzero(new)
    return place[first], np.diff(np.concatenate((first, [len(place)])))


def _index_group(length: int, narrow: int, words: bool, equal_windows: EqualWindows):
    """Equal windows among the pieces of one group; returns those that also
    start earlier as (doc_id, start, windows in a row)."""
    def run(table: pa.Table) -> pa.Table:
        order = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
        data, bounds = text_arrays(order.column("piece").combine_chunks())
        codes, per_piece = _symbols(data, bounds, words)
        # keep the stretches that share a nearly full window with another
        c = cells(codes, per_piece, length, narrow)
        _, nth, times = np.unique(c["anchor"], return_inverse=True, return_counts=True)
        keep = (times[nth] > 1) | c["inner"]
        begin = per_piece[c["seq"][keep]] + c["start"][keep]
        end = begin + c["count"][keep]
        at, group = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(begin):
            new = np.concatenate(([True], begin[1:] != end[:-1]))
            begin, end = begin[new], end[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(end) - 1]))]
            sizes = end - begin + length - 1
            cuts = np.concatenate(([0], np.cumsum(sizes)))
            take = np.arange(cuts[-1]) + np.repeat(begin - cuts[:-1], sizes)
            at, group = equal_windows((codes if words else data)[take], cuts, length)
            at = take[at]
        piece = np.searchsorted(per_piece, at, "right") - 1
        doc = order.column("doc_id").to_numpy()[piece]
        start = order.column("start").to_numpy()[piece] + at - per_piece[piece]
        # pieces may overlap in their text: a window counts once
        by = np.lexsort((start, doc, group))
        group, doc, start = group[by], doc[by], start[by]
        later = np.zeros(len(by), bool)
        later[1:] = group[1:] == group[:-1]
        if len(by):
            head = np.flatnonzero(~later)
            nth = np.cumsum(~later) - 1
            later &= (doc != doc[head][nth]) | (start != start[head][nth])
        doc, start = doc[later], start[later]
        by = np.lexsort((start, doc))
        doc, start = doc[by], start[by]
        change = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1]))) if len(doc) else doc
        first, count = _runs(start + change * (1 << 40))
        at = np.searchsorted(start + change * (1 << 40), first) if len(doc) else first
        return pa.table({"doc_id": doc[at].astype(np.int64), "start": start[at].astype(np.int32),
                         "count": count.astype(np.int32)})
    return run


def repeated_spans(documents: DataFrame, length: int, gram: int, narrow: int, words: bool,
                   equal_windows: EqualWindows) -> DataFrame:
    """Runs of windows that also start earlier: ``doc_id``, ``start`` (in
    bytes or words) and ``count`` of consecutive window starts."""
    spark = documents.sparkSession
    docs = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    by_anchor = Window.partitionBy("anchor")
    by_content = by_anchor.orderBy("content", "doc_id", "start")
    origin = F.first(F.struct("doc_id", "start")).over(
        Window.partitionBy("anchor", "content").orderBy("doc_id", "start"))
    shared = (docs.mapInArrow(_to_cells(length, gram, words), CELL_SCHEMA)
              .withColumn("previous", F.lag("content").over(by_content))
              .withColumn("new", F.col("previous").isNull() | (F.col("previous") != F.col("content")))
              .withColumn("first", F.struct("doc_id", "start") == origin)
              .withColumn("kinds", F.sum(F.col("new").cast("int")).over(by_anchor))
              .withColumn("inner", F.max(F.col("count") % 2).over(by_anchor))
              .where(~F.col("first") | (F.col("kinds") > 1) | (F.col("inner") > 0))
              .select("anchor", "doc_id", "start", "count", "first",
                      ((F.col("kinds") > 1) | (F.col("inner") > 0)).alias("contested")))
    path = fresh_path(spark, "repeated_cells")
    shared.write.parquet(path)
    shared = spark.read.parquet(path)

    contested = shared.where("first and contested")
    limit = GROUP_WORDS if words else GROUP_BYTES
    size = F.sum(F.expr("count div 2") + length - 1)
    path = fresh_path(spark, "large_anchors")
    contested.groupBy("anchor").agg(size.alias("size")).where(F.col("size") > limit).write.parquet(path)
    large = spark.read.parquet(path).select("anchor")
    whole = shared.where("not first").select("doc_id", "start", F.expr("cast(count div 2 as int)").alias("count"))
    if not large.isEmpty():
        # each has more text than a group, so there are few of them
        wanted = (contested.join(F.broadcast(large), "anchor").groupBy("doc_id")
                  .agg(F.collect_list(F.struct("start", "count")).alias("cells")))
        path = fresh_path(spark, "single_windows")
        docs.join(wanted, "doc_id").mapInArrow(_windows(length, words), "window long, doc_id long, start int").write.parquet(path)
        windows = spark.read.parquet(path)
        origins = (windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("origin"), F.count(F.lit(1)).alias("times"))
                   .where("times > 1"))
        whole = whole.unionByName(windows.join(origins, "window").where(F.struct("doc_id", "start") != F.col("origin"))
                                  .select("doc_id", "start", F.lit(1).alias("count")))
        contested = contested.join(F.broadcast(large), "anchor", "left_anti")

    symbols = contested.agg(size).first()[0] or 0
    groups = max(1, symbols // limit)
    wanted = (contested.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups)).cast("int"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("group", "start", "count")).alias("cells")))
    pieces = (docs.join(wanted, "doc_id")
              .mapInArrow(_pieces(length, words), "group int, doc_id long, start int, piece binary"))
    indexed = pieces.groupBy("group").applyInArrow(
        _index_group(length, narrow, words, equal_windows), "doc_id long, start int, count int")
    path = fresh_path(spark, "repeated_windows")
    indexed.write.parquet(path)
    return whole.unionByName(spark.read.parquet(path))


def _keep_rest(length: int, words: bool, columns: list[str], with_text: bool):
    """Drop the symbols that the spans cover from each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_steps(batches):
            spans = batch.column("spans").fill_null([])
            per_row = spans.value_lengths().to_numpy(zero_copy_only=False)
            flat = spans.flatten()
            row = np.repeat(np.arange(batch.num_rows), per_row)
            if words:
                first, last, per_text = word_spans(data, bounds)
            else:
                per_text = bounds
            start = np.minimum(per_text[row] + flat.field("start").to_numpy(zero_copy_only=False), per_text[row + 1])
            stop = np.minimum(start + flat.field("count").to_numpy(zero_copy_only=False) + length - 1, per_text[row + 1])
            cover = np.zeros(per_text[-1] + 1, np.int32)
            np.add.at(cover, start, 1)
            np.add.at(cover, stop, -1)
            gone = np.cumsum(cover[:-1]) > 0
            total = np.concatenate(([0], np.cumsum(gone)))
            begins = gone & ~np.concatenate(([False], gone[:-1]))
            border = per_text[:-1][per_text[:-1] < len(gone)]
            begins[border] = gone[border]
            runs = np.concatenate(([0], np.cumsum(begins)))
            raw, rest = data.tobytes(), []
            for i in range(batch.num_rows):
                a, b = per_text[i], per_text[i + 1]
                if words:
                    keep = np.flatnonzero(~gone[a:b]) + a
                    rest.append(b" ".join([raw[x:y] for x, y in zip(first[keep].tolist(), last[keep].tolist())]))
                elif total[a] == total[b]:
                    rest.append(raw[a:b])
                else:
                    rest.append(data[a:b][~gone[a:b]].tobytes())
            out = {c: batch.column(c) for c in columns}
            out["n_symbols"] = np.diff(per_text).astype(np.int64)
            out["n_removed"] = np.diff(total[per_text]).astype(np.int64)
            out["n_spans"] = np.diff(runs[per_text]).astype(np.int64)
            if with_text:
                # a cut inside a character leaves bytes that no longer form one
                out["kept_text"] = pa.array([r.decode("utf-8", "ignore") for r in rest], pa.string())
            else:
                out["kept_sha256"] = pa.array([hashlib.sha256(r).hexdigest() for r in rest], pa.string())
            yield pa.RecordBatch.from_pydict(out)
    return run


def without_repeats(documents: DataFrame, spans: DataFrame, length: int, words: bool,
                    with_text: bool = False) -> DataFrame:
    """Every document without the symbols that ``spans`` cover.

    Returns the columns of ``documents`` but ``text``, then ``n_symbols``,
    ``n_removed``, ``n_spans`` and ``kept_sha256`` of what is left, or
    ``kept_text`` itself if ``with_text``."""
    per_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    joined = documents.join(per_doc.withColumnRenamed("doc_id", "_id"),
                            F.col("doc_id") == F.col("_id"), "left").drop("_id")
    columns = [c for c in documents.columns if c != "text"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"]
    schema = ", ".join([*fields, "n_symbols long", "n_removed long", "n_spans long",
                        "kept_text string" if with_text else "kept_sha256 string"])
    return joined.mapInArrow(_keep_rest(length, words, columns, with_text), schema)
