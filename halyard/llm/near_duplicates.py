"""Near-duplicate groups from bottom-k sketches.

A document is the set of its word shingles; two documents are linked if their
sets have a Jaccard similarity of at least a threshold. One hash function orders
all shingles, and a document's sketch is its smallest hashes.

1. Documents with equal sets are one class and go on as one.
2. Pairs of the smallest retained hashes index the classes. Every entry of an
   inverted list is compared with two heads of the list only (the smallest set
   and the lowest id), so that comparisons grow with the entries, not the pairs.
3. The sketch of the union estimates the similarity; pairs that are far below
   the threshold drop out. Entries that dropped out at the same head, as texts with
   a long common template do, are listed again by the smallest hashes that the head
   lacks, and compared with the head of that list. What is connected is a cluster.
4. Within a cluster, all full sets are compared exactly. Large clusters are cut
   into blocks, and pairs of blocks are compared in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.components import components
from halyard.llm.symbols import (gram_hashes, mix, running_hash, span_hashes, text_steps, word_hashes, word_spans)
from halyard.session import fresh_path
from halyard.sources.tables import table_path

#: Hashes in a sketch, and how many of them the inverted lists use in pairs.
SKETCH, INDEXED = 64, 8
#: Hashes unknown to its head that list an entry again.
LACKING = 6
#: Documents that one exact comparison takes in at most from a block.
BLOCK = 300
#: Bits of the id filter that is sent to all tasks (8 MB).
FILTER_BITS = 1 << 26


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Ascending hashes of each text's distinct shingles of ``size`` words;
    a shorter text is one shingle, a text without words has none."""
    starts, ends, at = word_spans(data, bounds)
    running = running_hash(word_hashes(data, starts, ends, lower=True))
    grams = mix(gram_hashes(running, size)) >> np.uint64(1) if len(starts) >= size else np.zeros(0, np.uint64)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            yield np.unique(grams[a:b - size + 1])
        elif b > a:
            yield span_hashes(running, np.array([a]), np.array([b])) + np.uint64(b - a) >> np.uint64(1)
        else:
            yield np.zeros(0, np.uint64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int64)))


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_steps(batches):
            sets = list(shingle_sets(data, bounds, size))
            sums = [(int(s.sum()), int(mix(s).sum())) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": np.array([len(s) for s in sets], np.int64),
                "sum1": np.array([a for a, _ in sums], np.uint64).view(np.int64),
                "sum2": np.array([b for _, b in sums], np.uint64).view(np.int64),
                "lead": _lists([s[:INDEXED] for s in sets]),
                # the high half keeps the order and is enough to estimate overlaps
                "sketch": _lists([s[:SKETCH] >> np.uint64(32) for s in sets]).cast(pa.list_(pa.int32()))})
    return run


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first one it is connected to by links
    of at least ``percent`` percent similarity."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        member = np.zeros((n, width), np.float32)
        member[row[a:b], column[a:b] - low] = 1
        common += member @ member.T
    union = sizes[:, None] + sizes[None] - common
    near = 100 * common >= percent * union
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        new = np.where(near, label[None], n).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("rep", "ascending")]).combine_chunks()
        cluster, rep = table.column("cluster").to_numpy(), table.column("rep").to_numpy()
        sets = []
        for _, data, bounds in text_steps(table.select(["text"]).to_batches()):
            sets += shingle_sets(data, bounds, size)
        found = np.empty(len(rep), np.int64)
        cuts = np.flatnonzero(np.concatenate(([True], cluster[1:] != cluster[:-1], [True])))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            found[a:b] = rep[a + linked_groups(sets[a:b], percent)]
        return pa.table({"a": rep, "b": found, "split": table.column("split")})
    return run


def with_ids_like(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, and a few others.

    A bitmap of hashed ids, of a fixed size, goes to every task, so that a join
    that follows moves few other texts. The more ids, the more others pass."""
    def placed(df: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
        return df.withColumns({"bucket": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})

    bitmaps = placed(ids.select("doc_id")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (placed(documents).join(F.broadcast(bitmaps), "bucket")
            .where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(documents.columns))


def _with_heads(entries: DataFrame) -> DataFrame:
    """Each entry (``key``, ``rep``, ``n``) with the heads of its list: the
    smallest set and the lowest id."""
    heads = (entries.groupBy("key").agg(F.min(F.struct("n", "rep"))["rep"].alias("small"), F.min("rep").alias("early"),
                                        F.count(F.lit(1)).alias("entries"))
             .where("entries > 1").select("key", F.explode(F.array_distinct(F.array("small", "early"))).alias("head")))
    return entries.join(heads, "key").where("rep <> head").select("rep", "n", "head").distinct()


def _estimated(pairs: DataFrame, classes: DataFrame, loose: float) -> DataFrame:
    """Whether each pair is ``close`` by the sketch of its union, and the
    smallest hashes of ``rep`` that ``head`` lacks."""
    left = classes.select("rep", F.col("sketch").alias("s1"))
    right = classes.select(F.col("rep").alias("head"), F.col("sketch").alias("s2"))
    union = F.slice(F.array_sort(F.array_union("s1", "s2")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("s1", "s2")))
    path = fresh_path(classes.sparkSession, "pairs")
    (pairs.join(left, "rep").join(right, "head")
     .select("rep", "n", "head", (both >= loose * F.size(union)).alias("close"),
             F.slice(F.array_except("s1", "s2"), 1, LACKING).alias("lacks")).write.parquet(path))
    return classes.sparkSession.read.parquet(path)


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    Words are split at white space and compare without regard to the case of A
    to Z. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (true for that one document). A null text
    or one without words has no shingles and stands alone, as does a document
    without an id. Rows that repeat an id are all kept or all dropped. Other
    columns are ignored."""
    spark = documents.sparkSession
    path = fresh_path(spark, "sketches")
    (documents.select("doc_id", "text").mapInArrow(
        _sketch(shingle), "doc_id long, n long, sum1 long, sum2 long, lead array<long>, sketch array<int>")
     .write.parquet(path))
    sketches = spark.read.parquet(path)

    same = ["n", "sum1", "sum2"]
    path = fresh_path(spark, "classes")
    (sketches.where("n > 0 and doc_id is not null").groupBy(*same)
     .agg(F.min("doc_id").alias("rep"), F.first("lead").alias("lead"), F.first("sketch").alias("sketch"))
     .write.parquet(path))
    classes = spark.read.parquet(path)

    keys = F.flatten(F.transform("lead", lambda x, i: F.transform(
        F.slice("lead", i + 2, INDEXED), lambda y: F.xxhash64(x, y))))
    entries = classes.select("rep", "n", F.explode(keys).alias("key"))
    # a pair's two members may each lie further from the head than from each other
    loose = max(0.1, 1 - 3.5 * (1 - percent / 100))
    first = _estimated(_with_heads(entries), classes, loose)
    apart = first.where("not close").select("rep", "n", F.explode("lacks").alias("hash"), "head")
    second = _estimated(_with_heads(apart.select("rep", "n", F.xxhash64("head", "hash").alias("key"))), classes, loose)
    close = first.unionAll(second).where("close").select(F.col("rep").alias("a"), F.col("head").alias("b"))
    clusters = components(close).select(F.col("id").alias("rep"), F.col("component").alias("cluster"))

    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    tasks = (clusters.join(blocks, "cluster").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("split", F.col("blocks") > 1))
    rows = clusters.count()
    task = F.when(F.col("split"), F.xxhash64("cluster", F.least("mine", "other"), F.greatest("mine", "other"))
                  ).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(rows // (2 * BLOCK) + 1)))
    tasks = tasks.select(F.col("rep").alias("doc_id"), "rep", "cluster", "split", task.alias("task"))
    texts = with_ids_like(documents.select("doc_id", "text"), clusters.select(F.col("rep").alias("doc_id"))).join(tasks, "doc_id")
    path = fresh_path(spark, "links")
    (texts.select("task", "rep", "cluster", "split", "text").groupBy("task")
     .applyInArrow(_compare(shingle, percent), "a long, b long, split boolean").write.parquet(path))
    links = spark.read.parquet(path)
    groups = (links.where("not split").select(F.col("a").alias("rep"), F.col("b").alias("found"))
              .unionAll(components(links.where("split")).select(F.col("id"), F.col("component"))))

    named = classes.select("rep", *same).join(groups.distinct(), "rep", "left").select(*same, F.coalesce("found", "rep").alias("component"))
    return (sketches.select("doc_id", *same).join(named, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), shingle=3, percent=85)
