"""Documents joined by the overlap of their word n-grams, exactly.

Two sets that overlap by 90% differ in few members. So each set is dealt, by a
hash of the members, into more parts than two linked sets can differ in: at least
one part is then the same in both. Sets with an equal part form a cluster, which
keeps documents without a partner out of all further work.

Within a cluster, the n-grams get one common order, most frequent first, and the
sets form a prefix tree. One walk over the tree carries the overlap of the path so
far with all other sets, so that a shared beginning is counted once; sets that
cannot reach the threshold with what is left of a subtree drop out of its walk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.components import components
from halyard.llm.near_duplicates import shingle_sets, with_ids_like
from halyard.llm.symbols import mix, text_steps
from halyard.session import fresh_path
from halyard.sources.tables import table_path

#: N-grams and documents that one comparison takes in, unless one text has more.
TASK_GRAMS, TASK_DOCS = 1 << 20, 2000
#: Documents that every block of a large cluster is compared with.
LEADERS = 4


def size_class(n: int, percent: int) -> int:
    """Sizes fall into classes so that linked sets are in the same class or in
    neighbouring ones."""
    return int(math.log(n) / math.log(100 / percent) + 1e-9)


def part_hashes(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, for its own size class and the one below.

    A pair is compared by the class of its smaller set; neither set then has more
    than ``top`` members. With two parts more than the pair can differ in, two
    parts at least are equal. A set with a single empty part leaves it out, as
    another equal part remains; only sets with more of them keep those."""
    out = []
    own = size_class(len(grams), percent)
    for level in (own - 1, own):
        top = math.floor((100 / percent) ** (level + 2) + 1e-6)
        parts = 2 + math.floor((100 - percent) / (100 + percent) * 2 * top + 1e-9)
        part = (mix(grams) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        starts = np.searchsorted(part[order], np.arange(parts))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams[order] + np.uint64(level)))))
        totals = np.append(sums[starts[1:]], sums[-1]) - sums[starts]
        filled = np.diff(np.append(starts, len(grams))) > 0
        which = np.arange(parts) if (~filled).sum() > 1 else np.flatnonzero(filled)
        out.append(mix(totals[which] + mix((which * 1024 + level).astype(np.uint64))))
    return np.concatenate(out)


def _describe(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_steps(batches):
            sets = list(shingle_sets(data, bounds, size))
            # fewer members than this have no partner but an equal set
            least = 100 / (100 - percent) - 1 if percent < 100 else math.inf
            parts = [part_hashes(s, percent) if len(s) >= least else np.zeros(0, np.uint64) for s in sets]
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": np.array([len(s) for s in sets], np.int64),
                "sum1": np.array([int(s.sum()) for s in sets], np.uint64).view(np.int64),
                "sum2": np.array([int(mix(s).sum()) for s in sets], np.uint64).view(np.int64),
                "parts": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(np.int64)))})
    return run


def joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first one it is connected to by links
    of at least ``percent`` percent similarity."""
    k, size = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(k), size)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
    gram = rank[gram]
    holders = owner[np.argsort(gram, kind="stable")]  # the sets with a gram, gram after gram
    holds = np.concatenate(([0], np.cumsum(np.bincount(gram, minlength=len(times)))))
    gram = gram[np.lexsort((gram, owner))]
    at = np.concatenate(([0], np.cumsum(size)))
    order = np.array(sorted(range(k), key=lambda i: gram[at[i]:at[i + 1]].astype(">i8").tobytes()))
    paths = [gram[at[i]:at[i + 1]] for i in order]
    shared = np.zeros(k, np.int64)  # members in common with the path before, in order
    for i in range(1, k):
        short = min(len(paths[i]), len(paths[i - 1]))
        differs = paths[i][:short] != paths[i - 1][:short]
        shared[i] = differs.argmax() if differs.any() else short

    label = np.arange(k)
    length = size[order]
    stack = [(0, k, 0, np.arange(k), np.zeros(k, np.int64))]
    while stack:
        low, high, depth, alive, overlap = stack.pop()
        inner = shared[low + 1:high]
        end = int(inner.min()) if high - low > 1 else int(length[low])
        run = paths[low][depth:end]
        if len(run):
            counts = holds[run + 1] - holds[run]
            place = np.arange(counts.sum()) + np.repeat(holds[run] - np.cumsum(counts) + counts, counts)
            overlap = overlap + np.bincount(holders[place], minlength=k)[alive]
        longest, shortest = int(length[low:high].max()), int(length[low:high].min())
        both = np.minimum(overlap + longest - end, size[alive])
        fits = ((100 + percent) * both >= percent * (size[alive] + shortest)) & (
            (100 + percent) * (overlap + longest - end) >= percent * (size[alive] + longest))
        alive, overlap = alive[fits], overlap[fits]
        if high - low == 1:
            found = np.unique(label[alive])
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
        elif len(alive) > 1:
            cuts = [low, *(low + 1 + np.flatnonzero(inner == end)).tolist(), high]
            stack += [(a, b, end, alive, overlap) for a, b in zip(cuts[:-1], cuts[1:])]
    return label


def _join(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("rep", "ascending")]).combine_chunks()
        cluster, rep = table.column("cluster").to_numpy(), table.column("rep").to_numpy()
        sets = []
        for _, data, bounds in text_steps(table.select(["text"]).to_batches()):
            sets += shingle_sets(data, bounds, size)
        found = np.empty(len(rep), np.int64)
        cuts = np.flatnonzero(np.concatenate(([True], cluster[1:] != cluster[:-1], [True])))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            found[a:b] = rep[a + joined(sets[a:b], percent)]
        return pa.table({"a": rep, "b": found})
    return run


def _compared(documents: DataFrame, tasks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) found within each ``task`` among the texts that
    ``tasks`` (``task``, ``cluster``, ``rep``) names."""
    tasks = tasks.withColumn("doc_id", F.col("rep"))
    texts = with_ids_like(documents, tasks).join(tasks, "doc_id").select("task", "cluster", "rep", "text")
    path = fresh_path(documents.sparkSession, "join-links")
    texts.groupBy("task").applyInArrow(_join(size, percent), "a long, b long").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def ngram_join(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-grams overlap by ``percent`` or more.

    Links are exact: none is missed and none is made up. Words are split at white
    space and compare without regard to the case of A to Z. Returns ``doc_id``,
    ``n_shingles`` and ``component_id`` (the smallest id reachable over links).
    A null text or one without words has an empty set and stands alone, as does a
    document without an id; a text of fewer than ``size`` words is one n-gram.
    Repeated rows get the same result; other columns are ignored.

    A cluster beyond what one task takes in is cut into blocks. Each is compared
    with a few leaders; only documents that the leaders leave outside the
    cluster's largest group are then compared with all blocks."""
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    path = fresh_path(spark, "join-sets")
    documents.mapInArrow(_describe(size, percent), "doc_id long, n long, sum1 long, sum2 long, parts array<long>").write.parquet(path)
    described = spark.read.parquet(path)

    same = ["n", "sum1", "sum2"]
    path = fresh_path(spark, "join-classes")
    (described.where("n > 0 and doc_id is not null").groupBy(*same)
     .agg(F.min_by("parts", "doc_id").alias("parts"), F.min("doc_id").alias("rep")).write.parquet(path))
    classes = spark.read.parquet(path)

    entries = classes.select("rep", F.explode("parts").alias("part"))
    heads = entries.groupBy("part").agg(F.min("rep").alias("head"), F.max("rep").alias("last")).where("head < last")
    near = entries.join(heads, "part").where("rep <> head").select(F.col("rep").alias("a"), F.col("head").alias("b")).distinct()
    clusters = components(near).select(F.col("id").alias("rep"), F.col("component").alias("cluster"))
    leader = [F.min_by("rep", F.xxhash64("rep", F.lit(i))) for i in range(LEADERS)]
    path = fresh_path(spark, "join-clusters")
    member = clusters.join(classes.select("rep", "n"), "rep")
    (member.join(member.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n") / TASK_GRAMS, F.count("*") / TASK_DOCS)).alias("blocks"), F.sum("n").alias("grams"),
        F.array_distinct(F.array(*leader)).alias("leaders")), "cluster").write.parquet(path))
    member = spark.read.parquet(path)

    whole, cut = member.where("blocks = 1"), member.where("blocks > 1")
    tasks = (whole.agg(F.sum("n")).first()[0] or 0) // TASK_GRAMS + 1
    block = F.pmod(F.xxhash64("rep"), "blocks")
    led = cut.groupBy("cluster").agg(F.first("leaders").alias("leaders"), F.first("blocks").alias("blocks")).select(
        F.explode("leaders").alias("rep"), "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    first = whole.select(F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("task"), "cluster", "rep").unionAll(
        cut.select("rep", "cluster", block.alias("block")).unionAll(led).distinct()
        .select(F.xxhash64("cluster", "block").alias("task"), "cluster", "rep"))
    links = _compared(documents, first, size, percent)

    if cut.limit(1).count():
        links = links.unionAll(_compared(documents, _left_over(cut, links), size, percent))
        groups = components(links)
    else:
        groups = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    named = (classes.select("rep", *same).join(groups, classes["rep"] == groups["id"], "left")
             .select(*same, F.coalesce("component", "rep").alias("component")))
    return (described.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def _left_over(cut: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks for the members of cut clusters that are outside their cluster's
    largest group so far: each of their blocks with each block of the cluster."""
    so_far = components(links)
    grouped = (cut.join(so_far, cut["rep"] == so_far["id"], "left")
               .select("cluster", "rep", "n", F.coalesce("component", "rep").alias("group")))
    sizes = grouped.groupBy("cluster", "group").agg(F.count("*").alias("members"))
    main = sizes.groupBy("cluster").agg(F.max_by("group", F.struct("members", "group")).alias("main"))
    placed = grouped.join(main, "cluster").withColumn("outside", F.col("group") != F.col("main"))
    half = placed.groupBy("cluster").agg(*[
        F.ceil(F.greatest(2 * F.sum(F.when(c, F.col("n"))) / TASK_GRAMS, 2 * F.count(F.when(c, 1)) / TASK_DOCS)).alias(name)
        for name, c in (("all_blocks", F.lit(True)), ("out_blocks", F.col("outside")))]).where("out_blocks > 0")
    rows = placed.join(half, "cluster")
    own = F.xxhash64("rep")
    every = rows.select("cluster", "rep", F.pmod(own, "all_blocks").alias("x"),
                        F.explode(F.sequence(F.lit(0), F.col("out_blocks") - 1)).alias("y"))
    outside = rows.where("outside").select("cluster", "rep", F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("x"),
                                           F.pmod(own, "out_blocks").alias("y"))
    return every.unionAll(outside).distinct().select(F.xxhash64("cluster", "x", "y").alias("task"), "cluster", "rep")


def document_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return ngram_join(spark.read.parquet(table_path(data_dir, "documents")), size=3, percent=90)
