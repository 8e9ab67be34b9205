"""Find benchmark passages in training documents.

A spaced seed hashes a window of tokens but leaves out some fixed places, so
that it still matches if a word there was changed. Seeds of the benchmark items
are looked up among those of each document; around every hit the item is laid
over the document, and it counts as found if enough of its tokens agree, on the
whole or in a long passage. Where words were inserted or dropped, the parts of an
item lie at neighbouring offsets and are added up.

Benchmark items are sent to the tasks in slices of bounded size, each with one
pass over the documents, so a benchmark of any size works.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.symbols import mix, text_arrays, text_steps, word_hashes, word_spans
from halyard.sources.tables import table_path

#: Token places that each seed reads; the others may differ. If at most 30% of an
#: item's tokens are changed, some five in a row have one change at most, wherever
#: the changes are, and these masks read the four others.
MASKS = ("1111", "11101", "11011", "10111")
#: That holds from this many tokens on; shorter items must occur word for word.
LEAST_TOKENS = 9
#: Tokens of an item that are enough if it is longer, and how far apart the
#: offsets of its parts may be.
PASSAGE, SHIFT = 50, 10
#: Benchmark text that one pass carries to the tasks.
SLICE_BYTES = 32_000_000
#: Common seeds and tokens of laid-over items that a task holds at a time.
MOST_HITS, MOST_TOKENS = 1_000_000, 4_000_000

_NO_TOKEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters and digits, in lower case."""
    starts, ends, at = word_spans(data, bounds, _NO_TOKEN)
    return word_hashes(data, starts, ends, lower=True), at


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the places that ``mask`` reads, for each window of its length."""
    n = len(words) - len(mask) + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i, read in enumerate(mask):
        if read == "1" and n > 0:
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mix(out)


def different(columns: np.ndarray) -> np.ndarray:
    """The distinct columns, in order of their first, second and third value."""
    columns = columns[:, np.lexsort(columns[::-1])]
    new = np.ones(columns.shape[1], bool)
    new[1:] = (np.diff(columns, axis=1) != 0).any(axis=0)
    return columns[:, new]


class Items:
    """Seeds and tokens of some benchmark items, ready for look-ups."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, at: np.ndarray, masks: Sequence[str]):
        self.ids, self.words, self.at, self.masks = ids, words, at, masks
        self.halves: list[Items] = []
        size = np.diff(at)
        owner = np.repeat(np.arange(len(ids)), size)
        self.tables = []
        short = [("1" * n, size == n) for n in range(1, LEAST_TOKENS) if (size == n).any()]
        for mask, meant in [*((m, size >= LEAST_TOKENS) for m in masks), *short]:
            found = seeds(self.words, mask)
            inside = np.flatnonzero(owner[:len(found)] == owner[len(mask) - 1:]) if len(found) else np.zeros(0, int)
            inside = inside[meant[owner[inside]]]
            order = inside[np.argsort(found[inside], kind="stable")]
            # a first test by 16 bits, small enough to stay in the cache
            quick = np.zeros(1 << 20, bool)
            quick[found[order] >> np.uint64(44)] = True
            self.tables.append((mask, found[order], order, quick))

    @classmethod
    def of_texts(cls, ids: Sequence[int], texts: Sequence[str], masks: Sequence[str]) -> Items:
        return cls(np.array(ids, np.int64), *tokens(*text_arrays(pa.array(texts, pa.string()))), masks)

    def part(self, low: int, high: int) -> Items:
        """The items from number ``low`` to before ``high``."""
        at = self.at[low:high + 1]
        return Items(self.ids[low:high], self.words[at[0]:at[-1]], at - at[0], self.masks)

    def overlaps(self, words: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
        """Columns of text, item, matching tokens and tokens of the item, for
        every place where a text holds enough of an item.

        Where many items share words that a text repeats, the items are taken in
        halves until a portion has at most ``MOST_HITS`` common seeds."""
        hits = []
        for mask, keys, places, quick in self.tables:
            found = seeds(words, mask)
            maybe = np.flatnonzero(quick[found >> np.uint64(44)])
            low, high = np.searchsorted(keys, found[maybe]), np.searchsorted(keys, found[maybe], "right")
            known = high > low
            hits.append((places, maybe[known], low[known], (high - low)[known]))
        if len(self.ids) > 1 and sum(times.sum() for *_, times in hits) > MOST_HITS:
            middle = len(self.ids) // 2
            self.halves = self.halves or [self.part(0, middle), self.part(middle, len(self.ids))]
            first, second = [half.overlaps(words, at, least) for half in self.halves]
            second[1] += middle
            return np.concatenate([first, second], axis=1)

        ways = [np.zeros((3, 0), np.int64)]
        for places, maybe, low, times in hits:
            # one item alone may have many hits, but few ways to lie over a text
            cuts = np.flatnonzero(np.diff(np.cumsum(times) // MOST_HITS)) + 1
            for here, start, n in zip(*(np.split(x, cuts) for x in (maybe, low, times))):
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                here, there = np.repeat(here, n), places[np.repeat(start, n) + nth]
                item = np.searchsorted(self.at, there, "right") - 1
                text = np.searchsorted(at, here, "right") - 1
                ways.append(different(np.stack([text, item, here - (there - self.at[item])])))
        ways = different(np.concatenate(ways, axis=1))
        # whole pairs of text and item, as their ways are judged together
        new = np.flatnonzero((np.diff(ways[:2], axis=1) != 0).any(axis=0)) + 1
        filled = np.cumsum(np.diff(self.at)[ways[1]]) // MOST_TOKENS
        cuts = new[np.diff(filled[new - 1], prepend=0) > 0]
        return np.concatenate([self.enough(part, words, at, least) for part in np.split(ways, cuts, axis=1)], axis=1)

    def enough(self, ways: np.ndarray, words: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
        """Lay items over texts in the given ways (text, item and first place, in
        that order) and keep what agrees well enough."""
        text, item, start = ways
        size = np.diff(self.at)[item]
        row = np.repeat(np.arange(len(item)), size)
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        place = start[row] + nth
        inside = (place >= at[text[row]]) & (place < at[text[row] + 1])
        same = inside & (words[np.clip(place, 0, max(len(words) - 1, 0))] == self.words[self.at[item[row]] + nth]) if len(row) else inside
        matched = np.bincount(row, weights=same, minlength=len(item)).astype(np.int64)

        new = np.ones(len(item), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start) > SHIFT)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(item))
        begin = np.cumsum(size) - size
        total = np.add.reduceat(matched, first) if len(first) else first
        out = []
        for i in np.flatnonzero(total >= least * np.minimum(size[first], PASSAGE)).tolist():
            a, b, n = first[i], last[i], size[first[i]]
            agree = same[begin[a]:begin[a] + (b - a) * n].reshape(b - a, n)
            best = agree[np.argmax(matched[a:b])].copy()
            if n < LEAST_TOKENS:
                enough = best.all()
            else:
                if b - a > 1:
                    # of the other offsets only what has four of five tokens in a row
                    dense = np.lib.stride_tricks.sliding_window_view(agree, 5, axis=1).sum(axis=2) >= 4
                    for k in range(5):
                        best[k:n - 4 + k] |= (dense & agree[:, k:n - 4 + k]).any(axis=0)
                sums = np.concatenate(([0], np.cumsum(best)))
                width = min(n, PASSAGE)
                enough = sums[-1] >= least * n or (sums[width:] - sums[:-width]).max() >= least * width
            if enough:
                out.append((text[a], item[a], best.sum(), n))
        return np.array(out, np.int64).reshape(-1, 4).T


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, least: float = 0.7,
                        masks: Sequence[str] = MASKS, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Documents that hold a benchmark item, changed words allowed.

    An item is found where at least ``least`` of its tokens, or of 50 tokens in a
    row if it is longer, stand in the document in the same order; a few words may
    be inserted or dropped between them. Items below 9 tokens must occur word for
    word. Every such place is certain to be found if ``least`` is 0.7 or more and
    no words are inserted or dropped. Returns one row per such document and item:
    ``doc_id``, ``item_id``, ``matched`` and ``item_tokens``. Case and punctuation
    do not count. Null and empty texts match nothing. Items with equal text are all
    reported; other columns are ignored."""
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // slice_bytes + 1
    docs = documents.select("doc_id", "text").where("text is not null")
    parts = []
    for nth in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == nth).distinct().orderBy("item_id").collect()
        sent = spark.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = Items.of_texts(*sent.value, masks)
            for batch, data, bounds in text_steps(batches):
                text, item, matched, size = known.overlaps(*tokens(data, bounds), least)
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[text], pa.int64(), from_pandas=True),
                    "item_id": known.ids[item], "matched": matched, "item_tokens": size})
        parts.append(docs.mapInArrow(run, "doc_id long, item_id long, matched long, item_tokens long"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("item_tokens").alias("item_tokens"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return find_benchmark_text(spark.read.parquet(table_path(data_dir, "documents")),
                               spark.read.parquet(table_path(data_dir, "benchmark")))
