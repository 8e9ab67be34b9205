"""Mix sources to target weights.

How much each source gives follows from its weight: a total size is shared out
by weight, and no source gives more than ``max_epochs`` times what it has; what
is left over is shared again among the others. A source gives whole epochs
first. The rest is drawn by weighted sampling without replacement
(Efraimidis-Spirakis): every document gets an exponential key divided by its
quality weight, and the smallest keys are taken up to the source's budget.

The keys are hashes of the document id, so that reruns agree. Running sums go
by slices of the key range, so a source of any size is spread over many tasks. The
slices follow the distribution that the source's quality weights give its keys, and
so hold about as many documents each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.symbols import WORD_PATTERN
from halyard.llm.text_stats import SYMBOLS
from halyard.session import fresh_path
from halyard.sources.tables import table_path


def clean_share(text: Column) -> Column:
    """Quality weight of a text: near 1 for clean prose, less with stray
    symbols, at least 0.05."""
    length = F.length(text)
    stray = length - F.length(F.translate(text, SYMBOLS.decode(), ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * stray / F.nullif(length, F.lit(0))), F.lit(0.05))


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, get ``weights`` in turn. Filling
    all sources at a common rate per weight until each reaches its cap gives
    the same targets as sharing out the excess again and again."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    by_rate = Window.orderBy("rate", F.col("source").asc_nulls_last())
    before, onward = (by_rate.rowsBetween(Window.unboundedPreceding, -1),
                      by_rate.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = (totals.withColumn("weight", F.element_at(table, (nth % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("rate", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything) * float(share)))
    # the rate at which the sources from here on use up what the ones before left
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    ranked = ranked.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("rate"), F.col("level"))).over(everything)
    return (ranked.withColumn("target", F.least("cap", F.coalesce(F.col("weight") * final, F.col("cap"))))
            .select("source", "source_size", "target"))


def _with_slices(sized: DataFrame, slices: int) -> DataFrame:
    """Add ``slice``, which rises with ``key``: the share of the source's keys
    expected below it, times ``slices``. Weights count to a quarter of an octave, so
    that a source has few different ones."""
    rounded = F.pow(F.lit(2.0), F.round(4 * F.log2("weight")) / 4)
    shapes = (sized.groupBy("source", rounded.alias("w")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(F.col("source").alias("s")).agg(F.array_sort(F.collect_list(F.struct("w", "n"))).alias("weights"), F.sum("n").alias("rows")))
    below = F.aggregate("weights", F.lit(0.0), lambda total, x: total + x["n"] * (1 - F.exp(-x["w"] * F.col("key"))))
    return (sized.join(shapes, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "key", F.floor(below / F.col("rows") * slices).cast("int").alias("slice")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_epochs: float = 2, quality: Column | None = None, seed: int = 17,
                slice_rows: int = 20_000) -> DataFrame:
    """How many words of each document the mix takes.

    The mix has ``share`` times the words of all documents. Returns ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (its source's words in the
    mix) and ``taken``: the size times the whole epochs, plus the size once
    more if drawn; the last document drawn in a source gives its first words
    only, so that the source meets its target. Null and empty texts have size 0
    and give nothing. A null source counts as a source of its own, and other
    columns are ignored. Rows that repeat an id have the same key: each counts, the
    larger first, and only the budget's end can fall between them."""
    spark = documents.sparkSession
    text = F.col("text")
    key = -F.log((F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52))
    sized = documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        (clean_share(text) if quality is None else quality).alias("weight")).withColumn("key", key / F.col("weight"))
    path = fresh_path(spark, "mixing")
    sized.write.parquet(path)
    sized = spark.read.parquet(path)
    sized = _with_slices(sized, sized.count() // slice_rows + 1)

    per_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, max_epochs)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_slice.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
               .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
               .select(F.col("source").alias("s"), F.col("slice").alias("n"), "before", "source_size", "target"))
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - epochs * F.col("source_size") - F.col("before") - F.col("inside")
    return (sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("n")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * epochs + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents at weights 3, 1, 2 and 150% of their words."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
