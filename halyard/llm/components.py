"""Connected components of a link table, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.session import fresh_path


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has ``a`` and ``b``; the result has ``id`` and ``component``.
    Alternating star contraction (Kiveris et al., 2014): every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows,
    until nothing changes. Passes grow with the logarithm of the graph's size,
    and a node with many links is only ever aggregated, never gathered."""
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        path = fresh_path(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.unionAll(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)
