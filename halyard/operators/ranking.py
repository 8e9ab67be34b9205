"""Exact, seeded row numbers within large groups.

``row_number()`` over a window partitioned by a label puts each class into a
single task. Here rows get a seeded 64-bit hash; the top bits choose one of
``buckets`` hash buckets, per-bucket counts (groups × buckets rows) give
offsets, and rows are numbered inside each bucket only. The numbering is a
deterministic, seeded random permutation of each group, so a recomputed task
produces the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(cols: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def seeded_row_number(df: DataFrame, group_keys: Sequence[str], id_cols: Sequence[str],
                      seed: int = 42, buckets: int = 256,
                      name: str = "rn") -> DataFrame:
    """Add ``name`` = 0-based position of the row in a seeded random order of
    its group, and ``<name>_n`` = the group size."""
    keys = list(group_keys)
    h = seeded_hash(id_cols, seed)
    d = df.withColumns({"_h": h, "_hb": F.pmod(F.xxhash64(h), F.lit(buckets))})
    cnt = d.groupBy(*keys, "_hb").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    cnt = cnt.select(*keys, "_hb",
                     (F.sum("_c").over(w.orderBy("_hb")) - F.col("_c")).alias("_off"),
                     F.sum("_c").over(w).alias(name + "_n"))
    d = d.join(cnt, [*keys, "_hb"])
    local = F.row_number().over(Window.partitionBy(*keys, "_hb").orderBy("_h", *id_cols)) - 1
    return d.withColumn(name, F.col("_off") + local).drop("_h", "_hb", "_off")
