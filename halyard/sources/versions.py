"""Tables that change by whole versions.

A change reads the current version and writes the next one into a folder of its
own; only when that is complete does an entry in the table's log make it current.
Readers of an older version are never disturbed, a failed change leaves the table
as it was, and the log knows which deliveries have been applied. One writer at a
time.

A version is a full copy, or only the rows that a delivery inserted or updated by
key. Readers put the latter together with the last full copy before them. Deliver
``lambda table: table`` now and then to store a full copy again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from halyard.session import path_exists


def _log(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """Version number, folder and delivery of every change, oldest first."""
    folder = root.rstrip("/") + "/log"
    if not path_exists(spark, folder):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    entries = [name.split("@", 2) for name in names if "@" in name]
    return sorted((int(n), data, unquote(delivery)) for n, data, delivery in entries)


def _history(spark: SparkSession, root: str, version: int | None = None) -> tuple[DataFrame | None, DataFrame | None, str]:
    """A version's rows as each was first stored, the updates of them since the
    last full copy with the number of their version, and the key of the updates."""
    folders = {n: data for n, data, _ in _log(spark, root)}
    if not folders:
        return None, None, ""
    last = full = version or max(folders)
    while "+" in folders[full]:
        full -= 1
    paths = [f"{root.rstrip('/')}/data/{folders[n]}" for n in range(full, last + 1)]
    rows = spark.read.parquet(paths[0])
    if full == last:
        return rows, None, ""
    changes = spark.read.schema(StructType([*rows.schema, StructField("_version", IntegerType())])).parquet(*paths[1:])
    inserted = changes.where("_version is null").drop("_version")
    return rows.unionByName(inserted), changes.where("_version is not null"), unquote(folders[last].split("+")[1])


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The current version, or an older one by its number (from 1); None
    if there is none yet."""
    rows, updates, key = _history(spark, root, version)
    if updates is None:
        return rows
    nth = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_version")))
    return upserted(rows, updates.withColumn("_nth", nth).where("_nth = 1").drop("_nth", "_version"), key)


def _applied(log: list[tuple[int, str, str]], delivery: str) -> bool:
    return any(done == delivery for _, _, done in log)


def _next_number(log: list[tuple[int, str, str]]) -> int:
    return log[-1][0] + 1 if log else 1


def _add_version(spark: SparkSession, root: str, number: int, delivery: str, rows: DataFrame, key: str = "") -> None:
    """Write the rows, then log them; with a ``key`` they are changes only."""
    data = uuid.uuid4().hex + (f"+{quote(key, safe='')}" if key else "")
    rows.write.parquet(f"{root.rstrip('/')}/data/{data}")
    entry = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/log/{number:09d}@{data}@{quote(delivery, safe='')}")
    entry.getFileSystem(spark._jsc.hadoopConfiguration()).create(entry, False).close()


def apply_delivery(spark: SparkSession, root: str, delivery: str,
                   change: Callable[[DataFrame | None], DataFrame]) -> bool:
    """Make ``change(current version)`` the next version.

    ``delivery`` names what is applied; a name that was applied before changes
    nothing. Returns whether a version was written."""
    log = _log(spark, root)
    if _applied(log, delivery):
        return False
    _add_version(spark, root, _next_number(log), delivery, change(read_version(spark, root)))
    return True


def merge_delivery(spark: SparkSession, root: str, delivery: str, batch: DataFrame, key: str,
                   insert: Callable[[DataFrame, int], DataFrame], keep: Sequence[str] = ()) -> bool:
    """Insert the rows of ``batch``, or update those whose key is there, and store
    no other rows than these. ``batch`` must hold each key once.

    ``insert(new rows, rows in the table)`` gives new rows the columns in ``keep``,
    which updates leave as they are. Deliveries count once, as in
    :func:`apply_delivery`."""
    log = _log(spark, root)
    if _applied(log, delivery):
        return False
    rows, _, _ = _history(spark, root)
    number = _next_number(log)
    if rows is None:
        _add_version(spark, root, number, delivery, insert(batch, 0))
        return True
    there = rows.select(key, *keep, F.lit(True).alias("_there"))
    batch = batch.join(there, key, "left").cache()
    try:
        new = insert(batch.where("_there is null").drop("_there", *keep), rows.count())
        known = batch.where("_there").select(*rows.columns, F.lit(number).alias("_version"))
        _add_version(spark, root, number, delivery, known.unionByName(new.withColumn("_version", F.lit(None).cast("int"))), key)
    finally:
        batch.unpersist()
    return True


def upserted(current: DataFrame, batch: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """``current`` with the rows of ``batch`` inserted, or updated where the key
    is there. A delivered null replaces a value; the columns in ``keep`` stay as
    they are and are null on new rows. ``batch`` must hold each key once."""
    old, new = current.alias("old"), batch.withColumn("delivered", F.lit(True)).alias("new")
    both = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    return both.select(*[
        F.col(f"old.{c}") if c in keep else F.when(F.col("delivered"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
        for c in current.columns])
