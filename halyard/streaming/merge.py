"""Insert-if-absent merges into a keyed Parquet table.

A merge anti-joins the batch against the target's keys and appends only
new keys, so replaying a batch, or delivering rows twice, changes nothing.
Only the key column of the target is read for the anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halyard.session import path_exists


def merge_insert_new(spark: SparkSession, target: str, batch: DataFrame, key: str) -> int:
    """Append the batch rows whose key is not yet in ``target``; returns
    the number of rows inserted."""
    new = batch.dropDuplicates([key])
    if path_exists(spark, target):
        new = new.join(spark.read.parquet(target).select(key), key, "left_anti")
    new = new.persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(target)
        return n
    finally:
        new.unpersist()


def merge_stream(stream: DataFrame, target: str, key: str, checkpoint: str):
    """Run the merge on every micro-batch of a stream."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        merge_insert_new(batch.sparkSession, target, batch, key)
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def table_rows(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
