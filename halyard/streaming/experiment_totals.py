"""Running experiment totals from the event log read as a stream.

The log is read with ``readStream`` and a declared schema. Two stateful
deduplications keep exact all-time sets: event ids (a redelivered event
counts once, across batches and restarts) and (experiment, variant, user)
assignments (each assigned user counts once for all time). Their union
reaches ``foreachBatch``, which adds the batch deltas to the previous
snapshot and writes the new snapshot into the partition of its batch id,
so a replayed batch rewrites the same partition and nothing is counted
twice. Snapshots are one row per (experiment, variant), so reading the
previous one is cheap.

State holds every event id ever seen; the session uses the RocksDB state
store so that state lives on local disk of the executors, not on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.plans.experiments import run_decision_of, with_ratios
from halyard.session import path_exists
from halyard.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
USERS = "experiment_id string, variant string, user_id string, timestamp timestamp_ntz, batch_id long"
TOTALS = ["users", "impressions", "clicks", "latency_sum"]


def use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "",
                                     "org.apache.spark.sql.execution.streaming.state."
                                     "HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def event_stream(spark: SparkSession, source: str, max_files: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """The event files of folder ``source`` (only names matching
    ``file_glob``, when given) as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["exp_events"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def unique_rows(stream: DataFrame) -> DataFrame:
    """Rows with a timestamp, variant normalised; each event id once and,
    tagged separately, each (experiment, variant, user) assignment once."""
    ev = (stream.where(F.col("timestamp").isNotNull())
          .withColumn("variant", F.lower(F.trim("variant"))))
    events = ev.dropDuplicates(["event_id"]).select(
        "experiment_id", "variant", "event_type", "timestamp", "clicked", "latency_ms",
        F.lit(False).alias("_assign"))
    assigns = (ev.where(F.col("event_type") == "variant_assignment")
               .dropDuplicates(["experiment_id", "variant", "user_id"])
               .select("experiment_id", "variant", "event_type", "timestamp",
                       F.lit(None).cast("int").alias("clicked"),
                       F.lit(None).cast("double").alias("latency_ms"),
                       F.lit(True).alias("_assign")))
    return events.unionByName(assigns)


def _strict_rows(batch: DataFrame, mark, users: str, batch_id: int) -> DataFrame:
    """The batch's rows after ``mark``, tagged as in :func:`unique_rows`.

    Late rows go before repeats are removed, so that a user whose first row
    was late still counts later. Repeats of an event share its timestamp and
    are late in any later batch; users counted so far are kept in ``users``,
    one partition per batch."""
    spark = batch.sparkSession
    rows = batch if mark is None else batch.where(F.col("timestamp") > F.lit(mark))
    key = ["experiment_id", "variant", "user_id"]
    named = rows.withColumn("variant", F.lower(F.trim("variant"))).where(
        "event_type = 'variant_assignment' and timestamp is not null")
    new = named.groupBy(*key).agg(F.min("timestamp").alias("timestamp"))
    if path_exists(spark, users):
        new = new.join(spark.read.schema(USERS).parquet(users).where(F.col("batch_id") < batch_id), key, "left_anti")
    (new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(users))
    written = spark.read.schema(USERS).parquet(users).where(F.col("batch_id") == batch_id)
    assigned = written.select("experiment_id", "variant", F.lit("variant_assignment").alias("event_type"), "timestamp",
                              F.lit(None).cast("int").alias("clicked"), F.lit(None).cast("double").alias("latency_ms"),
                              F.lit(True).alias("_assign"))
    return unique_rows(rows).where("not _assign").unionByName(assigned)


def _deltas(batch: DataFrame) -> DataFrame:
    t = F.col("event_type")
    ev = ~F.col("_assign")
    return batch.groupBy("experiment_id", "variant").agg(
        F.count_if(F.col("_assign")).alias("users"),
        F.count_if(ev & (t == "user_response")).alias("impressions"),
        F.coalesce(F.sum(F.when(ev & (t == "user_response"), F.col("clicked"))), F.lit(0))
        .cast("bigint").alias("clicks"),
        F.coalesce(F.sum(F.when(ev & (t == "model_inference"), F.col("latency_ms"))),
                   F.lit(0.0)).alias("latency_sum"),
        F.max("timestamp").alias("max_ts"))


def _previous(spark: SparkSession, snapshots: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, snapshots):  # no snapshot written yet
        return None
    snap = spark.read.parquet(snapshots)
    last = snap.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return snap.where(F.col("batch_id") == last)


def make_batch_writer(snapshots: str, policy: str = "count", decisions: str | None = None):
    """foreachBatch function: previous snapshot + batch deltas → new
    snapshot (partition batch_id). ``policy='strict'`` drops rows at or
    before the previous batch's maximum timestamp. With ``decisions``, the
    decision table is replaced by the decision on every snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _previous(spark, snapshots, batch_id)
        if policy == "strict":
            mark = None if prev is None else prev.agg(F.max("batch_max_ts")).first()[0]
            batch = _strict_rows(batch, mark, snapshots + "_users", batch_id)
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            d = _deltas(batch)
            batch_max = batch.agg(F.max("timestamp")).first()[0]
            if prev is None:
                tot = d
            else:
                p = prev.select("experiment_id", "variant", *[F.col(c).alias("_p_" + c)
                                                               for c in TOTALS + ["max_ts"]])
                j = p.join(d, ["experiment_id", "variant"], "full")
                tot = j.select("experiment_id", "variant",
                               *[(F.coalesce("_p_" + c, F.lit(0)) + F.coalesce(c, F.lit(0)))
                                 .alias(c) for c in TOTALS],
                               F.greatest("_p_max_ts", "max_ts").alias("max_ts"))
            snap = with_ratios(tot).join(tot.select("experiment_id", "variant", "max_ts"),
                                         ["experiment_id", "variant"])
            snap = snap.select("*", F.lit(batch_id).cast("long").alias("run_id"),
                               F.lit(batch_max).cast("timestamp_ntz").alias("batch_max_ts"),
                               F.lit(batch_id).cast("long").alias("batch_id"))
            (snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(snapshots))
            if decisions:
                latest = spark.read.parquet(snapshots).where(F.col("batch_id") == batch_id)
                dec = run_decision_of(latest).select("experiment_id", "decision")
                at = latest.groupBy("experiment_id").agg(F.max("max_ts").alias("decided_at"))
                table = dec.join(at, "experiment_id").withColumn(
                    "batch_id", F.lit(batch_id).cast("long"))
                (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(decisions))
        finally:
            batch.unpersist()

    return write


def run_totals_stream(spark: SparkSession, source: str, snapshots: str, checkpoint: str,
                      policy: str = "count", decisions: str | None = None,
                      max_files: int | None = None, file_glob: str | None = None) -> None:
    """Process everything available in ``source`` and stop; a later call
    with the same checkpoint continues with files not yet read."""
    use_rocksdb(spark)
    stream = event_stream(spark, source, max_files, file_glob)
    q = ((stream if policy == "strict" else unique_rows(stream)).writeStream
         .foreachBatch(make_batch_writer(snapshots, policy, decisions))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    snap = spark.read.parquet(snapshots)
    last = snap.agg(F.max("batch_id")).first()[0]
    return snap.where(F.col("batch_id") == last)


def latest_decisions(spark: SparkSession, decisions: str) -> DataFrame:
    """The decision table after the last batch: one row per experiment."""
    d = spark.read.parquet(decisions)
    last = d.agg(F.max("batch_id")).first()[0]
    return d.where(F.col("batch_id") == last).select("experiment_id", "decision", "decided_at")
