"""Score claims as they arrive on a stream.

How many claims a policy had in the 30 days before a claim comes from the
stream's own state: per policy, the times of its last 30 days of claims. No batch
reads earlier claims again, and what a policy's state holds does not grow with
time. On a stream that runs all the time, a policy without claims for 30 days
loses its state; runs that end when all files are read keep it.

Policies share their state in ``BUCKETS`` buckets, since Spark calls Python once
for each key with new claims, which takes longer than counting the claims of
hundreds of policies. The number of buckets is fixed for the life of a checkpoint.

Each micro-batch is then checked against the stored policies and vehicles: claims
whose policy or vehicle is missing go to the rejected output, the others are
scored with the fraud rules. Every table is written into the partition of its
batch id, so a batch replayed after a failure rewrites the same rows. Claim ids
seen before are skipped; their set is the one part of the state that only grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halyard.operators.ordered import DAY_US, micros
from halyard.plans.fraud import WINDOW_DAYS, claim_features_of, reference_failures, rule_scores
from halyard.sources.tables import SCHEMAS
from halyard.streaming.experiment_totals import use_rocksdb

BUCKETS = 4096
_COUNTED = "claim_id string, policy_id string, claim_amount long, submitted_at timestamp_ntz, recent_claims long"


def recent_counts(earlier: np.ndarray, new: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each new time, how many earlier and new times lie in the ``window``
    before it, and the times that later ones can still ask for."""
    times = np.sort(np.concatenate((earlier, new)))
    counts = np.searchsorted(times, new) - np.searchsorted(times, new - window)
    return counts, times[times >= times[-1] - window]


def _count_recent(window: int, expire: bool):
    def run(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        claims = pd.concat(chunks)
        now = state.getCurrentProcessingTimeMs()
        times, seen = state.get if state.exists else ({}, {})
        if expire:
            seen = {policy: last for policy, last in seen.items() if last > now - window // 1000}
            times = {policy: times[policy] for policy in seen}
        at, recent = claims["at"].to_numpy(), np.zeros(len(claims), np.int64)
        for policy, rows in claims.groupby("policy_id").indices.items():  # no policy, nothing to count
            earlier = np.frombuffer(times.get(policy, b""), np.int64)
            recent[rows], kept = recent_counts(earlier, at[rows], window)
            times[policy], seen[policy] = kept.astype(np.int64).tobytes(), now
        state.update((times, seen))
        if expire:
            state.setTimeoutDuration(window // 1000)
        yield claims.assign(recent_claims=recent).drop(columns=["at", "bucket"])
    return run


def with_recent_claims(stream: DataFrame, days: int = WINDOW_DAYS, expire: bool = False) -> DataFrame:
    """Add ``recent_claims``, the policy's claims received so far that were
    submitted in the ``days`` days before. A claim that arrives after later ones
    of its policy may miss claims that have left the state by then. ``expire``
    drops the state of quiet policies; Spark then starts batches without new
    data, so a query with it never ends by itself."""
    bucket = F.pmod(F.xxhash64(F.coalesce("policy_id", "claim_id")), F.lit(BUCKETS)).alias("bucket")
    return (stream.select("claim_id", "policy_id", "claim_amount", "submitted_at", micros("submitted_at").alias("at"), bucket)
            .groupBy("bucket").applyInPandasWithState(
                _count_recent(days * DAY_US, expire), _COUNTED, "times map<string, binary>, seen map<string, long>", "append",
                "ProcessingTimeTimeout" if expire else "NoTimeout"))


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def claim_batch_writer(out: str, policies: DataFrame, vehicles: DataFrame, events: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            bid = F.lit(batch_id).cast("long").alias("batch_id")
            own_events = events.join(batch.select("claim_id"), "claim_id", "left_semi")
            feats = claim_features_of(batch.drop("recent_claims"), policies, vehicles, own_events,
                                      recent=batch.select("claim_id", "recent_claims"))
            scored = rule_scores(feats).join(batch.select("claim_id", "submitted_at"), "claim_id")
            _write(scored.select("claim_id", "submitted_at", "rule_score", "high_amount", "early_claim",
                                 "repeat_claims", "risky_shop", bid), out + "/scored")
            _write(reference_failures(batch, policies, vehicles).select("*", bid), out + "/rejected")
            _write(scored.select("claim_id", F.lit("fraud_scored").alias("event_type"),
                                 F.col("submitted_at").alias("timestamp"),
                                 F.col("rule_score").alias("score"), bid), out + "/scoring_log")
        finally:
            batch.unpersist()

    return write


def start_claim_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       policies: DataFrame, vehicles: DataFrame, events: DataFrame, file_glob: str | None = None,
                       max_files: int | None = None, interval: str | None = None) -> StreamingQuery:
    """Start scoring the claims that arrive in ``source``: every ``interval``
    (such as "1 minute"), or until all files that are there have been read."""
    use_rocksdb(spark)
    reader = spark.readStream.schema(SCHEMAS["claims"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = with_recent_claims(reader.parquet(source).dropDuplicates(["claim_id"]), expire=interval is not None)
    writer = (stream.writeStream.foreachBatch(claim_batch_writer(out, policies, vehicles, events))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def run_claim_stream(*args, **kwargs) -> None:
    """Score all claims that have arrived since the last run, with the
    arguments of :func:`start_claim_stream`, and wait for the end."""
    start_claim_stream(*args, **kwargs).awaitTermination()


def scored_claims_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out + "/scored").drop("batch_id")
