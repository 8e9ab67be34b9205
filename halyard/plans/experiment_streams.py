"""Streaming experiment jobs over the event log: running totals, the strict
late-row policy and the ship decision kept current after every batch.

Each call processes everything available with a fresh checkpoint under the
shared workspace and returns the tables the stream wrote; the same
functions in :mod:`halyard.streaming.experiment_totals` resume from an
existing checkpoint when given one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from halyard.session import workspace
from halyard.sources.tables import stream_source
from halyard.streaming.experiment_totals import (latest_decisions, latest_snapshot,
                                                 run_totals_stream)

SNAPSHOT_COLUMNS = ["experiment_id", "variant", "users", "impressions", "clicks",
                    "latency_sum", "ctr", "avg_latency_ms"]


def _dirs(spark: SparkSession, name: str) -> tuple[str, str, str]:
    base = workspace(spark, "streams", name, uuid.uuid4().hex)
    return base + "/snapshots", base + "/checkpoint", base + "/decisions"


def incremental_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, ckpt, _ = _dirs(spark, "experiment_totals")
    source, files = stream_source(spark, data_dir, "exp_events")
    run_totals_stream(spark, source, snaps, ckpt, file_glob=files)
    return latest_snapshot(spark, snaps).select(*SNAPSHOT_COLUMNS)


def strict_totals(spark: SparkSession, deliveries: Iterable[str]) -> DataFrame:
    """Totals under the strict late policy, one batch for each folder of
    event files in ``deliveries``, as they arrive."""
    snaps, ckpt, _ = _dirs(spark, "experiment_totals_strict")
    for folder in deliveries:
        run_totals_stream(spark, folder, snaps, ckpt, policy="strict")
    return latest_snapshot(spark, snaps).select(*SNAPSHOT_COLUMNS, "run_id", "batch_max_ts")


def experiment_stream_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, ckpt, dec = _dirs(spark, "experiment_decisions")
    source, files = stream_source(spark, data_dir, "exp_events")
    run_totals_stream(spark, source, snaps, ckpt, file_glob=files, decisions=dec)
    return latest_decisions(spark, dec)
