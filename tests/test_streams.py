import os

from pyspark.sql import functions as F

from conftest import SMALL
from halyard.plans import experiments as ex
from halyard.plans.experiment_streams import experiment_stream_decisions, incremental_experiment_metrics
from halyard.streaming.experiment_totals import latest_snapshot, run_totals_stream


def _rows(df):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                  for r in df.select("experiment_id", "variant", "users", "impressions", "clicks",
                                     "latency_sum", "ctr", "avg_latency_ms").collect())


def test_stream_restart_equals_batch(spark, tmp_path):
    events = spark.read.parquet(os.path.join(SMALL, "exp_events.parquet"))
    src = str(tmp_path / "src")
    # three deliveries; the third repeats some rows of the first
    parts = events.randomSplit([0.4, 0.3, 0.3], seed=3)
    parts[0].write.parquet(src + "/a")
    parts[1].write.parquet(src + "/b")
    snaps, ckpt = str(tmp_path / "snap"), str(tmp_path / "ckpt")
    run_totals_stream(spark, src + "/*", snaps, ckpt, max_files=1)
    parts[2].unionByName(parts[0].limit(50)).write.parquet(src + "/c")
    run_totals_stream(spark, src + "/*", snaps, ckpt, max_files=1)
    got = latest_snapshot(spark, snaps)
    assert _rows(got) == _rows(ex.cumulative_metrics(events))
    assert spark.read.parquet(snaps).select("batch_id").distinct().count() > 1


def test_strict_policy_drops_rows_at_or_before_mark(spark, tmp_path):
    import datetime as dt
    schema = ("event_id string, event_type string, timestamp timestamp_ntz, user_id string, "
              "experiment_id string, variant string, model_version string, "
              "prediction_score double, latency_ms double, clicked int")
    t = dt.datetime(2024, 3, 1, 12)
    # made-up events: the second file has one row at the mark and one after it
    first = [("1", "user_response", t, "u1", "e", "control", "m", None, None, 1)]
    second = [("2", "user_response", t, "u2", "e", "control", "m", None, None, 1),
              ("3", "user_response", t + dt.timedelta(seconds=1), "u3", "e", "control", "m",
               None, None, 0)]
    src = str(tmp_path / "src")
    spark.createDataFrame(first, schema).write.parquet(src + "/a")
    spark.createDataFrame(second, schema).write.parquet(src + "/b")
    snaps, ckpt = str(tmp_path / "snap"), str(tmp_path / "ckpt")
    run_totals_stream(spark, src + "/*", snaps, ckpt, policy="strict", max_files=1)
    r = latest_snapshot(spark, snaps).where(F.col("variant") == "control").first()
    assert r.impressions == 2 and r.clicks == 1


def test_strict_policy_counts_a_user_whose_first_row_was_late(spark, tmp_path):
    import datetime as dt
    schema = ("event_id string, event_type string, timestamp timestamp_ntz, user_id string, "
              "experiment_id string, variant string, model_version string, "
              "prediction_score double, latency_ms double, clicked int")
    t = dt.datetime(2024, 3, 1, 12)
    # made-up assignments: u2 first comes late, then in time and once more
    batches = [[("1", "u1", 0)], [("2", "u2", -5), ("3", "u3", 5)], [("4", "u2", 9), ("5", "u2", 10), ("6", "u3", 11)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame([(e, "variant_assignment", t + dt.timedelta(seconds=s), u, "e", " Control", "m", None, None, None)
                               for e, u, s in rows], schema).write.parquet(str(tmp_path / "src" / str(i)))
        run_totals_stream(spark, str(tmp_path / "src" / "*"), str(tmp_path / "snap"), str(tmp_path / "ckpt"), policy="strict")
    assert latest_snapshot(spark, str(tmp_path / "snap")).first().users == 3


def test_merge_stops_if_the_target_cannot_be_read(spark, tmp_path):
    import pytest

    from halyard.streaming.merge import merge_insert_new
    target = str(tmp_path / "table")
    rows = spark.range(5)
    assert merge_insert_new(spark, target, rows, "id") == 5 and merge_insert_new(spark, target, rows, "id") == 0
    for part in (tmp_path / "table").glob("part-*"):  # files damaged for this test
        part.write_bytes(b"not a table")
    with pytest.raises(Exception):
        merge_insert_new(spark, target, rows, "id")


def _many_files(spark, folder) -> str:
    spark.read.parquet(os.path.join(SMALL, "exp_events.parquet")).repartition(3).write.parquet(str(folder / "exp_events.parquet"))
    return str(folder)


def test_totals_of_a_table_of_many_files(spark, tmp_path):
    got = incremental_experiment_metrics(spark, _many_files(spark, tmp_path))
    assert _rows(got) == _rows(incremental_experiment_metrics(spark, SMALL))


def test_decisions_on_a_table_of_many_files(spark, tmp_path):
    got = experiment_stream_decisions(spark, _many_files(spark, tmp_path)).collect()
    assert len(got) > 0 and sorted(got) == sorted(experiment_stream_decisions(spark, SMALL).collect())
