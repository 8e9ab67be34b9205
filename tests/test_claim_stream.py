"""Claims scored on arrival against the batch rules."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import SMALL
from halyard.plans.fraud import claim_features_of, claim_stream_scoring, reference_failures, rule_scores
from halyard.streaming import claim_scoring
from halyard.streaming.claim_scoring import recent_counts, run_claim_stream, start_claim_stream

COLUMNS = ["claim_id", "rule_score", "high_amount", "early_claim", "repeat_claims", "risky_shop"]


def test_scores_equal_the_batch_rules(spark, tmp_path):
    claims, *others = [spark.read.parquet(os.path.join(SMALL, t + ".parquet"))
                       for t in ("claims", "policies", "vehicles", "claim_events")]
    # one policy gets a third of all claims, so that its history spans deliveries
    busy = claims.where("policy_id is not null").first()["policy_id"]
    pick = F.crc32("claim_id")
    claims = claims.withColumn("policy_id", F.when(pick % 3 == 0, F.lit(busy)).when(pick % 11 == 1, F.lit("no such policy"))
                               .when(pick % 11 != 2, F.col("policy_id"))).cache()
    part_of = F.date_trunc("year", "submitted_at")
    years = [r[0] for r in claims.select(part_of.alias("q")).distinct().orderBy("q").collect()]
    args = (str(tmp_path / "in" / "*"), str(tmp_path / "out"), str(tmp_path / "ckpt"), *others)
    for i, year in enumerate(years):
        part = claims.where(part_of == year)
        if i:  # some claims are delivered again
            part = part.unionByName(claims.where(part_of == years[i - 1]).limit(9))
        part.coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))
        run_claim_stream(spark, *args)

    got = spark.read.parquet(str(tmp_path / "out" / "scored")).select(COLUMNS)
    want = rule_scores(claim_features_of(claims, *others)).select(COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.where("repeat_claims").count() > 0
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert rejected.count() > 2
    assert rejected.count() == reference_failures(claims, *others[:2]).count()
    assert spark.read.parquet(str(tmp_path / "out" / "scoring_log")).count() == got.count()


def test_state_keeps_one_window():
    kept = np.zeros(0, np.int64)
    for start in range(0, 1000, 10):
        counts, kept = recent_counts(kept, np.arange(start, start + 10), 25)
        assert len(kept) <= 26
    assert counts.tolist() == [25] * 10
    counts, _ = recent_counts(np.array([5, 5]), np.array([5, 30, 31]), 25)
    assert counts.tolist() == [0, 3, 1]  # the window's start counts, the claim's own time does not


def test_table_of_many_files(spark, tmp_path):
    for table in ("claims", "policies", "vehicles", "claim_events"):
        spark.read.parquet(os.path.join(SMALL, table + ".parquet")).repartition(3).write.parquet(str(tmp_path / (table + ".parquet")))
    want = claim_stream_scoring(spark, SMALL).collect()
    assert len(want) > 0 and sorted(claim_stream_scoring(spark, str(tmp_path)).collect()) == sorted(want)


def test_policies_share_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(claim_scoring, "BUCKETS", 3)
    claims, *others = [spark.read.parquet(os.path.join(SMALL, t + ".parquet"))
                       for t in ("claims", "policies", "vehicles", "claim_events")]
    claims = claims.withColumn("policy_id", F.when(F.crc32("claim_id") % 5 > 0, F.col("policy_id")))
    claims.unionByName(claims.limit(20)).write.parquet(str(tmp_path / "in"))
    query = start_claim_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"), *others)
    query.awaitTermination()
    states = {s["operatorName"]: s["numRowsTotal"] for s in query.lastProgress["stateOperators"]}
    assert states["applyInPandasWithState"] == 3 < claims.select("policy_id").distinct().count()
    got = spark.read.parquet(str(tmp_path / "out" / "scored")).select(COLUMNS)
    want = rule_scores(claim_features_of(claims, *others)).select(COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


class State:
    """What a bucket's state does, without a stream."""

    exists, hasTimedOut, now = False, False, 0

    def getCurrentProcessingTimeMs(self):
        return self.now

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutDuration(self, ms):
        self.timeout = ms


def test_quiet_policies_leave_a_busy_bucket():
    state = State()
    count = claim_scoring._count_recent(50_000, expire=True)  # 50 ms

    def arrive(now, policies, at):
        state.now = now
        claims = pd.DataFrame({"claim_id": "c", "policy_id": policies, "at": at, "bucket": 1})
        return pd.concat(count((1,), iter([claims[:1], claims[1:]]), state))["recent_claims"].tolist()

    assert arrive(1000, ["a", "b", None, "a"], [10, 10, 10, 20]) == [0, 0, 0, 1]
    assert arrive(1040, ["b", None], [30, 30]) == [1, 0]
    assert arrive(1060, ["a", "b"], [40, 40]) == [0, 2]  # "a" was quiet for 60 ms
    assert arrive(1070, ["a", "b"], [None, 50]) == [0, 3]  # a missing time counts nothing
    assert arrive(1071, ["b"], [60]) == [4]
