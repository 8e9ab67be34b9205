import datetime as dt

import pytest

from conftest import ODD, SMALL
from halyard.plans import fraud as fr

CASES = [
    (fr.prior_claims_window, fr.PRIOR_CLAIMS_SQL),
    (fr.claim_features, fr.CLAIM_FEATURES_SQL),
    (fr.rule_fraud_score, fr.RULE_SCORE_SQL),
    (fr.stateless_fraud_score, fr.STATELESS_SCORE_SQL),
    (fr.claim_reference_check, fr.REFERENCE_CHECK_SQL),
    (fr.fraud_review_queue, fr.REVIEW_QUEUE_SQL),
    (fr.fraud_score_report, fr.FRAUD_REPORT_SQL),
    (fr.fraud_score_ranking, fr.FRAUD_RANKING_SQL),
    (fr.claim_events_flatten, fr.FLATTEN_EVENTS_SQL),
]


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, compare, job, sql, data_dir):
    compare(job(spark, data_dir), duck(data_dir), sql)


def _claims(spark, rows):
    return spark.createDataFrame(
        rows, "claim_id string, policy_id string, submitted_at timestamp_ntz")


def test_window_bounds(spark):
    t0 = dt.datetime(2024, 1, 1, 12, 0)
    rows = [("a", "p", t0), ("b", "p", t0 + dt.timedelta(days=30)),
            ("c", "p", t0 + dt.timedelta(days=30)),
            ("d", "p", t0 + dt.timedelta(days=30, seconds=1)),
            ("d", "p", t0 + dt.timedelta(days=30, seconds=1))]
    got = {r.claim_id: (r.prior_30d, r.prior_any)
           for r in fr.prior_claim_counts(_claims(spark, rows)).collect()}
    assert got == {"a": (0, 0), "b": (1, 1), "c": (1, 1), "d": (2, 3)}


def test_hot_policy_spread_over_days(spark):
    # one policy holding most claims, one claim per hour over 90 days
    t0 = dt.datetime(2024, 1, 1)
    rows = [(f"c{i}", "hot", t0 + dt.timedelta(hours=i)) for i in range(90 * 24)]
    rows += [("x1", "cold", t0)]
    out = {r.claim_id: r.prior_30d for r in fr.prior_claim_counts(_claims(spark, rows)).collect()}
    assert out["c0"] == 0 and out["c100"] == 100 and out["c2000"] == 30 * 24
    assert out["x1"] == 0


def test_hybrid_scores_merge_into_claims(spark):
    # made-up claims: one repeated, one without any score
    claims = spark.createDataFrame(
        [("a", 10.0, 1, 1, 1), ("b", 20.0, None, None, None), ("b", 20.0, None, None, None), ("c", 5.0, 9, 9, 9)],
        "claim_id string, claim_amount double, rule_score int, ml_score int, fraud_score int")
    rules = spark.createDataFrame([("a", 80), ("b", 30)], "claim_id string, rule_score int")
    anomalies = spark.createDataFrame([("a", 0.9), ("b", 0.5), ("x", 0.7)], "claim_id string, anomaly_score double")
    scores = fr.hybrid_rescore(claims, rules, anomalies)
    assert {tuple(r) for r in scores.collect()} == {("a", 80, 45, 100), ("b", 30, 25, 55), ("c", 0, 0, 0)}
    merged = fr.merge_scores(claims, scores.where("claim_id <> 'c'"))
    want = [("a", 10.0, 80, 45, 100), ("b", 20.0, 30, 25, 55), ("b", 20.0, 30, 25, 55), ("c", 5.0, 9, 9, 9)]
    assert sorted(map(tuple, merged.collect())) == want and merged.columns == claims.columns
    assert fr.merge_scores(merged, scores.where("claim_id <> 'c'")).exceptAll(merged).count() == 0


def test_far_claims_are_anomalous(spark):
    # made-up features: five claims far from the other 95
    rows = [(f"c{i}", 1.0 + i % 7 / 10, 300 + i, i % 2, 0) if i >= 5 else (f"c{i}", 9.0 + i, 1, 12, 1) for i in range(100)]
    features = spark.createDataFrame(rows, "claim_id string, amount_ratio double, days_since_start int, "
                                           "recent_claims int, risky_shop int")
    got = {r.claim_id: r for r in fr.anomaly_scores_of(features).collect()}
    assert len(got) == 100 and all(0 < r.anomaly_score <= 1 for r in got.values())
    assert 9 <= sum(r.is_anomaly for r in got.values()) <= 11
    assert all(got[f"c{i}"].is_anomaly for i in range(5))
