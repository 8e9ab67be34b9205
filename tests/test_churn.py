import datetime as dt

import pytest

from conftest import ODD, SMALL
from halyard.plans import churn as ch

CASES = [
    (ch.usage_features, ch.USAGE_FEATURES_SQL),
    (ch.usage_trend, ch.USAGE_TREND_SQL),
    (ch.payment_features, ch.PAYMENT_FEATURES_SQL),
    (ch.support_features, ch.SUPPORT_FEATURES_SQL),
    (ch.churn_label, ch.CHURN_LABEL_SQL),
    (ch.churn_dataset_build, ch.CHURN_TABLE_SQL),
    (ch.tenure_bins, ch.TENURE_BINS_SQL),
    (ch.payment_amount_impute, ch.PAYMENT_IMPUTE_SQL),
    (ch.churn_rate_by_level, ch.CHURN_RATE_BY_LEVEL_SQL),
    (ch.collinear_features, ch.COLLINEAR_FEATURES_SQL),
    (ch.feature_selection, ch.FEATURE_SELECTION_SQL),
]


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, compare, job, sql, data_dir):
    compare(job(spark, data_dir), duck(data_dir), sql)


def _usage(spark, rows):
    return spark.createDataFrame(
        [(i, 1, "login", t) for i, t in enumerate(rows)],
        "event_id long, customer_id long, event_type string, timestamp timestamp_ntz")


def test_usage_window_edges(spark):
    cutoff = dt.date(2024, 6, 30)
    at = [dt.datetime(2024, 6, 23, 0, 0), dt.datetime(2024, 5, 31, 23, 0),
          dt.datetime(2024, 5, 30, 12, 0), dt.datetime(2024, 7, 1, 0, 0)]
    r = ch.usage_features_of(_usage(spark, at), cutoff).first()
    assert (r.events_7d, r.events_30d, r.days_since_last_event) == (1, 2, 7)


def test_trend_slope_rank_of_active_days(spark):
    days = [dt.datetime(2024, 6, d, 9) for d in (2, 9, 9, 20, 20, 20, 28, 28, 28, 28)]
    r = ch.usage_trend_of(_usage(spark, days)).first()
    assert r.active_days_30d == 4 and r.usage_trend_30d == pytest.approx(1.0)
    three = ch.usage_trend_of(_usage(spark, days[:6])).first()
    assert three.usage_trend_30d == 0.0


def test_label_edges(spark):
    subs = spark.createDataFrame(
        [(1, 1, dt.date(2024, 6, 30)), (2, 2, dt.date(2024, 7, 30)),
         (3, 3, dt.date(2024, 7, 31)), (4, 4, None)],
        "subscription_id long, customer_id long, churn_date date")
    got = {r.customer_id: r.churn_30d for r in ch.churn_label_of(subs).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0}
