import datetime as dt

import numpy as np
import pytest

from conftest import ODD, SMALL
from halyard.plans import campaigns as cp

CASES = [
    (cp.funnel_metrics, cp.FUNNEL_SQL),
    (cp.conversion_bands, cp.CONVERSION_BANDS_SQL),
    (cp.conversion_regression, cp.CONVERSION_REGRESSION_SQL),
    (cp.calendar_conversions, cp.CALENDAR_SQL),
    (cp.campaign_correlation, cp.CAMPAIGN_CORRELATION_SQL),
]


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, compare, job, sql, data_dir):
    compare(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_welch_statistics(spark, duck, compare, data_dir):
    got = cp.platform_welch_test(spark, data_dir)
    compare(got.drop("p_value", "reject"), duck(data_dir), cp.WELCH_STATS_SQL)


def test_student_t_tail_known_values():
    from halyard.functions.stats import student_t_two_sided
    # two-sided critical values from standard t tables
    p = student_t_two_sided(np.array([2.228, 1.96, 12.706]), np.array([10.0, 1e6, 1.0]))
    assert p == pytest.approx([0.05, 0.05, 0.05], abs=2e-4)


def test_welch_p_value_and_constant_arms(spark):
    rows = []
    d0 = dt.date(2024, 1, 1)
    for i, (a, b) in enumerate([(10, 20), (12, 22), (11, 25), (13, 21)]):
        rows.append((d0 + dt.timedelta(days=i), "platform_a", "c1", 1, 1, a, 1.0))
        rows.append((d0 + dt.timedelta(days=i), "platform_b", "c1", 1, 1, b, 1.0))
        rows.append((d0 + dt.timedelta(days=i), "platform_a", "c2", 1, 1, 5, 1.0))
        rows.append((d0 + dt.timedelta(days=i), "platform_b", "c2", 1, 1, 5, 1.0))
    df = spark.createDataFrame(rows, "date date, platform string, campaign string, views long, "
                                     "clicks long, conversions long, ad_cost double")
    out = {r.campaign: r for r in cp.welch_of(df).collect()}
    a, b = np.array([10, 12, 11, 13.0]), np.array([20, 22, 25, 21.0])
    va, vb = a.var(ddof=1) / 4, b.var(ddof=1) / 4
    t = (a.mean() - b.mean()) / np.sqrt(va + vb)
    assert out["c1"].t == pytest.approx(t)
    assert out["c1"].p_value < 0.001 and out["c1"].reject
    assert out["c2"].t is None and out["c2"].p_value is None


def test_multi_regression_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    n = 200
    v = rng.integers(1000, 5000, n)
    c = (v * rng.uniform(0.02, 0.05, n)).astype(int)
    cost = c * rng.uniform(1, 3, n)
    conv = (0.1 * c + 0.002 * v + rng.normal(0, 2, n)).round().astype(int)
    d0 = dt.date(2024, 1, 1)
    rows = [(d0 + dt.timedelta(days=i), "platform_a", "c", int(v[i]), int(c[i]), int(conv[i]),
             float(cost[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "date date, platform string, campaign string, views long, "
                                     "clicks long, conversions long, ad_cost double")
    got = {r.term: r for r in cp.multi_regression(df).collect()}
    X = np.column_stack([np.ones(n), v, c, cost])
    beta, *_ = np.linalg.lstsq(X, conv, rcond=None)
    resid = conv - X @ beta
    for term, b in zip(["intercept", "views", "clicks", "ad_cost"], beta):
        assert got[term].coef == pytest.approx(b, rel=1e-5, abs=1e-7)
    assert got["views"].mse == pytest.approx(resid @ resid / n, rel=1e-6)


def test_cointegration_planted(spark):
    # made-up series: cost follows conversions (cointegrated) or wanders alone
    rng = np.random.default_rng(7)
    n = 300
    walk = np.cumsum(rng.normal(0, 1, n)) + 100
    tied = 3 * walk + rng.normal(0, 1, n)
    free = np.cumsum(rng.normal(0, 3, n)) + 300
    d0 = dt.date(2023, 1, 1)
    rows = []
    for i in range(n):
        day = d0 + dt.timedelta(days=i)
        rows.append((day, "platform_a", "tied", 1, 1, int(round(walk[i] * 10)), float(tied[i] * 10)))
        rows.append((day, "platform_a", "free", 1, 1, int(round(walk[i] * 10)), float(free[i] * 10)))
    df = spark.createDataFrame(rows, "date date, platform string, campaign string, views long, "
                                     "clicks long, conversions long, ad_cost double")
    out = {r.campaign: r for r in cp.cointegration_of(df).collect()}
    assert out["tied"].cointegrated_5pct and out["tied"].beta == pytest.approx(3.0, rel=0.05)
    assert not out["free"].cointegrated_5pct
