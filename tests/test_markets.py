import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from halyard.plans import markets as mk

CASES = [
    (mk.price_series_prepare, mk.PRICE_SERIES_SQL),
    (mk.price_returns, mk.PRICE_RETURNS_SQL),
    (mk.return_covariance, mk.RETURN_COVARIANCE_SQL),
    (mk.future_frame, mk.FUTURE_FRAME_SQL),
]


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, compare, job, sql, data_dir):
    compare(job(spark, data_dir), duck(data_dir), sql)


def _series(spark, ticker, values, start=dt.date(2022, 1, 3)):
    rows = [(ticker, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def test_forecast_recovers_trend_and_weekly_pattern(spark):
    days = np.arange(800)
    week = np.array([0, 1, 2, 3, 2, 1, 0.0])
    y = 100 + 0.05 * days + 2 * week[days % 7]
    prices = _series(spark, "T", y)
    fc = mk.forecasts_of(mk.prepare_series(prices)).toPandas().sort_values("ds")
    fut = fc[~fc.history]
    assert len(fut) == 30 and len(fc) == 830
    truth = 100 + 0.05 * np.arange(800, 830) + 2 * week[np.arange(800, 830) % 7]
    assert np.abs(fut.yhat.to_numpy() - truth).max() < 1.0
    assert np.allclose(fc.trend + fc.weekly + fc.yearly, fc.yhat)
    assert (fut.yhat_lower < fut.yhat).all() and (fut.yhat < fut.yhat_upper).all()


def test_portfolio_stats_against_numpy(spark):
    mu = spark.createDataFrame([("A", 0.01), ("B", 0.02)], "ticker string, expected_return double")
    cov = spark.createDataFrame([("A", "A", 0.04), ("A", "B", 0.01), ("B", "A", 0.01),
                                 ("B", "B", 0.09)], "ticker_a string, ticker_b string, cov double")
    w = spark.createDataFrame([(0, "A", 0.25), (0, "B", 0.75)],
                              "portfolio long, ticker string, weight double")
    r = mk.portfolio_stats(w, mu, cov, risk_free=0.001).first()
    wv = np.array([0.25, 0.75])
    S = np.array([[0.04, 0.01], [0.01, 0.09]])
    vol = np.sqrt(wv @ S @ wv)
    assert r.expected_return == pytest.approx(0.0175)
    assert r.volatility == pytest.approx(vol)
    assert r.sharpe_ratio == pytest.approx((0.0175 - 0.001) / vol)


def test_best_portfolio_is_best_of_candidates(spark):
    mu = spark.createDataFrame([("A", 0.01), ("B", 0.02), ("C", 0.0)],
                               "ticker string, expected_return double")
    S = {("A", "A"): 0.04, ("B", "B"): 0.09, ("C", "C"): 0.01}
    cov = spark.createDataFrame([(a, b, S.get((a, b), 0.0)) for a in "ABC" for b in "ABC"],
                                "ticker_a string, ticker_b string, cov double")
    best = mk.best_portfolio_of(spark, mu, cov, n=300, seed=7).first()
    assert abs(sum(best.weights.values()) - 1) < 1e-9
    w = mk.candidate_weights(spark, mu.select("ticker"), 300, 7)
    allstats = mk.portfolio_stats(w, mu, cov).agg(F.max("sharpe_ratio")).first()[0]
    assert best.sharpe_ratio == pytest.approx(allstats)
    again = mk.best_portfolio_of(spark, mu, cov, n=300, seed=7).first()
    assert again.candidate == best.candidate


def test_summary_rounding_and_expected_returns(spark):
    prices = _series(spark, "T", [10.0 + i for i in range(60)])
    fc = mk.forecasts_of(mk.prepare_series(prices))
    er = mk.expected_returns_of(fc).first()
    assert er.steps == 89 and er.expected_return > 0
    s = mk.forecast_summary_of(prices, fc).first()
    assert s.last_price == 69.0 and s.expected_price == pytest.approx(84.5, abs=0.6)


def test_blocks_of_tickers_against_numpy(spark, monkeypatch):
    monkeypatch.setattr(mk, "BLOCK_TICKERS", 4)
    rng = np.random.default_rng(3)
    r = np.where(rng.random((11, 40)) < 0.8, 5 + rng.normal(size=(11, 40)), np.nan)  # made-up returns, some dates missing
    names = [f"T{i}" for i in range(11)]
    rows = [(names[i], dt.date(1969, 12, 20) + dt.timedelta(days=int(d)), float(r[i, d])) for i, d in zip(*np.nonzero(~np.isnan(r)))]
    cov = mk.covariance_of(spark.createDataFrame(rows, "ticker string, date date, return double"), 2.0)
    got = {(x.ticker_a, x.ticker_b): (x.n, x["cov"]) for x in cov.collect()}
    assert len(got) == 121 == cov.count()
    sigma = np.zeros((11, 11))
    for i in range(11):
        for j in range(11):
            both = ~np.isnan(r[i] + r[j])
            sigma[i, j] = 2 * np.cov(r[i, both], r[j, both])[0, 1]
            assert got[names[i], names[j]] == (both.sum(), pytest.approx(sigma[i, j]))
            assert got[names[i], names[j]] == got[names[j], names[i]]
    w = rng.random((3, 11))
    weights = spark.createDataFrame([(p, names[i], float(w[p, i])) for p in range(3) for i in range(11)], "portfolio long, ticker string, weight double")
    mu = spark.createDataFrame([(t, 0.1) for t in names], "ticker string, expected_return double")
    stats = {x.portfolio: x.volatility for x in mk.portfolio_stats(weights, mu, cov).collect()}
    assert stats == {p: pytest.approx(np.sqrt(w[p] @ sigma @ w[p])) for p in range(3)}
