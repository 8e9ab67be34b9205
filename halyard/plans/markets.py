"""Price series, returns, covariance, forecasts and portfolio search.

A ticker's series holds one row per trading day once redelivered copies are
dropped, so per-ticker windows and per-ticker model fits work on groups
bounded by the calendar, not by the size of the table. Covariances and
portfolio variances are products of blocks of tickers. The portfolio search draws its weights from a hash of
(candidate, ticker, seed), so every candidate is reproducible and the
search is spread over ``spark.range`` partitions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.operators.sparse_rows import Rows, rows_of
from halyard.session import stored
from halyard.sources.tables import read_table

HORIZON = 30
BLOCK_TICKERS = 1024  # tickers on each side of a block of covariances
COVARIANCES = pa.schema({"ticker_a": pa.string(), "ticker_b": pa.string(), "n": pa.int64(), "cov": pa.float64()})
VARIANCES = pa.schema({"portfolio": pa.int64(), "_var": pa.float64()})
INTERVAL_Z = 1.2815515655446004  # standard normal 0.9 quantile: 80% bounds
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER, WEEKLY_ORDER = 10, 3
# Ridge weights on scaled prices, standing in for the Laplace/normal priors.
CHANGEPOINT_PENALTY, SEASONAL_PENALTY = 200.0, 0.005


def price_rows(prices: DataFrame) -> DataFrame:
    return prices.dropDuplicates(["ticker", "date"])


def prepare_series(prices: DataFrame) -> DataFrame:
    """(ticker, ds, y, filled): null closes replaced by the ticker's mean
    close. The means are one aggregated row per ticker, joined back."""
    p = price_rows(prices)
    means = p.groupBy("ticker").agg(F.avg("close").alias("_mean"))
    return p.join(means, "ticker").select(
        "ticker", F.col("date").cast("timestamp_ntz").alias("ds"),
        F.coalesce("close", "_mean").alias("y"), F.col("close").isNull().alias("filled"))


def returns_of(prices: DataFrame) -> DataFrame:
    p = price_rows(prices).where(F.col("close").isNotNull())
    w = Window.partitionBy("ticker").orderBy("date")
    r = p.select("ticker", "date", "close", F.lag("date").over(w).alias("prev_date"),
                 F.lag("close").over(w).alias("_prev"))
    return r.where(F.col("prev_date").isNotNull()).select(
        "ticker", "date", "prev_date", (F.col("close") / F.col("_prev") - 1).alias("return"))


def _filled(rows: Rows, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sparse rows as a matrix over sorted ``columns``, and where it has values."""
    at = rows.row() * len(columns) + np.searchsorted(columns, rows.col)
    shape, size = (len(rows.id), len(columns)), len(rows.id) * len(columns)
    return np.bincount(at, rows.val, size).reshape(shape), (np.bincount(at, minlength=size) > 0).reshape(shape).astype(float)


def _block_covariances(left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
    """Covariances of every series of one block with every one of another."""
    if not left.num_rows or not right.num_rows:
        return COVARIANCES.empty_table()
    a, b = rows_of(left), rows_of(right)
    days = np.union1d(a.col, b.col)
    (ra, ha), (rb, hb) = _filled(a, days), _filled(b, days)
    # a pair is undefined if either return is on a common date
    odd = (~np.isfinite(ra)).astype(float) @ hb.T + ha @ (~np.isfinite(rb)).astype(float).T > 0
    ra, rb = [np.where(np.isfinite(r), r, 0.0) for r in (ra, rb)]
    # around each series' own mean, which changes no covariance but keeps its digits
    ra, rb = [(r - r.sum(1, keepdims=True) / np.maximum(h.sum(1, keepdims=True), 1)) * h for r, h in ((ra, ha), (rb, hb))]
    n = ha @ hb.T
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = (ra @ rb.T - (ra @ hb.T) * (ha @ rb.T) / n) / (n - 1)
    cov[odd] = np.nan
    if same:
        cov = np.triu(cov) + np.triu(cov, 1).T
    i, j = np.nonzero(n)
    first, second, n, cov = a.id[i], b.id[j], n[i, j].astype(np.int64), cov[i, j]
    if not same:
        first, second, n, cov = np.concatenate((first, second)), np.concatenate((second, first)), np.tile(n, 2), np.tile(cov, 2)
    return pa.table({"ticker_a": pa.array(first, pa.string()), "ticker_b": pa.array(second, pa.string()), "n": n,
                     "cov": pa.array(cov, mask=n < 2)})


def covariance_of(returns: DataFrame, periods_per_year: float = 1.0) -> DataFrame:
    """Sample covariance over common dates for every ordered ticker pair.
    Tickers are dealt to blocks; a task takes two blocks and both orders of
    their pairs."""
    day = F.struct(F.unix_date("date").alias("d"), F.col("return").alias("r"))
    series = stored(returns.where("ticker is not null and date is not null and `return` is not null")
                    .groupBy(F.col("ticker").alias("id")).agg(F.collect_list(day).alias("s"))
                    .select("id", F.col("s.d").alias("idx"), F.col("s.r").alias("val")), "returns")
    tickers = series.count()
    blocks = max(1, math.ceil(tickers / BLOCK_TICKERS), min(8, tickers // 32))
    series = series.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    left = series.select("id", "idx", "val", F.col("own").alias("a"), F.explode(F.sequence("own", F.lit(blocks - 1))).alias("b"))
    # fresh column names, as the table meets itself
    right = (series.select(*[F.col(c).alias(c) for c in series.columns])
             .select("id", "idx", "val", F.explode(F.sequence(F.lit(0), F.col("own"))).alias("a"), F.col("own").alias("b")))
    g = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        lambda key, x, y: _block_covariances(x, y, key[0].as_py() == key[1].as_py()), "ticker_a string, ticker_b string, n long, cov double")
    return g.withColumn("cov", F.col("cov") * F.lit(float(periods_per_year)))


def future_frame_of(series: DataFrame, periods: int = HORIZON) -> DataFrame:
    hist = series.select("ticker", "ds", F.lit(True).alias("history"))
    last = series.groupBy("ticker").agg(F.max("ds").alias("_last"))
    fut = last.select("ticker", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_h"),
                      "_last").select(
        "ticker", F.expr("_last + make_interval(0, 0, 0, _h)").cast("timestamp_ntz").alias("ds"),
        F.lit(False).alias("history"))
    return hist.unionByName(fut)


# ----------------------------------------------------------------- forecast

FORECAST_SCHEMA = ("ticker string, ds timestamp_ntz, history boolean, y double, yhat double, "
                   "yhat_lower double, yhat_upper double, trend double, weekly double, "
                   "yearly double")


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        x = 2.0 * math.pi * k * days / period
        cols += [np.sin(x), np.cos(x)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def fit_forecast(pdf: pd.DataFrame, periods: int = HORIZON) -> pd.DataFrame:
    """Additive model for one ticker: piecewise-linear trend with
    changepoints in the first 80% of history, weekly and yearly Fourier
    terms (each only when the history spans two periods), ridge-penalised
    least squares on scaled prices; 80% bounds from the residual spread,
    widening with the horizon."""
    h = pdf.dropna(subset=["y"]).sort_values("ds")
    ticker = pdf["ticker"].iloc[0]
    cols = ["ticker", "ds", "history", "y", "yhat", "yhat_lower", "yhat_upper", "trend",
            "weekly", "yearly"]
    if len(h) == 0:
        return pd.DataFrame(columns=cols)
    ds = pd.to_datetime(h["ds"]).to_numpy()
    y = h["y"].to_numpy(dtype=float)
    day = np.timedelta64(1, "D")
    last = ds[-1]
    future = np.array([last + i * day for i in range(1, periods + 1)], dtype=ds.dtype)
    all_ds = np.concatenate([ds, future])
    epoch_days = (all_ds - np.datetime64("1970-01-01")) / day
    t0, span = epoch_days[0], max(epoch_days[len(ds) - 1] - epoch_days[0], 1.0)
    t = (epoch_days - t0) / span
    n = len(ds)
    hist_size = int(math.floor(n * CHANGEPOINT_RANGE))
    cps = []
    if hist_size > 1:
        idx = np.linspace(0, hist_size - 1, N_CHANGEPOINTS + 1).round().astype(int)[1:]
        cps = sorted(set(t[idx].tolist()))
    trend_cols = [np.ones_like(t), t] + [np.maximum(t - s, 0.0) for s in cps]
    span_days = epoch_days[n - 1] - epoch_days[0]
    weekly = _fourier(epoch_days, 7.0, WEEKLY_ORDER if span_days >= 14 else 0)
    yearly = _fourier(epoch_days, 365.25, YEARLY_ORDER if span_days >= 730 else 0)
    X = np.column_stack(trend_cols + [weekly, yearly])
    n_tr, n_w = len(trend_cols), weekly.shape[1]
    scale = max(float(np.abs(y).max()), 1e-12)
    pen = np.zeros(X.shape[1])
    pen[2:n_tr] = CHANGEPOINT_PENALTY
    pen[n_tr:] = SEASONAL_PENALTY
    Xh = X[:n]
    beta = np.linalg.solve(Xh.T @ Xh + np.diag(pen) + 1e-9 * np.eye(X.shape[1]),
                           Xh.T @ (y / scale)) * scale
    trend = X[:, :n_tr] @ beta[:n_tr]
    wk = X[:, n_tr:n_tr + n_w] @ beta[n_tr:n_tr + n_w]
    yr = X[:, n_tr + n_w:] @ beta[n_tr + n_w:]
    yhat = trend + wk + yr
    resid = y - yhat[:n]
    sigma = float(np.sqrt(np.mean(resid ** 2))) if n > 1 else 0.0
    steps = np.concatenate([np.zeros(n), np.arange(1, periods + 1)])
    half = INTERVAL_Z * sigma * np.sqrt(1.0 + steps / max(n, 1))
    return pd.DataFrame({
        "ticker": ticker, "ds": all_ds, "history": np.arange(len(all_ds)) < n,
        "y": np.concatenate([y, np.full(periods, np.nan)]), "yhat": yhat,
        "yhat_lower": yhat - half, "yhat_upper": yhat + half, "trend": trend,
        "weekly": wk, "yearly": yr})[cols]


def forecasts_of(series: DataFrame, periods: int = HORIZON) -> DataFrame:
    """One fitted model per ticker (a group is the ticker's daily series)."""
    return series.select("ticker", "ds", "y").groupBy("ticker").applyInPandas(
        lambda pdf: fit_forecast(pdf, periods), FORECAST_SCHEMA)


def expected_returns_of(forecasts: DataFrame) -> DataFrame:
    """Mean step-to-step relative change of yhat over history and horizon."""
    w = Window.partitionBy("ticker").orderBy("ds")
    ch = forecasts.select("ticker", (F.col("yhat") / F.lag("yhat").over(w) - 1).alias("_r"))
    return ch.groupBy("ticker").agg(F.avg("_r").alias("expected_return"),
                                    F.count("_r").cast("bigint").alias("steps"))


def _round2(c) -> F.Column:
    return F.floor(c * 100 + 0.5) / 100


def forecast_summary_of(prices: DataFrame, forecasts: DataFrame,
                        days: int = HORIZON) -> DataFrame:
    """Last close, mean forecast over the horizon and the change in percent,
    each rounded half up to two decimals."""
    last = (price_rows(prices).where(F.col("close").isNotNull()).groupBy("ticker")
            .agg(F.max_by("close", "date").alias("last_price")))
    exp = (forecasts.where(~F.col("history")).groupBy("ticker")
           .agg(F.avg("yhat").alias("expected_price")))
    j = last.join(exp, "ticker")
    ret = (F.col("expected_price") - F.col("last_price")) / F.col("last_price") * 100
    return j.select("ticker", _round2(F.col("last_price")).alias("last_price"),
                    _round2(F.col("expected_price")).alias("expected_price"),
                    _round2(ret).alias("predicted_return_pct"))


# ---------------------------------------------------------------- portfolios

def _block_variances(cov: pa.Table, weights: pa.Table) -> pa.Table:
    """Each portfolio's part of wᵀΣw from one block of covariances."""
    if not cov.num_rows or not weights.num_rows:
        return VARIANCES.empty_table()
    rows = rows_of(weights)
    portfolios, names = np.unique(rows.col), pd.Index(rows.id)
    w, held = _filled(rows, portfolios)
    a, b = names.get_indexer(cov["ticker_a"].to_pandas()), names.get_indexer(cov["ticker_b"].to_pandas())
    known = (a >= 0) & (b >= 0)
    (ua, a), (ub, b) = np.unique(a[known], return_inverse=True), np.unique(b[known], return_inverse=True)
    at, size = a * len(ub) + b, len(ua) * len(ub)
    sigma = np.bincount(at, cov["cov"].to_numpy()[known], size).reshape(len(ua), len(ub))
    given = (np.bincount(at, minlength=size) > 0).reshape(sigma.shape).astype(float)
    part = ((sigma.T @ w[ua]) * w[ub]).sum(0)
    met = ((given.T @ held[ua]) * held[ub]).sum(0) > 0
    return pa.table({"portfolio": portfolios[met].astype(np.int64), "_var": part[met]})


def _variances(weights: DataFrame, cov: DataFrame) -> DataFrame:
    """wᵀΣw per portfolio. The covariances are cut into blocks of tickers; each
    block meets the weights of its tickers, one row a ticker."""
    blocks = max(1, math.ceil(weights.select("ticker").distinct().count() / BLOCK_TICKERS))

    def block(ticker: str) -> F.Column:
        return F.pmod(F.xxhash64(ticker), F.lit(blocks)).cast("int")

    held = (weights.groupBy(F.col("ticker").alias("id")).agg(F.collect_list(F.struct("portfolio", "weight")).alias("s"))
            .select("id", F.col("s.portfolio").alias("idx"), F.col("s.weight").alias("val"), block("id").alias("own")))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    pairs = F.array_distinct(F.concat(F.transform(every, lambda o: F.struct(F.col("own").alias("a"), o.alias("b"))),
                                      F.transform(every, lambda o: F.struct(o.alias("a"), F.col("own").alias("b")))))
    held = held.select("id", "idx", "val", F.explode(pairs).alias("p")).select("id", "idx", "val", "p.a", "p.b")
    c = cov.select("ticker_a", "ticker_b", F.coalesce("cov", F.lit(0.0)).alias("cov"), block("ticker_a").alias("a"), block("ticker_b").alias("b"))
    return (c.groupBy("a", "b").cogroup(held.groupBy("a", "b")).applyInArrow(_block_variances, "portfolio long, _var double")
            .groupBy("portfolio").agg(F.sum("_var").alias("_var")))


def portfolio_stats(weights: DataFrame, mu: DataFrame, cov: DataFrame,
                    risk_free: float = 0.01) -> DataFrame:
    """Per portfolio id: return w·μ, volatility sqrt(wᵀΣw) and Sharpe ratio
    (0 at zero volatility). ``weights`` is (portfolio, ticker, weight);
    missing covariances count as 0."""
    w = weights.join(mu.select("ticker", "expected_return"), "ticker")
    ret = w.groupBy("portfolio").agg(
        F.sum(F.col("weight") * F.col("expected_return")).alias("expected_return"))
    var = _variances(weights, cov)
    out = ret.join(var, "portfolio")
    vol = F.sqrt(F.greatest(F.col("_var"), F.lit(0.0)))
    return out.select("portfolio", "expected_return", vol.alias("volatility"),
                      F.when(vol != 0, (F.col("expected_return") - F.lit(risk_free)) / vol)
                      .otherwise(F.lit(0.0)).alias("sharpe_ratio"))


def uniform_draw(*cols) -> F.Column:
    """Repeatable uniform [0, 1) draw from md5 of the values joined by ':'."""
    h = F.substring(F.md5(F.concat_ws(":", *[F.col(c).cast("string") if isinstance(c, str) else c
                                             for c in cols])), 1, 13)
    return F.conv(h, 16, 10).cast("double") / float(2 ** 52)


def candidate_weights(spark: SparkSession, tickers: DataFrame, n: int, seed: int) -> DataFrame:
    """(portfolio, ticker, weight) for n random long-only candidates."""
    # each ticker row fans out to the n candidates: n weights per ticker
    raw = tickers.select("ticker", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.lit(n - 1).cast("bigint")))
                         .alias("portfolio")).repartition("portfolio").withColumn(
        "_u", uniform_draw("portfolio", "ticker", F.lit(str(seed))))
    tot = raw.groupBy("portfolio").agg(F.sum("_u").alias("_t"))
    return raw.join(tot, "portfolio").select("portfolio", "ticker",
                                             (F.col("_u") / F.col("_t")).alias("weight"))


def best_portfolio_of(spark: SparkSession, mu: DataFrame, cov: DataFrame, n: int = 5000,
                      risk_free: float = 0.01, seed: int = 42) -> DataFrame:
    """Highest Sharpe ratio among n random candidates; the lowest candidate
    id wins ties. Weights are returned as a ticker → weight map."""
    mu = stored(mu, "expected_returns")
    w = stored(candidate_weights(spark, mu.select("ticker").distinct(), n, seed), "portfolios")
    stats = portfolio_stats(w, mu, cov, risk_free)
    best = stats.agg(F.max_by(F.struct("portfolio", "expected_return", "volatility",
                                       "sharpe_ratio"),
                              F.struct("sharpe_ratio", -F.col("portfolio"))).alias("b")
                     ).select("b.*")
    best = stored(best, "portfolios")  # one row
    wm = w.join(best.select("portfolio"), "portfolio").groupBy("portfolio").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("ticker", "weight"))))
        .alias("weights"))
    return best.join(wm, "portfolio").select(
        F.col("portfolio").alias("candidate"), "expected_return", "volatility",
        "sharpe_ratio", "weights", F.lit(n).cast("bigint").alias("candidates"))


# ------------------------------------------------------------- query entries

def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticker_prices")


def price_series_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_series(_prices(spark, data_dir))


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_of(_prices(spark, data_dir))


def return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariance_of(returns_of(_prices(spark, data_dir)))


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return future_frame_of(prepare_series(_prices(spark, data_dir)))


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts_of(prepare_series(_prices(spark, data_dir))).select(
        "ticker", "ds", "history", "y", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts_of(prepare_series(_prices(spark, data_dir))).select(
        "ticker", "ds", "history", "trend", "weekly", "yearly", "yhat")


def expected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_returns_of(forecasts_of(prepare_series(_prices(spark, data_dir))))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prices(spark, data_dir)
    return forecast_summary_of(p, forecasts_of(prepare_series(p)))


def portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal weights over every ticker with an expected return."""
    p = _prices(spark, data_dir)
    mu = stored(expected_returns_of(forecasts_of(prepare_series(p))), "expected_returns")
    cov = covariance_of(returns_of(p))
    ones = mu.select(F.lit(0).cast("bigint").alias("portfolio"), "ticker")
    tot = ones.groupBy("portfolio").agg(F.count(F.lit(1)).alias("_k"))
    w = ones.join(tot, "portfolio").select("portfolio", "ticker",
                                           (1.0 / F.col("_k")).alias("weight"))
    return portfolio_stats(w, mu, cov)


def best_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prices(spark, data_dir)
    mu = expected_returns_of(forecasts_of(prepare_series(p)))
    return best_portfolio_of(spark, mu, covariance_of(returns_of(p)))


# ------------------------------------------------- reference SQL (DuckDB)

_PRICES_CTE = "p AS (SELECT DISTINCT ON (ticker, date) * FROM ticker_prices)"

PRICE_SERIES_SQL = f"""WITH {_PRICES_CTE}, m AS (SELECT ticker, avg(close) AS mc FROM p GROUP BY ticker)
SELECT ticker, CAST(date AS TIMESTAMP) AS ds, coalesce(close, mc) AS y, close IS NULL AS filled
FROM p JOIN m USING (ticker)"""

_RETURNS_BODY = """SELECT ticker, date, prev_date, close / prev_close - 1 AS "return" FROM (
  SELECT ticker, date, close, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
  FROM p WHERE close IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY date))
WHERE prev_date IS NOT NULL"""

PRICE_RETURNS_SQL = f"WITH {_PRICES_CTE}\n{_RETURNS_BODY}"

RETURN_COVARIANCE_SQL = f"""WITH {_PRICES_CTE}, r AS ({_RETURNS_BODY})
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 THEN covar_samp(a."return", b."return") END AS cov
FROM r a JOIN r b USING (date) GROUP BY a.ticker, b.ticker"""

FUTURE_FRAME_SQL = f"""WITH s AS ({PRICE_SERIES_SQL})
SELECT ticker, ds, true AS history FROM s
UNION ALL
SELECT ticker, max(ds) + INTERVAL (h) DAY, false FROM s, range(1, 31) t(h) GROUP BY ticker, h"""
