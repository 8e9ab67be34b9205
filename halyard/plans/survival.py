"""Ridge-penalised Cox proportional hazards (Efron ties) and churn
probabilities at fixed horizons.

Each Newton step is one Spark aggregate: per distinct duration, the sums
Σr, Σr·x and Σr·x·xᵀ (r = exp(β·x)) over all rows and over events, plus the
event count and Σx over events. Durations are whole days, so this table has
at most one row per day of tenure whatever the number of subscriptions;
the risk-set cumulation, the Efron terms and the p × p solve run on those
rows in numpy. The Breslow baseline is a step table over days, joined to
subscriptions by day.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.plans.churn import CUTOFF, NUMERIC_FEATURES, build_churn_table
from halyard.sources.tables import read_table

COVARIATES = [c for c in NUMERIC_FEATURES if c != "tenure_days"]
PENALIZER = 0.1
HORIZONS = (30, 60, 90)
#: Tied events of a duration whose terms are added one by one.
FIRST = 64


def survival_rows(spark: SparkSession, data_dir: str, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Churn rows with tenure > 0, duration = tenure, event = churned by the
    cutoff, covariates standardised by mean and population deviation."""
    t = build_churn_table(spark, data_dir, cutoff).where(F.col("tenure_days") > 0)
    subs = read_table(spark, data_dir, "subscriptions").select("subscription_id", "churn_date")
    t = t.join(subs, "subscription_id", "left")
    st = t.agg(*[F.avg(c).alias(f"m_{c}") for c in COVARIATES],
               *[F.stddev_pop(c).alias(f"s_{c}") for c in COVARIATES]).first()
    xs = []
    for c in COVARIATES:
        m, s = st[f"m_{c}"] or 0.0, st[f"s_{c}"]
        xs.append((F.col(c).cast("double") - F.lit(m)) / F.lit(s) if s else F.lit(0.0))
    event = F.coalesce(F.col("churn_date") <= F.lit(cutoff), F.lit(False)).cast("int")
    return t.select("subscription_id", F.col("tenure_days").alias("duration"),
                    event.alias("event"), F.array(*xs).alias("x"))


def _duration_sums(rows: DataFrame, beta: np.ndarray) -> dict[str, np.ndarray]:
    """Per distinct duration: Σr, Σr·x, Σr·x·xᵀ over all rows and over
    events, the event count and Σx over events. Each task folds its rows
    with numpy (β travels with the function, so no code is regenerated per
    step) and emits one long row per (duration, statistic); Spark sums them
    by key."""
    p = len(beta)
    b = np.asarray(beta, dtype=float).copy()
    width = 3 + 3 * p + 2 * p * p

    def fold(batches):
        import pandas as pd
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if not len(pdf):
                continue
            X = np.vstack(pdf["x"].to_numpy()).astype(float)
            ev = pdf["event"].to_numpy(dtype=float)
            r = np.exp(X @ b)
            xx = (X[:, :, None] * X[:, None, :]).reshape(len(X), p * p)
            stats = np.hstack([r[:, None], (r * ev)[:, None], ev[:, None], r[:, None] * X,
                               (r * ev)[:, None] * X, ev[:, None] * X, r[:, None] * xx,
                               (r * ev)[:, None] * xx])
            dur = pdf["duration"].to_numpy()
            keys, inv = np.unique(dur, return_inverse=True)
            sums = np.zeros((len(keys), width))
            np.add.at(sums, inv, stats)
            for k, row in zip(keys, sums):
                acc[int(k)] = acc.get(int(k), 0) + row
        if acc:
            ks = np.array(list(acc.keys()))
            vals = np.vstack(list(acc.values()))
            yield pd.DataFrame({"duration": np.repeat(ks, width),
                                "k": np.tile(np.arange(width), len(ks)),
                                "v": vals.ravel()})

    long = rows.select("duration", "event", "x").mapInPandas(
        fold, "duration long, k int, v double")
    got = long.groupBy("duration", "k").agg(F.sum("v").alias("v")).collect()
    durs = sorted({r["duration"] for r in got}, reverse=True)
    pos = {d: i for i, d in enumerate(durs)}
    M = np.zeros((len(durs), width))
    for r in got:
        M[pos[r["duration"]], r["k"]] = r["v"]
    n = len(durs)
    o = 3
    out = {"duration": np.array(durs), "s0": M[:, 0], "d0": M[:, 1], "d": M[:, 2],
           "s1": M[:, o:o + p], "d1": M[:, o + p:o + 2 * p], "e1": M[:, o + 2 * p:o + 3 * p]}
    o += 3 * p
    out["s2"] = M[:, o:o + p * p].reshape(n, p, p)
    out["d2"] = M[:, o + p * p:o + 2 * p * p].reshape(n, p, p)
    return out


def tie_sums(total: np.ndarray, tied: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Σ log φ, Σ 1/φ and Σ 1/φ² over φ = total − m/events · tied, m < events.

    The ``FIRST`` smallest terms are added one by one, the others by the
    Euler–Maclaurin formula, so the work does not grow with the events."""
    step, low = tied / events, np.maximum(total - tied, 0)
    nth = np.arange(1, FIRST + 1)
    phi = np.where(nth <= events[:, None], low[:, None] + nth * step[:, None], np.inf)
    logs = np.log(np.where(np.isinf(phi), 1, phi)).sum(axis=1)
    ones, squares = (1 / phi).sum(axis=1), (1 / phi ** 2).sum(axis=1)
    many = events > FIRST
    n, h, a, b = events[many] - FIRST, step[many], low[many] + FIRST * step[many], total[many]
    x = n * h / a
    logs[many] += (n * np.log(a) + a / h * ((1 + x) * np.log1p(x) - x) + np.log1p(x) / 2
                   + (h / b - h / a) / 12 - (h ** 3 / b ** 3 - h ** 3 / a ** 3) / 360)
    ones[many] += (np.log1p(x) / h + (1 / b - 1 / a) / 2
                   - (h / b ** 2 - h / a ** 2) / 12 + (h ** 3 / b ** 4 - h ** 3 / a ** 4) / 120)
    squares[many] += (n / (a * b) + (1 / b ** 2 - 1 / a ** 2) / 2
                      - (h / b ** 3 - h / a ** 3) / 6 + (h ** 3 / b ** 5 - h ** 3 / a ** 5) / 30)
    return logs, ones, squares


def _efron(sums: dict, beta: np.ndarray, penalizer: float):
    """Penalised log partial likelihood, gradient and information."""
    # risk sets: durations ≥ t, so cumulate from the longest duration down
    at = sums["d"] > 0
    S0, S1, S2 = (np.cumsum(sums[k], axis=0)[at] for k in ("s0", "s1", "s2"))
    d, d0, d1, d2 = (sums[k][at] for k in ("d", "d0", "d1", "d2"))
    logs, ones, squares = tie_sums(S0, d0, d)
    # with f = m/d, f·d0 = S0 − φ turns sums of f/φ, f/φ² and f²/φ² into the three above
    f_ones = (S0 * ones - d) / d0
    f_squares = (S0 * squares - ones) / d0
    ff_squares = (S0 ** 2 * squares - 2 * S0 * ones + d) / d0 ** 2
    events = sums["e1"][at].sum(axis=0)
    ll = float(events @ beta) - logs.sum() - penalizer * 0.5 * float(beta @ beta)
    grad = events - ones @ S1 + f_ones @ d1 - penalizer * beta
    cross = (S1 * f_squares[:, None]).T @ d1
    info = (np.tensordot(ones, S2, 1) - np.tensordot(f_ones, d2, 1) - (S1 * squares[:, None]).T @ S1
            + cross + cross.T - (d1 * ff_squares[:, None]).T @ d1 + penalizer * np.eye(len(beta)))
    return ll, grad, info


def fit_cox(rows: DataFrame, penalizer: float = PENALIZER, max_steps: int = 50,
            tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray, dict]:
    """Newton–Raphson with step halving; returns (β, se, last sums)."""
    rows = rows.cache()
    p = len(COVARIATES)
    beta = np.zeros(p)
    sums = _duration_sums(rows, beta)
    ll, grad, info = _efron(sums, beta, penalizer)
    for _ in range(max_steps):
        step = np.linalg.solve(info, grad)
        t = 1.0
        while True:
            cand = beta + t * step
            c_sums = _duration_sums(rows, cand)
            c_ll, c_grad, c_info = _efron(c_sums, cand, penalizer)
            if c_ll >= ll - 1e-12 or t < 1e-4:
                break
            t *= 0.5
        done = abs(c_ll - ll) < tol * (1 + abs(ll))
        beta, sums, ll, grad, info = cand, c_sums, c_ll, c_grad, c_info
        if done and np.max(np.abs(grad)) < 1e-6 * (1 + np.max(np.abs(beta))):
            break
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    return beta, se, sums


def baseline_hazard(sums: dict) -> list[tuple[int, float]]:
    """Breslow H0 at each event time: Σ_{s ≤ t} d_s / Σ_{risk set at s} r."""
    S0 = np.cumsum(sums["s0"])
    dur = sums["duration"]
    steps = [(int(dur[k]), sums["d"][k] / S0[k]) for k in range(len(dur)) if sums["d"][k] > 0]
    steps.sort()
    out, acc = [], 0.0
    for t, h in steps:
        acc += h
        out.append((t, float(acc)))
    return out


def cox_table(spark: SparkSession, beta: np.ndarray, se: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        [(c, float(b), float(np.exp(b)), float(s)) for c, b, s in zip(COVARIATES, beta, se)],
        "covariate string, coef double, hazard_ratio double, se double")


def horizons_of(rows: DataFrame, beta: np.ndarray, h0: list[tuple[int, float]],
                horizons=HORIZONS) -> DataFrame:
    """1 − S(h) and 1 − S(tenure + h) / S(tenure) per subscription and
    horizon; H0 is read at the largest event time ≤ t (0 before the first)."""
    spark = rows.sparkSession
    last = max([t for t, _ in h0] + [0])
    top = int(rows.agg(F.max("duration")).first()[0] or 0) + max(horizons) + 1
    # a daily step table over the tenure span: bounded by days, not rows
    days, k, acc = [], 0, 0.0
    for day in range(0, max(top, last) + 1):
        while k < len(h0) and h0[k][0] <= day:
            acc = h0[k][1]
            k += 1
        days.append((day, float(acc)))
    step = spark.createDataFrame(days, "day int, h0 double")
    risk = F.exp(sum((F.lit(float(beta[i])) * F.col("x")[i] for i in range(len(beta))),
                     F.lit(0.0)))
    r = rows.select("subscription_id", F.col("duration").cast("int").alias("duration"),
                    risk.alias("_risk"),
                    F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
    at = step.select(F.col("day").alias("horizon"), F.col("h0").alias("_h_h"))
    now = step.select(F.col("day").alias("duration"), F.col("h0").alias("_h_t"))
    later = step.select(F.col("day").alias("_later"), F.col("h0").alias("_h_th"))
    j = (r.join(F.broadcast(at), "horizon").join(F.broadcast(now), "duration")
         .withColumn("_later", F.col("duration") + F.col("horizon"))
         .join(F.broadcast(later), "_later"))
    return j.select("subscription_id", F.col("horizon").cast("int"),
                    (1 - F.exp(-F.col("_h_h") * F.col("_risk"))).alias("churn_prob"),
                    (1 - F.exp(-(F.col("_h_th") - F.col("_h_t")) * F.col("_risk")))
                    .alias("conditional_churn_prob"))


# ------------------------------------------------------------- query entries

def cox_survival_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    beta, se, _ = fit_cox(survival_rows(spark, data_dir))
    return cox_table(spark, beta, se)


def survival_churn_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = survival_rows(spark, data_dir)
    beta, _, sums = fit_cox(rows)
    return horizons_of(rows, beta, baseline_hazard(sums))
