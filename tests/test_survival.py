import numpy as np
import pytest

from halyard.plans import survival as sv


def _brute_ll(beta, dur, ev, X, pen):
    """Efron penalised log partial likelihood, row by row."""
    ll = 0.0
    for t in np.unique(dur[ev == 1]):
        D = np.flatnonzero((dur == t) & (ev == 1))
        R = np.flatnonzero(dur >= t)
        rs = np.exp(X[R] @ beta).sum()
        rd = np.exp(X[D] @ beta).sum()
        ll += (X[D] @ beta).sum()
        for m in range(len(D)):
            ll -= np.log(rs - m / len(D) * rd)
    return ll - pen * 0.5 * beta @ beta


def _rows(spark, dur, ev, X):
    data = [(i, int(d), int(e), [float(v) for v in x]) for i, (d, e, x) in enumerate(zip(dur, ev, X))]
    return spark.createDataFrame(data, "subscription_id long, duration long, event int, x array<double>")


def test_cox_optimum_matches_brute_force_likelihood(spark):
    rng = np.random.default_rng(0)
    n, p = 120, len(sv.COVARIATES)
    X = rng.normal(size=(n, p))
    true = np.zeros(p)
    true[0], true[1] = 0.8, -0.5
    dur = np.ceil(rng.exponential(50 / np.exp(X @ true))).astype(int) + 1
    dur = np.minimum(dur, 60)  # many ties and censoring at 60
    ev = (dur < 60).astype(int)
    beta, se, _ = sv.fit_cox(_rows(spark, dur, ev, X))
    eps = 1e-5
    for i in range(p):
        e = np.zeros(p)
        e[i] = eps
        g = (_brute_ll(beta + e, dur, ev, X, 0.1) - _brute_ll(beta - e, dur, ev, X, 0.1)) / (2 * eps)
        assert abs(g) < 1e-4
    assert beta[0] > 0.3 and beta[1] < -0.2
    assert np.all(se > 0)


def test_horizons_monotone_and_conditional(spark):
    rng = np.random.default_rng(1)
    n, p = 80, len(sv.COVARIATES)
    X = rng.normal(size=(n, p))
    dur = rng.integers(1, 120, n)
    ev = rng.integers(0, 2, n)
    rows = _rows(spark, dur, ev, X)
    beta, _, sums = sv.fit_cox(rows)
    h0 = sv.baseline_hazard(sums)
    out = sv.horizons_of(rows, beta, h0).toPandas()
    piv = out.pivot(index="subscription_id", columns="horizon", values="churn_prob")
    assert (piv[60] >= piv[30]).all() and (piv[90] >= piv[60]).all()
    assert out.conditional_churn_prob.between(0, 1).all()


def test_tie_sums_equal_term_by_term_sums():
    cases = [(5.0, 5.0, 1), (9.0, 2.5, 40), (700.0, 700.0, 700), (3e6, 20.0, 65), (8e4, 7e4, 50_000)]
    got = sv.tie_sums(*(np.array(c, dtype=float) for c in zip(*cases)))
    for k, (total, tied, events) in enumerate(cases):
        phi = total - np.arange(events) / events * tied
        for sums, want in zip(got, (np.log(phi).sum(), (1 / phi).sum(), (1 / phi ** 2).sum())):
            assert np.isclose(sums[k], want, rtol=1e-10)
