"""Distribution functions as SQL expressions.

Spark SQL has no ``erf`` or distribution functions. The normal tail is the
Chebyshev-fitted complementary error function of Numerical Recipes
(fractional error below 1.2e-7 everywhere), written as SQL text so that the
same formula runs inside Spark's generated code and in DuckDB reference
queries. Quantiles of fixed levels are computed once on the driver.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the erfc(x) ≈ t·exp(−x² + P(t)) fit, t = 1 / (1 + x/2),
# lowest power first.
ERFC_COEFFICIENTS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418,
                     -0.18628806, 0.27886807, -1.13520398, 1.48851587,
                     -0.82215223, 0.17087277]


def erfc_sql(x: str) -> str:
    """SQL text for erfc(x)."""
    ax = f"abs({x})"
    t = f"(1.0 / (1.0 + 0.5 * {ax}))"
    poly = repr(ERFC_COEFFICIENTS[-1])
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = f"({c!r} + {t} * {poly})"
    tail = f"({t} * exp(-({ax}) * ({ax}) + {poly}))"
    return f"(CASE WHEN ({x}) >= 0 THEN {tail} ELSE 2.0 - {tail} END)"


def normal_sf_sql(z: str) -> str:
    """SQL text for the upper tail 1 − Φ(z)."""
    return f"(0.5 * {erfc_sql(f'(({z}) / {math.sqrt(2.0)!r})')})"


def normal_cdf_sql(z: str) -> str:
    """SQL text for Φ(z)."""
    return f"(0.5 * {erfc_sql(f'(-({z}) / {math.sqrt(2.0)!r})')})"


def normal_sf(z: Column | str) -> Column:
    """Column of 1 − Φ(z)."""
    name = z if isinstance(z, str) else None
    if name is None:
        raise TypeError("pass a column name or SQL expression")
    return F.expr(normal_sf_sql(name))


def z_quantile(p: float) -> float:
    """Standard normal quantile of a fixed level."""
    return NormalDist().inv_cdf(p)


def cohens_h_sql(base: str, min_lift: float) -> str:
    """SQL text for Cohen's h between clipped rates base + min_lift and base."""
    lo, hi = 1e-6, 1 - 1e-6
    p1 = f"least(greatest(({base}), {lo!r}), {hi!r})"
    p2 = f"least(greatest(({base}) + {min_lift!r}, {lo!r}), {hi!r})"
    return f"(2.0 * asin(sqrt({p2})) - 2.0 * asin(sqrt({p1})))"


def required_n_sql(h: str, alpha: float = 0.05, power: float = 0.8) -> str:
    """SQL text for the per-arm sample size ceil(2((z₁₋α + z_power) / h)²),
    null when h ≤ 0 or unknown."""
    za, zb = z_quantile(1 - alpha), z_quantile(power)
    k = za + zb
    return (f"(CASE WHEN ({h}) > 0 THEN CAST(ceil(2.0 * power({k!r} / ({h}), 2)) AS BIGINT)"
            f" END)")


def student_t_two_sided(t, df):
    """Two-sided Student t tail 2·P(T > |t|) for numpy arrays, through the
    regularised incomplete beta function I_x(df/2, 1/2), x = df / (df + t²).

    Used on aggregated rows only (one per group).
    """
    import numpy as np

    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    out = np.full(t.shape, np.nan)
    for i in range(t.size):
        ti, di = t.flat[i], df.flat[i]
        if not (np.isfinite(ti) and np.isfinite(di)) or di <= 0:
            continue
        x = di / (di + ti * ti)
        out.flat[i] = _betainc(di / 2.0, 0.5, x)
    return out


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny, eps = 1e-300, 1e-15
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2.0 * m - 1.0) * (a + 2.0 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2.0 * m) * (a + 2.0 * m + 1.0))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < eps:
            break
    return math.exp(ln_front) * (f - 1.0) / a
