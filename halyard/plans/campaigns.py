"""Advertising campaign statistics: funnel ratios, conversion bands, Welch
tests between platforms, per-series regressions, calendar totals,
correlations, a multivariate fit and an Engle–Granger cointegration test.

Every statistic is built from grouped sums (``count``, ``avg``,
``var_samp``, ``regr_*``), so each group is folded map-side and only one
row per group crosses the network. Only the Student t tail and the
cointegration test run in Python, on rows that are already aggregated or on
one bounded daily series per (campaign, platform).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from halyard.functions.stats import student_t_two_sided
from halyard.sources.tables import read_table

MEASURES = ["views", "clicks", "conversions", "ad_cost"]
# Daily-conversion bands: labels and their exclusive upper edges.
BANDS = [("Less than 10", 10), ("10 - 20", 21), ("21 - 30", 31), ("31 - 40", 41),
         ("41 - 50", 51), ("More than 50", None)]
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct",
                "Nov", "Dec"]


def campaign_rows(days: DataFrame) -> DataFrame:
    """Campaign days with redelivered copies of a (campaign, date, platform)
    row kept once."""
    return days.dropDuplicates(["campaign", "date", "platform"])


def funnel_of(days: DataFrame) -> DataFrame:
    d = campaign_rows(days)
    g = d.groupBy("campaign", "platform").agg(
        F.count_distinct("date").alias("days"), F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
        F.coalesce(F.sum("ad_cost"), F.lit(0.0)).alias("ad_cost"),
        F.count("ad_cost").alias("cost_days"))
    clicks = F.col("clicks")
    return g.select(
        "campaign", "platform", F.col("days").cast("bigint"), F.col("views").cast("bigint"),
        clicks.cast("bigint").alias("clicks"), F.col("conversions").cast("bigint"),
        "ad_cost", F.col("cost_days").cast("bigint"),
        F.when(F.col("views") > 0, F.col("clicks") / F.col("views")).alias("ctr"),
        F.when(clicks > 0, F.col("conversions") / clicks).otherwise(0.0).alias("conversion_rate"),
        F.when(clicks > 0, F.col("ad_cost") / clicks).otherwise(0.0).alias("cost_per_click"))


def band_of(c) -> F.Column:
    expr = None
    for label, edge in BANDS:
        if edge is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(c < edge, F.lit(label))
        else:
            expr = expr.when(c < edge, F.lit(label))
    return expr


def bands_of(days: DataFrame) -> DataFrame:
    d = campaign_rows(days).select("platform", band_of(F.col("conversions")).alias("band"))
    cells = d.groupBy("platform", "band").agg(F.count(F.lit(1)).alias("days"))
    totals = d.groupBy("platform").agg(F.count(F.lit(1)).alias("_total"))
    # every platform gets all six bands, empty cells included
    grid = totals.withColumn("band", F.explode(F.array(*[F.lit(b) for b, _ in BANDS])))
    out = grid.join(cells, ["platform", "band"], "left")
    days_ = F.coalesce(F.col("days"), F.lit(0)).cast("bigint")
    return out.select("platform", "band", days_.alias("days"),
                      (days_ / F.col("_total")).alias("share"))


@pandas_udf(DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(student_t_two_sided(t.to_numpy(dtype=float, na_value=np.nan),
                                         df.to_numpy(dtype=float, na_value=np.nan)))


def welch_of(days: DataFrame, a: str = "platform_a", b: str = "platform_b",
             value: str = "conversions", alpha: float = 0.05) -> DataFrame:
    d = campaign_rows(days)
    x = F.col(value).cast("double")
    g = d.groupBy("campaign").agg(
        F.count(F.when(F.col("platform") == a, x)).alias("n_a"),
        F.count(F.when(F.col("platform") == b, x)).alias("n_b"),
        F.avg(F.when(F.col("platform") == a, x)).alias("mean_a"),
        F.avg(F.when(F.col("platform") == b, x)).alias("mean_b"),
        F.var_samp(F.when(F.col("platform") == a, x)).alias("var_a"),
        F.var_samp(F.when(F.col("platform") == b, x)).alias("var_b"))
    g = g.where((F.col("n_a") >= 2) & (F.col("n_b") >= 2))
    va, vb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    ok = (F.col("var_a") > 0) | (F.col("var_b") > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb))
    dof = F.when(ok, (va + vb) * (va + vb) / (va * va / (F.col("n_a") - 1)
                                              + vb * vb / (F.col("n_b") - 1)))
    g = g.select("campaign", F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
                 "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    g = g.withColumn("p_value", F.when(F.col("t").isNotNull(), _t_two_sided("t", "df")))
    return g.withColumn("reject", F.col("p_value") < alpha)


def simple_regression(d: DataFrame, x: str, y: str, by: list[str],
                      at=(50, 100), min_rows: int = 2) -> DataFrame:
    """Per group: OLS of y on x with intercept, in-sample R² and MSE, and
    predictions at the given x values."""
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    g = d.groupBy(*by).agg(F.regr_count(Y, X).alias("n"), F.regr_sxx(Y, X).alias("sxx"),
                           F.regr_syy(Y, X).alias("syy"), F.regr_sxy(Y, X).alias("sxy"),
                           F.regr_avgx(Y, X).alias("mx"), F.regr_avgy(Y, X).alias("my"))
    g = g.where(F.col("n") >= min_rows)
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    g = g.withColumn("slope", slope).withColumn(
        "intercept", F.col("my") - F.col("slope") * F.col("mx"))
    # greatest() skips nulls, and a constant x has no line
    sse = F.when(F.col("slope").isNotNull(),
                 F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)))
    return g.select(
        *by, F.col("n").cast("bigint"), "slope", "intercept",
        F.when(F.col("syy") > 0, 1 - sse / F.col("syy")).alias("r2"),
        (sse / F.col("n")).alias("mse"),
        *[(F.col("intercept") + F.col("slope") * v).alias(f"pred_{v}") for v in at])


def regression_of(days: DataFrame) -> DataFrame:
    return simple_regression(campaign_rows(days), "clicks", "conversions",
                             ["campaign", "platform"])


def calendar_of(days: DataFrame) -> DataFrame:
    d = campaign_rows(days)
    parts = []
    for part, period, labels in (("weekday", F.weekday("date"), WEEKDAY_LABELS),
                                 ("month", F.month("date"), MONTH_LABELS)):
        base = 0 if part == "weekday" else 1
        g = d.groupBy("platform", period.alias("period")).agg(
            F.count(F.lit(1)).alias("days"), F.sum("clicks").alias("clicks"),
            F.sum("conversions").alias("conversions"))
        parts.append(g.select(
            "platform", F.lit(part).alias("part"), F.col("period").cast("int"),
            F.element_at(F.array(*[F.lit(s) for s in labels]),
                         F.col("period") - base + 1).alias("label"),
            F.col("days").cast("bigint"), F.col("clicks").cast("bigint"),
            F.col("conversions").cast("bigint")))
    return parts[0].unionByName(parts[1])


def correlations_of(days: DataFrame, measures=MEASURES, by: str = "platform") -> DataFrame:
    """Pearson r per group for every ordered pair of distinct measures, on
    pairwise complete rows, from one aggregate of regr_* sums."""
    d = campaign_rows(days)
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{k}"), F.regr_sxy(y, x).alias(f"sxy{k}"),
                 F.regr_sxx(y, x).alias(f"sxx{k}"), F.regr_syy(y, x).alias(f"syy{k}")]
    g = d.groupBy(by).agg(*aggs)
    items = []
    for k, (a, b) in enumerate(pairs):
        r = F.expr(f"try_divide(sxy{k}, sqrt(sxx{k} * syy{k}))")
        for ca, cb in ((a, b), (b, a)):
            items.append(F.struct(F.lit(ca).alias("col_a"), F.lit(cb).alias("col_b"),
                                  F.col(f"n{k}").cast("bigint").alias("n"), r.alias("r")))
    return g.select(by, F.explode(F.array(*items)).alias("_p")).select(by, "_p.*")


def multi_regression(days: DataFrame, features=("views", "clicks", "ad_cost"),
                     label: str = "conversions") -> DataFrame:
    """OLS of conversions on views, clicks and ad cost with an intercept,
    fitted by MLlib's distributed normal-equation solver."""
    spark = days.sparkSession
    d = campaign_rows(days).where(F.col("ad_cost").isNotNull())
    vec = VectorAssembler(inputCols=list(features), outputCol="_f").transform(
        d.select(*[F.col(c).cast("double") for c in features],
                 F.col(label).cast("double").alias(label)))
    model = LinearRegression(featuresCol="_f", labelCol=label, solver="normal", regParam=0.0,
                             elasticNetParam=0.0, standardization=False).fit(vec)
    s = model.summary
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    coefs = spark.createDataFrame(rows, "term string, coef double")
    return coefs.select("term", "coef", F.lit(float(s.r2)).alias("r2"),
                        F.lit(float(s.meanSquaredError)).alias("mse"),
                        F.lit(int(s.numInstances)).cast("bigint").alias("n"))


# ------------------------------------------------------------ cointegration
# MacKinnon (2010) response-surface critical values for the Engle–Granger
# test with two variables and a constant: (level, b0, b1, b2, b3), giving
# b0 + b1/T + b2/T² + b3/T³.
EG_CRITICAL_2VAR_CONST = [(0.01, -3.89644, -10.9519, -22.527, 0.0),
                          (0.05, -3.33613, -6.1101, -6.823, 0.0),
                          (0.10, -3.04445, -4.2412, -2.720, 0.0)]

COINT_SCHEMA = ("campaign string, platform string, n bigint, beta double, alpha double, "
                "adf_stat double, lag int, crit_1pct double, crit_5pct double, "
                "crit_10pct double, cointegrated_5pct boolean")


def _ols_tstat_aic(Y: np.ndarray, X: np.ndarray) -> tuple[float, float]:
    coef, *_ = np.linalg.lstsq(X, Y, rcond=None)
    resid = Y - X @ coef
    n, k = X.shape
    sse = float(resid @ resid)
    sigma2 = sse / max(n - k, 1)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    t = coef[0] / np.sqrt(cov[0, 0]) if cov[0, 0] > 0 else np.nan
    llf = -n / 2.0 * (np.log(2 * np.pi) + np.log(sse / n if sse > 0 else 1e-300) + 1)
    return float(t), float(-2 * llf + 2 * k)


def _lagged(e: np.ndarray, lags: int, start: int):
    de = np.diff(e)
    rows = range(start, len(de))
    Y = np.array([de[t] for t in rows])
    X = np.array([[e[t]] + [de[t - j] for j in range(1, lags + 1)] for t in rows])
    return Y, X


def engle_granger(pdf: pd.DataFrame) -> pd.DataFrame:
    """Engle–Granger test on one daily series (ordered by date): OLS of
    ad cost on conversions with a constant, then an augmented Dickey–Fuller
    regression of the residuals without constant, lag by AIC up to
    ceil(12·(n/100)^¼), re-fitted at the chosen lag on its full sample."""
    pdf = pdf.sort_values("date")
    y = pdf["ad_cost"].to_numpy(dtype=float)
    x = pdf["conversions"].to_numpy(dtype=float)
    n = len(y)
    key = dict(campaign=pdf["campaign"].iloc[0], platform=pdf["platform"].iloc[0], n=n)
    empty = dict(beta=None, alpha=None, adf_stat=None, lag=None, crit_1pct=None,
                 crit_5pct=None, crit_10pct=None, cointegrated_5pct=None)
    if n < 8 or np.ptp(x) == 0:
        return pd.DataFrame([{**key, **empty}])
    A = np.column_stack([np.ones(n), x])
    (alpha, beta), *_ = np.linalg.lstsq(A, y, rcond=None)
    e = y - alpha - beta * x
    maxlag = int(np.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = max(0, min(maxlag, n // 2 - 2))
    best_lag, best_aic = 0, np.inf
    for lag in range(0, maxlag + 1):
        Y, X = _lagged(e, lag, maxlag)
        if len(Y) <= X.shape[1]:
            continue
        _, aic = _ols_tstat_aic(Y, X)
        if aic < best_aic:
            best_lag, best_aic = lag, aic
    Y, X = _lagged(e, best_lag, best_lag)
    stat, _ = _ols_tstat_aic(Y, X)
    T = n - 1
    crit = [b0 + b1 / T + b2 / T ** 2 + b3 / T ** 3 for _, b0, b1, b2, b3 in EG_CRITICAL_2VAR_CONST]
    return pd.DataFrame([{**key, "beta": float(beta), "alpha": float(alpha),
                          "adf_stat": stat, "lag": best_lag, "crit_1pct": crit[0],
                          "crit_5pct": crit[1], "crit_10pct": crit[2],
                          "cointegrated_5pct": bool(stat < crit[1])}])


def cointegration_of(days: DataFrame) -> DataFrame:
    """One test per (campaign, platform). A group is one row per calendar
    day, so its size is bounded by the campaign's length."""
    d = campaign_rows(days).where(F.col("ad_cost").isNotNull()).select(
        "campaign", "platform", "date", "ad_cost", "conversions")
    return d.groupBy("campaign", "platform").applyInPandas(engle_granger, COINT_SCHEMA)


# ------------------------------------------------------------- query entries

def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_days")


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_of(_days(spark, data_dir))


def conversion_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return bands_of(_days(spark, data_dir))


def platform_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return welch_of(_days(spark, data_dir))


def conversion_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_of(_days(spark, data_dir))


def calendar_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_of(_days(spark, data_dir))


def campaign_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations_of(_days(spark, data_dir))


def campaign_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_regression(_days(spark, data_dir))


def cost_conversion_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    return cointegration_of(_days(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

_DAYS_CTE = "d AS (SELECT DISTINCT ON (campaign, date, platform) * FROM campaign_days)"

FUNNEL_SQL = f"""WITH {_DAYS_CTE},
g AS (SELECT campaign, platform, count(DISTINCT date) AS days, sum(views) AS views, sum(clicks) AS clicks,
             sum(conversions) AS conversions, coalesce(sum(ad_cost), 0.0) AS ad_cost, count(ad_cost) AS cost_days
      FROM d GROUP BY campaign, platform)
SELECT campaign, platform, CAST(days AS BIGINT) AS days, CAST(views AS BIGINT) AS views,
       CAST(clicks AS BIGINT) AS clicks, CAST(conversions AS BIGINT) AS conversions, ad_cost,
       CAST(cost_days AS BIGINT) AS cost_days,
       CASE WHEN views > 0 THEN clicks / views END AS ctr,
       CASE WHEN clicks > 0 THEN conversions / clicks ELSE 0.0 END AS conversion_rate,
       CASE WHEN clicks > 0 THEN ad_cost / clicks ELSE 0.0 END AS cost_per_click
FROM g"""

CONVERSION_BANDS_SQL = f"""WITH {_DAYS_CTE},
b AS (SELECT platform, CASE WHEN conversions < 10 THEN 'Less than 10' WHEN conversions < 21 THEN '10 - 20'
        WHEN conversions < 31 THEN '21 - 30' WHEN conversions < 41 THEN '31 - 40'
        WHEN conversions < 51 THEN '41 - 50' ELSE 'More than 50' END AS band FROM d),
t AS (SELECT platform, count(*) AS total FROM b GROUP BY platform),
names AS (SELECT unnest(['Less than 10', '10 - 20', '21 - 30', '31 - 40', '41 - 50', 'More than 50']) AS band),
c AS (SELECT platform, band, count(*) AS n FROM b GROUP BY platform, band)
SELECT t.platform, names.band, CAST(coalesce(c.n, 0) AS BIGINT) AS days,
       coalesce(c.n, 0) / t.total AS share
FROM t CROSS JOIN names LEFT JOIN c ON c.platform = t.platform AND c.band = names.band"""

WELCH_STATS_SQL = f"""WITH {_DAYS_CTE},
g AS (SELECT campaign,
        count(*) FILTER (WHERE platform = 'platform_a') AS n_a, count(*) FILTER (WHERE platform = 'platform_b') AS n_b,
        avg(conversions) FILTER (WHERE platform = 'platform_a') AS mean_a,
        avg(conversions) FILTER (WHERE platform = 'platform_b') AS mean_b,
        var_samp(conversions) FILTER (WHERE platform = 'platform_a') AS var_a,
        var_samp(conversions) FILTER (WHERE platform = 'platform_b') AS var_b
      FROM d GROUP BY campaign)
SELECT campaign, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, mean_a, mean_b,
       CASE WHEN var_a > 0 OR var_b > 0 THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
       CASE WHEN var_a > 0 OR var_b > 0 THEN power(var_a / n_a + var_b / n_b, 2)
            / (power(var_a / n_a, 2) / (n_a - 1) + power(var_b / n_b, 2) / (n_b - 1)) END AS df
FROM g WHERE n_a >= 2 AND n_b >= 2"""

CONVERSION_REGRESSION_SQL = f"""WITH {_DAYS_CTE},
g AS (SELECT campaign, platform, regr_count(conversions, clicks) AS n, regr_sxx(conversions, clicks) AS sxx,
             regr_syy(conversions, clicks) AS syy, regr_sxy(conversions, clicks) AS sxy,
             regr_avgx(conversions, clicks) AS mx, regr_avgy(conversions, clicks) AS my
      FROM d GROUP BY campaign, platform HAVING regr_count(conversions, clicks) >= 2),
s AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM g),
i AS (SELECT *, my - slope * mx AS intercept, CASE WHEN slope IS NOT NULL THEN greatest(syy - slope * sxy, 0.0) END AS sse FROM s)
SELECT campaign, platform, CAST(n AS BIGINT) AS n, slope, intercept,
       CASE WHEN syy > 0 THEN 1 - sse / syy END AS r2, sse / n AS mse,
       intercept + slope * 50 AS pred_50, intercept + slope * 100 AS pred_100
FROM i"""

CALENDAR_SQL = f"""WITH {_DAYS_CTE}
SELECT platform, 'weekday' AS part, CAST(isodow(date) - 1 AS INTEGER) AS period,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow(date)] AS label,
       CAST(count(*) AS BIGINT) AS days, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(conversions) AS BIGINT) AS conversions
FROM d GROUP BY platform, isodow(date)
UNION ALL
SELECT platform, 'month', CAST(month(date) AS INTEGER),
       ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month(date)],
       CAST(count(*) AS BIGINT), CAST(sum(clicks) AS BIGINT), CAST(sum(conversions) AS BIGINT)
FROM d GROUP BY platform, month(date)"""


def _corr_pair_sql(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    r = (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) "
         f"/ sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")
    n = f"CAST(regr_count({y}, {x}) AS BIGINT)"
    return (f"SELECT platform, '{a}' AS col_a, '{b}' AS col_b, {n} AS n, {r} AS r FROM d GROUP BY platform "
            f"UNION ALL SELECT platform, '{b}', '{a}', {n}, {r} FROM d GROUP BY platform")


CAMPAIGN_CORRELATION_SQL = f"WITH {_DAYS_CTE}\n" + "\nUNION ALL\n".join(
    _corr_pair_sql(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:])
