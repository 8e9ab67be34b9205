"""Point-in-time churn features, labels and the churn training table.

Each fact table is reduced to one row per customer by an aggregate with
map-side partial aggregation (a customer with a third of all events is
folded per task before the shuffle), then joined to subscriptions on
customer_id; all those sides are hash-partitioned on the same key, so the
joins reuse the aggregate's partitioning. Filters on the fact tables reach
the Parquet scan, so nothing dated after the cutoff is read for features.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.operators.quantiles import exact_quantiles
from halyard.session import fresh_path
from halyard.sources.tables import read_table

CUTOFF = _dt.date(2024, 6, 30)

#: Numeric feature columns of the churn table, in table order.
NUMERIC_FEATURES = ["tenure_days", "events_7d", "events_30d", "usage_trend_30d",
                    "days_since_last_event", "late_payments_90d", "failed_payments_90d",
                    "tickets_90d", "avg_sentiment_90d"]
CATEGORICAL_FEATURES = ["plan_type", "billing_cycle"]


def _d(x) -> F.Column:
    return F.lit(x).cast("date")


def usage_features_of(usage: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Events in the last 7 and 30 days (8 and 31 calendar days) and days
    since the last event, from events dated on or before the cutoff."""
    next_day = _dt.datetime.combine(cutoff + _dt.timedelta(days=1), _dt.time())
    u = (usage.where(F.col("timestamp") < F.lit(next_day).cast("timestamp_ntz"))
         .dropDuplicates(["event_id"])
         .select("customer_id", F.to_date("timestamp").alias("d")))
    c = _d(cutoff)
    return u.groupBy("customer_id").agg(
        F.count_if(F.col("d") >= F.date_sub(c, 7)).alias("events_7d"),
        F.count_if(F.col("d") >= F.date_sub(c, 30)).alias("events_30d"),
        F.datediff(c, F.max("d")).alias("days_since_last_event"))


def usage_trend_of(usage: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Least-squares slope of daily counts against the rank of active days in
    the 31-day window; 0 with fewer than four active days."""
    next_day = _dt.datetime.combine(cutoff + _dt.timedelta(days=1), _dt.time())
    u = (usage.where(F.col("timestamp") < F.lit(next_day).cast("timestamp_ntz"))
         .dropDuplicates(["event_id"])
         .select("customer_id", F.to_date("timestamp").alias("d")))
    c = _d(cutoff)
    active = u.select("customer_id").distinct()
    daily = (u.where(F.col("d") >= F.date_sub(c, 30))
             .groupBy("customer_id", "d").agg(F.count(F.lit(1)).alias("y")))
    # at most 31 rows per customer, so ranking inside the customer is bounded
    daily = daily.withColumn("x", F.row_number().over(
        Window.partitionBy("customer_id").orderBy("d")) - 1)
    slope = daily.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_days_30d"),
        F.regr_slope(F.col("y").cast("double"), F.col("x").cast("double")).alias("s"))
    out = active.join(slope, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("active_days_30d", F.lit(0)).cast("bigint").alias("active_days_30d"),
        F.when(F.col("active_days_30d") >= 4, F.col("s")).otherwise(F.lit(0.0))
        .alias("usage_trend_30d"))


def payment_features_of(payments: DataFrame, cutoff: _dt.date = CUTOFF,
                        days: int | None = 90) -> DataFrame:
    """Late and failed payments in the window (no lower bound when days is None)."""
    cond = F.col("payment_date") <= _d(cutoff)
    if days is not None:
        cond = cond & (F.col("payment_date") >= F.date_sub(_d(cutoff), days))
    return payments.where(cond).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments_90d"),
        F.count_if(F.col("status") == "late").alias("late_payments_90d"),
        F.count_if(F.col("status") == "failed").alias("failed_payments_90d"))


def support_features_of(tickets: DataFrame, cutoff: _dt.date = CUTOFF,
                        days: int | None = 90) -> DataFrame:
    """Tickets with sentiment and their mean sentiment in the window."""
    cond = F.col("created_at") <= _d(cutoff)
    if days is not None:
        cond = cond & (F.col("created_at") >= F.date_sub(_d(cutoff), days))
    return tickets.where(cond).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("all_tickets_90d"),
        F.count("sentiment").alias("tickets_90d"),
        F.avg("sentiment").alias("avg_sentiment_90d"))


def churn_label_of(subs: DataFrame, cutoff: _dt.date = CUTOFF, horizon: int = 30) -> DataFrame:
    """1 when any subscription of the customer churns in (cutoff, cutoff + horizon]."""
    hit = (F.col("churn_date") > _d(cutoff)) & (F.col("churn_date") <= F.date_add(_d(cutoff), horizon))
    return subs.groupBy("customer_id").agg(
        F.max(F.coalesce(hit, F.lit(False)).cast("int")).alias("churn_30d"))


def churn_dataset_of(subs: DataFrame, usage: DataFrame, payments: DataFrame,
                     tickets: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """One row per subscription: tenure, customer features at the cutoff
    (missing or null numbers become 0) and the 30-day churn label."""
    uf = usage_features_of(usage, cutoff)
    ut = usage_trend_of(usage, cutoff).select("customer_id", "usage_trend_30d")
    pf = payment_features_of(payments, cutoff).drop("payments_90d")
    sf = support_features_of(tickets, cutoff).drop("all_tickets_90d")
    lab = churn_label_of(subs, cutoff)
    s = subs.select("subscription_id", "customer_id", "plan_type", "billing_cycle",
                    "start_date",
                    F.datediff(_d(cutoff), "start_date").alias("tenure_days"))
    j = (s.join(uf, "customer_id", "left").join(ut, "customer_id", "left")
         .join(pf, "customer_id", "left").join(sf, "customer_id", "left")
         .join(lab, "customer_id", "left"))
    zero = {
        "events_7d": 0, "events_30d": 0, "usage_trend_30d": 0.0,
        "days_since_last_event": 0, "late_payments_90d": 0, "failed_payments_90d": 0,
        "tickets_90d": 0, "avg_sentiment_90d": 0.0, "churn_30d": 0,
    }
    return j.select(
        "subscription_id", "customer_id", "plan_type", "billing_cycle", "start_date",
        F.col("tenure_days").cast("int").alias("tenure_days"),
        *[F.coalesce(F.col(k), F.lit(v)).cast(
            {"usage_trend_30d": "double", "avg_sentiment_90d": "double",
             "days_since_last_event": "int", "churn_30d": "int"}.get(k, "bigint")).alias(k)
          for k, v in zero.items() if k != "churn_30d"],
        F.coalesce("churn_30d", F.lit(0)).cast("int").alias("churn_30d"),
        (F.col("start_date") <= _d(cutoff)).alias("eligible"))


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "usage_log"),
            read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "support_tickets"))


def build_churn_table(spark: SparkSession, data_dir: str, cutoff: _dt.date = CUTOFF,
                      out_path: str | None = None) -> DataFrame:
    """Write the churn table for a cutoff once and return it read back."""
    out_path = out_path or fresh_path(spark, "churn_table", cutoff.isoformat())
    churn_dataset_of(*_tables(spark, data_dir), cutoff=cutoff).write.parquet(out_path)
    return spark.read.parquet(out_path)


# ----------------------------------------------------------- derived reports

def tenure_bins_of(subs: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Fixed right-closed tenure bins and quartile bins (lowest value in q1)."""
    t = subs.select("subscription_id",
                    F.datediff(_d(cutoff), "start_date").cast("int").alias("tenure_days"))
    # the five edges are fitted parameters: one row, brought to the driver
    q = exact_quantiles(t, [], "tenure_days", [0.0, 0.25, 0.5, 0.75, 1.0],
                        ["q0", "q25", "q50", "q75", "q100"]).first()
    e = {k: F.lit(q[k] if q else None).cast("double") for k in ["q0", "q25", "q50", "q75", "q100"]}
    x = F.col("tenure_days")
    fixed = (F.when((x > 0) & (x <= 90), "new").when((x > 90) & (x <= 365), "first_year")
             .when((x > 365) & (x <= 730), "second_year")
             .when((x > 730) & (x <= 1100), "veteran"))
    quart = (F.when((x >= e["q0"]) & (x <= e["q25"]), "q1")
             .when((x > e["q25"]) & (x <= e["q50"]), "q2")
             .when((x > e["q50"]) & (x <= e["q75"]), "q3")
             .when((x > e["q75"]) & (x <= e["q100"]), "q4"))
    return t.select("subscription_id", "tenure_days", fixed.alias("tenure_bin"),
                    quart.alias("tenure_quartile"))


def impute_amounts(payments: DataFrame) -> DataFrame:
    """Missing amounts → median of the status group, then the overall median."""
    med = exact_quantiles(payments, ["status"], "amount", [0.5], ["_gm"]).drop("n")
    p = payments.join(med, "status", "left").withColumn(
        "_a1", F.coalesce("amount", "_gm"))
    overall = exact_quantiles(p.select("_a1"), [], "_a1", [0.5], ["_om"]).first()
    om = F.lit(overall["_om"] if overall else None).cast("double")
    return p.select("payment_id", "status",
                    F.coalesce("_a1", om).alias("amount_filled"),
                    F.col("amount").isNull().alias("imputed"))


def rate_by_level(table: DataFrame, features=CATEGORICAL_FEATURES,
                  label: str = "churn_30d", z: float = 1.959963984540054) -> DataFrame:
    """Mean label per level of each categorical feature (null is a level),
    with a 95% Wilson score interval."""
    long = table.select(label, *[F.col(f).cast("string") for f in features]).unpivot(
        label, list(features), "feature", "level")
    g = long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("churn_rate"))
    n, p = F.col("n"), F.col("churn_rate")
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return g.select("feature", "level", "n", "churn_rate",
                    (centre - half).alias("ci_low"), (centre + half).alias("ci_high"))


def encoded_numeric(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric churn columns plus label codes of the categorical ones
    (sorted level → 0…k−1; nulls stay null). Returns the frame and the
    names of the feature columns."""
    out = table
    for c in CATEGORICAL_FEATURES:
        levels = sorted(r[0] for r in table.select(c).where(F.col(c).isNotNull())
                        .distinct().collect())
        m = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
        out = out.withColumn(c, F.element_at(m, F.col(c)).cast("double"))
    cols = NUMERIC_FEATURES + ["churn_30d"] + CATEGORICAL_FEATURES
    return out, cols


def pair_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every unordered pair (a < b by name), on pairwise
    complete rows, in one aggregate pass; null for a constant column."""
    cols = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"sxy{k}"), F.regr_sxx(y, x).alias(f"sxx{k}"),
                 F.regr_syy(y, x).alias(f"syy{k}")]
    row = df.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                               F.expr(f"try_divide(sxy{k}, sqrt(sxx{k} * syy{k}))").alias("r"))
                      for k, (a, b) in enumerate(pairs)])
    return row.select(F.explode(stack).alias("p")).select("p.*")


def collinear_pairs(table: DataFrame, threshold: float = 0.6) -> DataFrame:
    enc, cols = encoded_numeric(table)
    r = pair_correlations(enc, cols)
    return r.where((F.abs("r") >= threshold) & (F.abs("r") < 1))


def select_by_correlation(table: DataFrame, k: int = 15, label: str = "churn_30d") -> DataFrame:
    enc, cols = encoded_numeric(table)
    feats = [c for c in cols if c != label]
    aggs = [F.expr(f"try_divide(regr_sxy(CAST({label} AS DOUBLE), CAST({c} AS DOUBLE)), "
                   f"sqrt(regr_sxx(CAST({label} AS DOUBLE), CAST({c} AS DOUBLE)) * "
                   f"regr_syy(CAST({label} AS DOUBLE), CAST({c} AS DOUBLE))))").alias(c)
            for c in feats]
    row = enc.agg(*aggs)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("r")) for c in feats])).alias("p")
    ).select("p.*").where(F.col("r").isNotNull())
    w = Window.orderBy(F.abs("r").desc(), "feature")
    # one row per feature column: a bounded, tiny frame
    return long.select("feature", "r", F.row_number().over(w).cast("int").alias("rank")
                       ).withColumn("selected", F.col("rank") <= k)


# ------------------------------------------------------------- query entries

def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_features_of(read_table(spark, data_dir, "usage_log"))


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_trend_of(read_table(spark, data_dir, "usage_log"))


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_features_of(read_table(spark, data_dir, "payments"))


def support_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_features_of(read_table(spark, data_dir, "support_tickets"))


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_label_of(read_table(spark, data_dir, "subscriptions"))


def churn_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_churn_table(spark, data_dir)


def tenure_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_bins_of(read_table(spark, data_dir, "subscriptions"))


def payment_amount_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_amounts(read_table(spark, data_dir, "payments"))


def churn_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_by_level(build_churn_table(spark, data_dir))


def collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return collinear_pairs(build_churn_table(spark, data_dir))


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_by_correlation(build_churn_table(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL of what the churn queries return at the default cutoff, used by
# the tests to check the DataFrame plans.

_C = f"DATE '{CUTOFF.isoformat()}'"

_USAGE_CTE = (f"u AS (SELECT DISTINCT event_id, customer_id, CAST(timestamp AS DATE) AS d "
              f"FROM usage_log WHERE CAST(timestamp AS DATE) <= {_C})")

_USAGE_FEATURES_BODY = f"""SELECT customer_id,
       CAST(count(*) FILTER (WHERE d >= {_C} - 7) AS BIGINT) AS events_7d,
       CAST(count(*) FILTER (WHERE d >= {_C} - 30) AS BIGINT) AS events_30d,
       CAST({_C} - max(d) AS INTEGER) AS days_since_last_event
FROM u GROUP BY customer_id"""

USAGE_FEATURES_SQL = f"WITH {_USAGE_CTE}\n{_USAGE_FEATURES_BODY}"

_USAGE_TREND_BODY = f"""SELECT a.customer_id, CAST(coalesce(s.n, 0) AS BIGINT) AS active_days_30d,
       CASE WHEN s.n >= 4 THEN s.s ELSE 0.0 END AS usage_trend_30d
FROM (SELECT DISTINCT customer_id FROM u) a
LEFT JOIN (
  SELECT customer_id, count(*) AS n, regr_slope(y, x) AS s FROM (
    SELECT customer_id, y, row_number() OVER (PARTITION BY customer_id ORDER BY d) - 1 AS x
    FROM (SELECT customer_id, d, count(*) AS y FROM u WHERE d >= {_C} - 30 GROUP BY customer_id, d))
  GROUP BY customer_id) s USING (customer_id)"""

USAGE_TREND_SQL = f"WITH {_USAGE_CTE}\n{_USAGE_TREND_BODY}"

PAYMENT_FEATURES_SQL = f"""SELECT customer_id, CAST(count(*) AS BIGINT) AS payments_90d,
       CAST(count(*) FILTER (WHERE status = 'late') AS BIGINT) AS late_payments_90d,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_payments_90d
FROM payments WHERE payment_date BETWEEN {_C} - 90 AND {_C} GROUP BY customer_id"""

SUPPORT_FEATURES_SQL = f"""SELECT customer_id, CAST(count(*) AS BIGINT) AS all_tickets_90d,
       CAST(count(sentiment) AS BIGINT) AS tickets_90d, avg(sentiment) AS avg_sentiment_90d
FROM support_tickets WHERE created_at BETWEEN {_C} - 90 AND {_C} GROUP BY customer_id"""

CHURN_LABEL_SQL = f"""SELECT customer_id,
       CAST(max(CASE WHEN churn_date > {_C} AND churn_date <= {_C} + 30 THEN 1 ELSE 0 END) AS INTEGER) AS churn_30d
FROM subscriptions GROUP BY customer_id"""

CHURN_TABLE_SQL = f"""WITH {_USAGE_CTE},
uf AS ({_USAGE_FEATURES_BODY}),
ut AS ({_USAGE_TREND_BODY}),
pf AS ({PAYMENT_FEATURES_SQL}),
sf AS ({SUPPORT_FEATURES_SQL}),
lab AS ({CHURN_LABEL_SQL})
SELECT s.subscription_id, s.customer_id, s.plan_type, s.billing_cycle, s.start_date,
       CAST({_C} - s.start_date AS INTEGER) AS tenure_days,
       CAST(coalesce(uf.events_7d, 0) AS BIGINT) AS events_7d,
       CAST(coalesce(uf.events_30d, 0) AS BIGINT) AS events_30d,
       CAST(coalesce(ut.usage_trend_30d, 0) AS DOUBLE) AS usage_trend_30d,
       CAST(coalesce(uf.days_since_last_event, 0) AS INTEGER) AS days_since_last_event,
       CAST(coalesce(pf.late_payments_90d, 0) AS BIGINT) AS late_payments_90d,
       CAST(coalesce(pf.failed_payments_90d, 0) AS BIGINT) AS failed_payments_90d,
       CAST(coalesce(sf.tickets_90d, 0) AS BIGINT) AS tickets_90d,
       CAST(coalesce(sf.avg_sentiment_90d, 0) AS DOUBLE) AS avg_sentiment_90d,
       CAST(coalesce(lab.churn_30d, 0) AS INTEGER) AS churn_30d,
       s.start_date <= {_C} AS eligible
FROM subscriptions s
LEFT JOIN uf USING (customer_id) LEFT JOIN ut USING (customer_id)
LEFT JOIN pf USING (customer_id) LEFT JOIN sf USING (customer_id)
LEFT JOIN lab USING (customer_id)"""

TENURE_BINS_SQL = f"""WITH t AS (SELECT subscription_id, CAST({_C} - start_date AS INTEGER) AS x FROM subscriptions),
q AS (SELECT quantile_cont(x, 0.0) AS q0, quantile_cont(x, 0.25) AS q25,
             quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
             quantile_cont(x, 1.0) AS q100 FROM t)
SELECT subscription_id, x AS tenure_days,
       CASE WHEN x > 0 AND x <= 90 THEN 'new' WHEN x > 90 AND x <= 365 THEN 'first_year'
            WHEN x > 365 AND x <= 730 THEN 'second_year'
            WHEN x > 730 AND x <= 1100 THEN 'veteran' END AS tenure_bin,
       CASE WHEN x >= q0 AND x <= q25 THEN 'q1' WHEN x > q25 AND x <= q50 THEN 'q2'
            WHEN x > q50 AND x <= q75 THEN 'q3' WHEN x > q75 AND x <= q100 THEN 'q4'
       END AS tenure_quartile
FROM t, q"""

PAYMENT_IMPUTE_SQL = """WITH g AS (SELECT status, median(amount) AS gm FROM payments GROUP BY status),
p AS (SELECT p.payment_id, p.status, p.amount, coalesce(p.amount, g.gm) AS a1
      FROM payments p LEFT JOIN g USING (status)),
o AS (SELECT median(a1) AS om FROM p)
SELECT payment_id, status, coalesce(a1, om) AS amount_filled, amount IS NULL AS imputed
FROM p, o"""

_Z95 = 1.959963984540054
CHURN_RATE_BY_LEVEL_SQL = f"""WITH t AS ({CHURN_TABLE_SQL}),
l AS (SELECT 'plan_type' AS feature, plan_type AS level, churn_30d FROM t
      UNION ALL SELECT 'billing_cycle', billing_cycle, churn_30d FROM t),
g AS (SELECT feature, level, count(*) AS n, avg(churn_30d) AS p FROM l GROUP BY feature, level)
SELECT feature, level, CAST(n AS BIGINT) AS n, p AS churn_rate,
       (p + {_Z95}^2 / (2 * n)) / (1 + {_Z95}^2 / n)
         - {_Z95} * sqrt(p * (1 - p) / n + {_Z95}^2 / (4 * n * n)) / (1 + {_Z95}^2 / n) AS ci_low,
       (p + {_Z95}^2 / (2 * n)) / (1 + {_Z95}^2 / n)
         + {_Z95} * sqrt(p * (1 - p) / n + {_Z95}^2 / (4 * n * n)) / (1 + {_Z95}^2 / n) AS ci_high
FROM g"""

_ENCODED_CTE = f"""t AS ({CHURN_TABLE_SQL}),
enc AS (SELECT * REPLACE (
  CAST((SELECT count(DISTINCT plan_type) FROM t t2 WHERE t2.plan_type < t.plan_type) AS DOUBLE)
    * CASE WHEN plan_type IS NULL THEN NULL ELSE 1 END AS plan_type,
  CAST((SELECT count(DISTINCT billing_cycle) FROM t t2 WHERE t2.billing_cycle < t.billing_cycle) AS DOUBLE)
    * CASE WHEN billing_cycle IS NULL THEN NULL ELSE 1 END AS billing_cycle)
  FROM t)"""

_CORR_COLS = sorted(NUMERIC_FEATURES + ["churn_30d", *CATEGORICAL_FEATURES])


def _corr_sql(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) "
            f"/ sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


COLLINEAR_FEATURES_SQL = f"""WITH {_ENCODED_CTE},
r AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_corr_sql(a, b)} AS r FROM enc"
    for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:])})
SELECT feature_a, feature_b, r FROM r WHERE abs(r) >= 0.6 AND abs(r) < 1"""

FEATURE_SELECTION_SQL = f"""WITH {_ENCODED_CTE},
r AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_corr_sql(c, 'churn_30d')} AS r FROM enc"
    for c in _CORR_COLS if c != "churn_30d")})
SELECT feature, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY abs(r) DESC, feature) <= 15 AS selected
FROM r WHERE r IS NOT NULL"""
