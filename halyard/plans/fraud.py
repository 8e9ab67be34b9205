"""Claim fraud: rule features, rule scores, reference checks, review queue
and the evaluation of stored scores.

Claims look up their policy and the policy's vehicle with ordinary equi-joins
(AQE turns them into broadcast joins only when the runtime size of a side
is small). The claim-history count is :func:`rows_before`, which cuts each
policy's claims by day, so a policy with a third of all claims is still
spread over many tasks. The first repair shop of a claim is a ``min_by``
aggregate, combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.evaluation import classification_report, ranking_metrics
from halyard.operators.isolation import fit_forest, score_forest
from halyard.operators.ordered import DAY_US, micros, rows_before
from halyard.operators.quantiles import exact_quantiles
from halyard.session import workspace
from halyard.sources.tables import read_table, stream_source

RISKY_SHOPS = ["QuickFix Garage"]
WINDOW_DAYS = 30
REVIEW_THRESHOLD = 60


def unique_claims(claims: DataFrame) -> DataFrame:
    """Claims with repeated claim_id rows (exact copies) kept once."""
    return claims.dropDuplicates(["claim_id"])


def prior_claim_counts(claims: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per claim with a policy: earlier claims of the policy in
    [t − days, t) (prior_30d) and at any earlier time (prior_any)."""
    c = unique_claims(claims).where(F.col("policy_id").isNotNull())
    ev = c.select("policy_id", micros("submitted_at").alias("_x"))
    pts = c.select("policy_id", "claim_id", micros("submitted_at").alias("_x"),
                   F.lit(0).alias("_lag"))
    pts = pts.unionByName(c.select(
        "policy_id", "claim_id", (micros("submitted_at") - F.lit(days * DAY_US)).alias("_x"),
        F.lit(1).alias("_lag")))
    n = rows_before(ev, pts, ["policy_id"])
    g = n.groupBy("claim_id").agg(
        F.max(F.when(F.col("_lag") == 0, F.col("n_before"))).alias("prior_any"),
        F.max(F.when(F.col("_lag") == 1, F.col("n_before"))).alias("_before_window"))
    return c.select("claim_id", "policy_id", "submitted_at").join(g, "claim_id").select(
        "claim_id", "policy_id", "submitted_at",
        (F.col("prior_any") - F.col("_before_window")).cast("bigint").alias("prior_30d"),
        F.col("prior_any").cast("bigint").alias("prior_any"))


def first_shops(events: DataFrame) -> DataFrame:
    """Per claim, the trimmed repair shop of its earliest repair estimate
    (ties by time broken by the shop name)."""
    shop = F.expr("trim(metadata.repair_shop)")
    return (events.where(F.col("event_type") == "repair_estimate_added")
            .groupBy("claim_id")
            .agg(F.min(F.struct(F.col("timestamp").alias("t"), shop.alias("s"))).alias("_m"))
            .select("claim_id", F.col("_m.s").alias("first_shop")))


def claim_features_of(claims: DataFrame, policies: DataFrame, vehicles: DataFrame,
                      events: DataFrame, risky_shops=RISKY_SHOPS,
                      recent: DataFrame | None = None) -> DataFrame:
    """The four rule inputs for every claim whose policy and vehicle exist.
    ``recent`` (``claim_id``, ``recent_claims``) gives the number of recent
    claims where it is known already, as on a stream."""
    c = unique_claims(claims)
    pol = policies.select("policy_id", "vehicle_id", F.col("start_date").alias("_start"))
    veh = vehicles.select("vehicle_id", "estimated_value")
    base = c.join(pol, "policy_id").join(veh, "vehicle_id")
    hist = recent if recent is not None else prior_claim_counts(claims).select(
        "claim_id", F.col("prior_30d").alias("recent_claims"))
    elapsed = micros("submitted_at") - micros("_start")
    out = (base.join(hist, "claim_id", "left").join(first_shops(events), "claim_id", "left"))
    return out.select(
        "claim_id", "policy_id", "vehicle_id", "claim_amount", "estimated_value",
        (F.col("claim_amount") / F.col("estimated_value")).alias("amount_ratio"),
        F.floor(elapsed / F.lit(DAY_US)).cast("int").alias("days_since_start"),
        F.coalesce("recent_claims", F.lit(0)).cast("bigint").alias("recent_claims"),
        "first_shop",
        F.coalesce(F.col("first_shop").isin(list(risky_shops)), F.lit(False)).alias("risky_shop"))


def rule_scores(features: DataFrame, cap: int = 100) -> DataFrame:
    """Weighted rule flags: 40 high amount, 30 early claim, 20 repeat
    claims, 10 risky shop; the sum capped at ``cap``."""
    high = (F.col("claim_amount") * 2) > (F.col("estimated_value") * 3)
    early = F.col("days_since_start") < 14
    repeat = F.col("recent_claims") >= 2
    risky = F.col("risky_shop")
    total = (F.when(high, 40).otherwise(0) + F.when(early, 30).otherwise(0)
             + F.when(repeat, 20).otherwise(0) + F.when(risky, 10).otherwise(0))
    return features.select("claim_id", high.alias("high_amount"), early.alias("early_claim"),
                           repeat.alias("repeat_claims"), risky.alias("risky_shop"),
                           F.least(total, F.lit(cap)).cast("int").alias("rule_score"))


def stateless_scores(claims: DataFrame, cap: int = 50) -> DataFrame:
    """Rules that need no lookups: 30 amount over 300,000; 20 theft or fire;
    10 policy id ending in '3'; capped at ``cap``."""
    c = unique_claims(claims)
    kind = F.lower(F.trim(F.col("claim_type")))
    total = (F.when(F.col("claim_amount") > 300_000, 30).otherwise(0)
             + F.when(kind.isin("theft", "fire"), 20).otherwise(0)
             + F.when(F.coalesce(F.col("policy_id").endswith("3"), F.lit(False)), 10).otherwise(0))
    return c.select("claim_id", F.least(total, F.lit(cap)).cast("int").alias("score"))


def reference_failures(claims: DataFrame, policies: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Claims whose policy or vehicle lookup fails, with the first reason."""
    c = unique_claims(claims).select("claim_id", "policy_id")
    pol = policies.select("policy_id", "vehicle_id", F.lit(True).alias("_has_policy"))
    veh = vehicles.select("vehicle_id", F.lit(True).alias("_has_vehicle"))
    j = c.join(pol, "policy_id", "left").join(veh, "vehicle_id", "left")
    reason = (F.when(F.col("policy_id").isNull(), "no_policy_id")
              .when(F.col("_has_policy").isNull(), "unknown_policy")
              .when(F.col("_has_vehicle").isNull(), "unknown_vehicle"))
    return j.select("claim_id", "policy_id", reason.alias("reason")).where(
        F.col("reason").isNotNull())


EVENT_STRUCT = ("struct<event_type:string,timestamp:timestamp_ntz,repair_shop:string,"
                "estimated_cost:double,location:string>")


def review_queue(claims: DataFrame, events: DataFrame,
                 threshold: int = REVIEW_THRESHOLD) -> DataFrame:
    """Claims with a stored fraud score ≥ threshold and their event
    timelines ordered by time, then type. Events are first cut down to the
    flagged claims with a semi-join."""
    flagged = unique_claims(claims).where(F.col("fraud_score") >= threshold).select(
        "claim_id", "policy_id", "fraud_score", "status")
    ev = events.join(flagged.select("claim_id"), "claim_id", "left_semi")
    timeline = ev.groupBy("claim_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("timestamp").alias("_t"), F.col("event_type").alias("_e"),
        F.struct(F.col("event_type"), F.col("timestamp"),
                 F.col("metadata.repair_shop").alias("repair_shop"),
                 F.col("metadata.estimated_cost").alias("estimated_cost"),
                 F.col("metadata.location").alias("location")).alias("_v")))).alias("_tl"))
    out = flagged.join(timeline, "claim_id", "left")
    arr = F.coalesce(F.transform("_tl", lambda s: s["_v"]), F.array().cast(f"array<{EVENT_STRUCT}>"))
    return out.select("claim_id", "policy_id", "fraud_score", "status",
                      F.size(arr).cast("bigint").alias("n_events"), arr.alias("events"))


def scored_claims(claims: DataFrame, threshold: int = REVIEW_THRESHOLD) -> DataFrame:
    """Claims with a stored fraud score, as actual (rejected) and predicted
    (score ≥ threshold) classes and the score as a probability."""
    c = unique_claims(claims).where(F.col("fraud_score").isNotNull())
    return c.select(F.when(F.col("status") == "rejected", 1).otherwise(0).alias("label"),
                    F.when(F.col("fraud_score") >= threshold, 1).otherwise(0).alias("prediction"),
                    (F.col("fraud_score") / 100.0).alias("score"))


def flatten_events(events: DataFrame, event_type: str = "repair_estimate_added",
                   start: _dt.datetime = _dt.datetime(2024, 1, 1),
                   end: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """Events of one type in [start, end) with the metadata fields as
    columns; both filters reach the Parquet scan."""
    ts = F.col("timestamp")
    return events.where((F.col("event_type") == event_type)
                        & (ts >= F.lit(start).cast("timestamp_ntz"))
                        & (ts < F.lit(end).cast("timestamp_ntz"))).select(
        "claim_id", "event_type", "timestamp",
        F.col("metadata.location").alias("location"),
        F.col("metadata.accident_type").alias("accident_type"),
        F.col("metadata.repair_shop").alias("repair_shop"),
        F.col("metadata.estimated_cost").alias("estimated_cost"))


ANOMALY_FEATURES = ["amount_ratio", "days_since_start", "recent_claims", "risky_shop"]


def anomaly_scores_of(features: DataFrame, trees: int = 100, contamination: float = 0.1,
                      seed: int = 42) -> DataFrame:
    """Isolation-forest score per claim; the highest ``contamination``
    share (scores above their exact quantile) is flagged."""
    spark = features.sparkSession
    path = workspace(spark, "claim_anomaly", uuid.uuid4().hex)
    # the features feed three passes (sample, fit, score): write them once
    features.select("claim_id", *[F.col(c).cast("double").alias(c) for c in ANOMALY_FEATURES]
                    ).write.parquet(path + "/features")
    x = spark.read.parquet(path + "/features")
    forest = fit_forest(x, "claim_id", ANOMALY_FEATURES, trees=trees, seed=seed)
    score_forest(x, "claim_id", ANOMALY_FEATURES, forest).write.parquet(path + "/scores")
    scored = spark.read.parquet(path + "/scores")
    q = exact_quantiles(scored, [], "anomaly_score", [1 - contamination], ["_q"]).first()
    cut = q["_q"] if q else None
    return scored.select("claim_id", "anomaly_score",
                         (F.col("anomaly_score") > F.lit(cut)).alias("is_anomaly"))


def hybrid_rescore(claims: DataFrame, rules: DataFrame, anomalies: DataFrame) -> DataFrame:
    """rule + round(50 × anomaly), capped at 100, for every distinct claim
    (0 for a missing part)."""
    c = unique_claims(claims).select("claim_id")
    j = c.join(rules.select("claim_id", "rule_score"), "claim_id", "left").join(
        anomalies.select("claim_id", "anomaly_score"), "claim_id", "left")
    rule = F.coalesce("rule_score", F.lit(0))
    ml = F.coalesce(F.round(F.col("anomaly_score") * 50), F.lit(0)).cast("int")
    return j.select("claim_id", rule.cast("int").alias("rule_score"), ml.alias("ml_score"),
                    F.least(rule + ml, F.lit(100)).cast("int").alias("fraud_score"))


def merge_scores(claims: DataFrame, scores: DataFrame) -> DataFrame:
    """The claims table with its three score columns replaced by claim_id;
    rows and other columns unchanged (repeated rows stay repeated)."""
    s = scores.select("claim_id", *[F.col(c).alias("_n_" + c)
                                    for c in ("rule_score", "ml_score", "fraud_score")])
    j = claims.join(s, "claim_id", "left")
    return j.select(*[F.coalesce("_n_" + c, F.col(c)).cast("int").alias(c)
                      if c in ("rule_score", "ml_score", "fraud_score") else F.col(c)
                      for c in claims.columns])


# ------------------------------------------------------------- query entries

def _four(spark: SparkSession, data_dir: str):
    return tuple(read_table(spark, data_dir, t)
                 for t in ("claims", "policies", "vehicles", "claim_events"))


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_features_of(*_four(spark, data_dir))


def rule_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores(claim_features_of(*_four(spark, data_dir)))


def stateless_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return stateless_scores(read_table(spark, data_dir, "claims"))


def prior_claims_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_claim_counts(read_table(spark, data_dir, "claims"))


def claim_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    c, p, v, _ = _four(spark, data_dir)
    return reference_failures(c, p, v)


def fraud_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_queue(read_table(spark, data_dir, "claims"),
                        read_table(spark, data_dir, "claim_events"))


def fraud_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(scored_claims(read_table(spark, data_dir, "claims")))


def fraud_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_metrics(scored_claims(read_table(spark, data_dir, "claims")))


def claim_events_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_events(read_table(spark, data_dir, "claim_events"))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_scores_of(claim_features_of(*_four(spark, data_dir)))


def hybrid_fraud_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for every claim, merged into a new version of the claims
    table under the workspace; returns the scores."""
    claims = read_table(spark, data_dir, "claims")
    feats = claim_features_of(*_four(spark, data_dir))
    scores = hybrid_rescore(claims, rule_scores(feats), anomaly_scores_of(feats))
    path = workspace(spark, "claims_rescored", uuid.uuid4().hex)
    scores.write.parquet(path + "/scores")
    scores = spark.read.parquet(path + "/scores")
    merge_scores(claims, scores).write.parquet(path + "/claims")
    return scores


# ------------------------------------------------- reference SQL (DuckDB)

_CLAIMS_CTE = "c AS (SELECT DISTINCT ON (claim_id) * FROM claims)"

_PRIOR_BODY = """SELECT a.claim_id, a.policy_id, a.submitted_at,
       CAST(count(b.claim_id) FILTER (WHERE b.submitted_at >= a.submitted_at - INTERVAL 30 DAY) AS BIGINT) AS prior_30d,
       CAST(count(b.claim_id) AS BIGINT) AS prior_any
FROM k a LEFT JOIN k b ON a.policy_id = b.policy_id AND b.submitted_at < a.submitted_at
GROUP BY a.claim_id, a.policy_id, a.submitted_at"""

_K_CTE = "k AS (SELECT * FROM c WHERE policy_id IS NOT NULL)"

PRIOR_CLAIMS_SQL = f"WITH {_CLAIMS_CTE}, {_K_CTE}\n{_PRIOR_BODY}"

CLAIM_FEATURES_SQL = f"""WITH {_CLAIMS_CTE}, {_K_CTE},
h AS ({_PRIOR_BODY}),
s AS (SELECT claim_id, first_shop FROM (
        SELECT claim_id, trim(metadata.repair_shop) AS first_shop, row_number() OVER (
          PARTITION BY claim_id ORDER BY timestamp, trim(metadata.repair_shop) NULLS FIRST) AS rn
        FROM claim_events WHERE event_type = 'repair_estimate_added') WHERE rn = 1)
SELECT c.claim_id, c.policy_id, p.vehicle_id, c.claim_amount, v.estimated_value,
       c.claim_amount / v.estimated_value AS amount_ratio,
       CAST(floor((epoch_us(c.submitted_at) - epoch_us(p.start_date)) / 86400000000) AS INTEGER) AS days_since_start,
       CAST(coalesce(h.prior_30d, 0) AS BIGINT) AS recent_claims,
       s.first_shop, coalesce(s.first_shop IN ('QuickFix Garage'), false) AS risky_shop
FROM c JOIN policies p USING (policy_id) JOIN vehicles v ON v.vehicle_id = p.vehicle_id
LEFT JOIN h USING (claim_id) LEFT JOIN s USING (claim_id)"""

RULE_SCORE_SQL = f"""WITH f AS ({CLAIM_FEATURES_SQL})
SELECT claim_id, claim_amount * 2 > estimated_value * 3 AS high_amount,
       days_since_start < 14 AS early_claim, recent_claims >= 2 AS repeat_claims, risky_shop,
       CAST(least(100, CASE WHEN claim_amount * 2 > estimated_value * 3 THEN 40 ELSE 0 END
         + CASE WHEN days_since_start < 14 THEN 30 ELSE 0 END
         + CASE WHEN recent_claims >= 2 THEN 20 ELSE 0 END
         + CASE WHEN risky_shop THEN 10 ELSE 0 END) AS INTEGER) AS rule_score
FROM f"""

STATELESS_SCORE_SQL = f"""WITH {_CLAIMS_CTE}
SELECT claim_id, CAST(least(50, CASE WHEN claim_amount > 300000 THEN 30 ELSE 0 END
  + CASE WHEN lower(trim(claim_type)) IN ('theft', 'fire') THEN 20 ELSE 0 END
  + CASE WHEN coalesce(suffix(policy_id, '3'), false) THEN 10 ELSE 0 END) AS INTEGER) AS score
FROM c"""

REFERENCE_CHECK_SQL = f"""WITH {_CLAIMS_CTE},
j AS (SELECT c.claim_id, c.policy_id, p.policy_id AS pp, v.vehicle_id AS vv
      FROM c LEFT JOIN policies p USING (policy_id) LEFT JOIN vehicles v ON v.vehicle_id = p.vehicle_id)
SELECT claim_id, policy_id, reason FROM (
  SELECT claim_id, policy_id,
         CASE WHEN policy_id IS NULL THEN 'no_policy_id' WHEN pp IS NULL THEN 'unknown_policy'
              WHEN vv IS NULL THEN 'unknown_vehicle' END AS reason FROM j)
WHERE reason IS NOT NULL"""

REVIEW_QUEUE_SQL = f"""WITH {_CLAIMS_CTE}, f AS (SELECT * FROM c WHERE fraud_score >= 60),
t AS (SELECT claim_id, list({{'event_type': event_type, 'timestamp': timestamp,
        'repair_shop': metadata.repair_shop, 'estimated_cost': metadata.estimated_cost,
        'location': metadata.location}} ORDER BY timestamp, event_type,
        metadata.repair_shop NULLS FIRST, metadata.estimated_cost NULLS FIRST,
        metadata.location NULLS FIRST) AS events
      FROM claim_events WHERE claim_id IN (SELECT claim_id FROM f) GROUP BY claim_id)
SELECT f.claim_id, f.policy_id, f.fraud_score, f.status,
       CAST(coalesce(len(t.events), 0) AS BIGINT) AS n_events, coalesce(t.events, []) AS events
FROM f LEFT JOIN t USING (claim_id)"""

_SCORED_CTE = f"""{_CLAIMS_CTE},
s AS (SELECT CASE WHEN status = 'rejected' THEN 1 ELSE 0 END AS y,
             CASE WHEN fraud_score >= 60 THEN 1 ELSE 0 END AS p, fraud_score / 100.0 AS score
      FROM c WHERE fraud_score IS NOT NULL)"""

FRAUD_REPORT_SQL = f"""WITH {_SCORED_CTE},
k AS (SELECT '0' AS class_name, count(*) FILTER (WHERE y = 0 AND p = 0) AS tp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fn,
             avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) AS accuracy FROM s
      UNION ALL
      SELECT '1', count(*) FILTER (WHERE y = 1 AND p = 1), count(*) FILTER (WHERE y = 0 AND p = 1),
             count(*) FILTER (WHERE y = 1 AND p = 0), avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) FROM s),
m AS (SELECT class_name, tp, fp, fn,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall, tp + fn AS support, accuracy FROM k),
r AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT class_name, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1,
       CAST(support AS BIGINT) AS support, CAST(accuracy AS DOUBLE) AS accuracy FROM r
UNION ALL
SELECT 'macro', NULL, NULL, NULL, avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT), max(accuracy) FROM r
UNION ALL
SELECT 'weighted', NULL, NULL, NULL, sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT), max(accuracy) FROM r"""

FRAUD_RANKING_SQL = f"""WITH {_SCORED_CTE},
g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score),
cu AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM g),
t AS (SELECT sum(pos) AS P, sum(neg) AS N,
             sum(pos * ((SELECT count(*) FROM s WHERE y = 0) - cn + neg * 0.5)) AS a,
             sum(pos * cp / (cp + cn)) AS ap FROM cu),
l AS (SELECT avg(-(y * ln(least(greatest(score, 1e-15), 1 - 1e-15)))
                 - (1 - y) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15))) AS log_loss FROM s)
SELECT CAST(coalesce(P, 0) AS BIGINT) AS positives, CAST(coalesce(N, 0) AS BIGINT) AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN CAST(a AS DOUBLE) / (P * N) END AS roc_auc,
       CASE WHEN P > 0 THEN CAST(ap AS DOUBLE) / P END AS average_precision, log_loss
FROM t, l"""

FLATTEN_EVENTS_SQL = """SELECT claim_id, event_type, timestamp, metadata.location AS location,
       metadata.accident_type AS accident_type, metadata.repair_shop AS repair_shop,
       metadata.estimated_cost AS estimated_cost
FROM claim_events WHERE event_type = 'repair_estimate_added'
  AND timestamp >= TIMESTAMP '2024-01-01 00:00:00' AND timestamp < TIMESTAMP '2025-01-01 00:00:00'"""


def claim_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims table read as a stream and scored as it arrives; returns the
    scored-claims table."""
    from halyard.streaming.claim_scoring import run_claim_stream, scored_claims_table

    base = workspace(spark, "streams", "claim_scoring", uuid.uuid4().hex)
    _, p, v, e = _four(spark, data_dir)
    source, files = stream_source(spark, data_dir, "claims")
    run_claim_stream(spark, source, base + "/out", base + "/checkpoint", p, v, e, file_glob=files)
    return scored_claims_table(spark, base + "/out").select("claim_id", "submitted_at",
                                                            "rule_score")
