"""Experiment analysis: event log → per-variant metrics → tests → ship decision.

The whole chain is one lazy plan per job. The event log is reduced by a
conditional aggregate keyed by (experiment, variant) with map-side partial
aggregation, so the test account that holds a tenth of all rows is folded
into a handful of partial rows per task before any shuffle. Everything after
that aggregate works on a few rows per experiment.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.stats import (
    cohens_h_sql, normal_sf_sql, required_n_sql, z_quantile,
)
from halyard.session import fresh_path
from halyard.sources.tables import read_table

EVENT_TYPES = ["variant_assignment", "model_inference", "user_response"]
VARIANTS = ["control", "treatment"]

# One-sided 95% normal quantile used for the lift interval.
Z_ONE_SIDED_95 = 1.6448536


def normalise_events(events: DataFrame) -> DataFrame:
    """Trim and lower-case the variant and keep one row per event id.

    Rows that share an event id are identical copies, so which copy survives
    does not matter.
    """
    return (events.withColumn("variant", F.lower(F.trim("variant")))
            .dropDuplicates(["event_id"]))


def variant_metrics(events: DataFrame) -> DataFrame:
    """One row per (experiment, variant) with at least one response.

    users and impressions come from responses, latency from inferences;
    ratios divide by max(impressions, 1).
    """
    resp = F.col("event_type") == "user_response"
    inf = F.col("event_type") == "model_inference"
    agg = (normalise_events(events)
           .groupBy("experiment_id", "variant")
           .agg(F.count_distinct(F.when(resp, F.col("user_id"))).alias("users"),
                F.count_if(resp).alias("impressions"),
                F.sum(F.when(resp, F.col("clicked"))).cast("bigint").alias("clicks"),
                F.sum(F.when(inf, F.col("latency_ms"))).alias("latency_sum"))
           .where(F.col("impressions") > 0))
    denom = F.greatest(F.col("impressions"), F.lit(1))
    return agg.select(
        "experiment_id", "variant", "users", "impressions", "clicks", "latency_sum",
        (F.col("clicks") / denom).alias("ctr"),
        (F.col("latency_sum") / denom).alias("avg_latency_ms"))


def assignment_conflicts_of(events: DataFrame) -> DataFrame:
    """Users whose assignment rows carry two or more variants of one experiment."""
    a = normalise_events(events).where(F.col("event_type") == "variant_assignment")
    return (a.groupBy("experiment_id", "user_id")
            .agg(F.count_distinct("variant").alias("n_variants"),
                 F.count(F.lit(1)).alias("assignments"),
                 F.sort_array(F.collect_set("variant")).alias("variants"))
            .where(F.col("n_variants") >= 2))


def _arms(metrics: DataFrame, cols: list[str]) -> DataFrame:
    """Pivot control and treatment rows of a metrics table into one row per
    experiment, suffixing columns with _c and _t (absent arms give nulls)."""
    aggs = []
    for arm, suf in (("control", "_c"), ("treatment", "_t")):
        aggs.append(F.max(F.when(F.col("variant") == arm, F.lit(True))).alias("has" + suf))
        for c in cols:
            aggs.append(F.max(F.when(F.col("variant") == arm, F.col(c))).alias(c + suf))
    return metrics.groupBy("experiment_id").agg(*aggs)


def significance(metrics: DataFrame, z_interval: float = Z_ONE_SIDED_95) -> DataFrame:
    """Lift, pooled one-sided z-test and lift interval per experiment with both arms.

    Rates divide clicks by users. The interval uses the one-sided 95%
    quantile on both sides, so it covers 90%.
    """
    p = _arms(metrics, ["users", "clicks"]).where("has_c AND has_t")
    pc = F.expr("try_divide(clicks_c, users_c)")
    pt = F.expr("try_divide(clicks_t, users_t)")
    p = p.withColumns({"pc": pc, "pt": pt})
    p = p.withColumns({
        "abs_lift": F.col("pt") - F.col("pc"),
        "pooled": F.expr("try_divide(clicks_t + clicks_c, users_t + users_c)"),
    })
    var = F.expr("pooled * (1 - pooled) * (1.0 / users_t + 1.0 / users_c)")
    p = p.withColumn("pooled_var", var)
    p = p.withColumn("z", F.when(F.col("pooled_var") > 0,
                                 F.col("abs_lift") / F.sqrt("pooled_var")))
    se = F.sqrt(F.expr("pc * (1 - pc) / users_c + pt * (1 - pt) / users_t"))
    return p.select(
        "experiment_id",
        F.col("users_c").alias("users_control"),
        F.col("users_t").alias("users_treatment"),
        F.col("pc").alias("ctr_control"),
        F.col("pt").alias("ctr_treatment"),
        "abs_lift",
        F.when(F.col("pc") != 0, F.col("abs_lift") / F.col("pc")).alias("rel_lift"),
        "z",
        F.expr(normal_sf_sql("z")).alias("p_value"),
        (F.col("abs_lift") - z_interval * se).alias("ci_low"),
        (F.col("abs_lift") + z_interval * se).alias("ci_high"))


def required_sample(metrics: DataFrame, min_lift: float = 0.02, alpha: float = 0.05,
                    power: float = 0.8, fixed_baseline: float = 0.08) -> DataFrame:
    """Users needed per arm at a fixed and at the observed control baseline."""
    p = _arms(metrics, ["users", "clicks", "impressions"]).where("has_c")
    p = p.withColumn("baseline_observed", F.expr("try_divide(clicks_c, impressions_c)"))
    p = p.withColumns({
        "h_fixed": F.expr(cohens_h_sql(repr(fixed_baseline), min_lift)),
        "h_observed": F.expr(cohens_h_sql("baseline_observed", min_lift)),
    })
    p = p.withColumns({
        "n_fixed": F.expr(required_n_sql("h_fixed", alpha, power)),
        "n_observed": F.expr(required_n_sql("h_observed", alpha, power)),
    })
    return p.select(
        "experiment_id", "baseline_observed", "h_fixed", "n_fixed", "h_observed",
        "n_observed", F.col("users_c").alias("control_users"),
        F.col("users_t").alias("treatment_users"),
        (F.least("users_c", "users_t") < F.col("n_fixed")).alias("underpowered"))


def run_status_of(metrics: DataFrame) -> DataFrame:
    """FINALIZED, RUNNING or INCOMPLETE from the variants present (before any
    zero-filling, so a null rate means RUNNING)."""
    g = metrics.groupBy("experiment_id").agg(
        F.sort_array(F.collect_set("variant")).alias("variants"),
        F.bool_and(F.col("ctr").isNotNull()).alias("all_ctr"))
    pair = F.col("variants") == F.array(*[F.lit(v) for v in VARIANTS])
    status = (F.when(pair & F.col("all_ctr"), "FINALIZED")
              .when(pair, "RUNNING").otherwise("INCOMPLETE"))
    return g.select("experiment_id", "variants",
                    F.size("variants").cast("bigint").alias("n_variants"),
                    status.alias("status"))


def ship_decision_of(metrics: DataFrame, alpha: float = 0.05, min_lift: float = 0.01,
                     ratio: float = 1.25, with_metrics: bool = False) -> DataFrame:
    """SHIP when significant, large enough and not slower than ratio × control
    (latency per user, a missing latency sum counting as 0)."""
    sig = significance(metrics)
    lat = _arms(metrics, ["latency_sum"]).select("experiment_id", "latency_sum_c",
                                                 "latency_sum_t")
    d = sig.join(lat, "experiment_id")
    d = d.withColumns({
        "lat_c": F.coalesce("latency_sum_c", F.lit(0.0)) / F.col("users_control"),
        "lat_t": F.coalesce("latency_sum_t", F.lit(0.0)) / F.col("users_treatment"),
    })
    d = d.withColumns({
        "latency_ratio": F.when(F.col("lat_c") != 0, F.col("lat_t") / F.col("lat_c")),
        "latency_regression": F.col("lat_t") > ratio * F.col("lat_c"),
    })
    significant = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    big = F.coalesce(F.col("abs_lift") >= min_lift, F.lit(False))
    slow = F.coalesce(F.col("latency_regression"), F.lit(False))
    d = d.withColumns({
        "decision": F.when(significant & big & ~slow, "SHIP").otherwise("DO NOT SHIP"),
        "reason": (F.when(~significant, "no_significance").when(~big, "small_lift")
                   .when(slow, "latency")),
    })
    cols = ["experiment_id", "p_value", "abs_lift", "latency_ratio",
            "latency_regression", "decision", "reason"]
    if with_metrics:
        cols += ["users_control", "users_treatment", "ctr_control", "ctr_treatment",
                 "rel_lift", "z", "lat_c", "lat_t"]
    return d.select(*cols)


def cumulative_metrics(events: DataFrame) -> DataFrame:
    """Running totals per (experiment, variant) seen in any event, as the
    streaming job holds them after its last batch: rows without a timestamp
    dropped, each assigned user counted once, absent parts 0."""
    e = normalise_events(events.where(F.col("timestamp").isNotNull()))
    t = F.col("event_type")
    g = e.groupBy("experiment_id", "variant").agg(
        F.count_distinct(F.when(t == "variant_assignment", F.col("user_id"))).alias("users"),
        F.count_if(t == "user_response").alias("impressions"),
        F.coalesce(F.sum(F.when(t == "user_response", F.col("clicked"))).cast("bigint"),
                   F.lit(0).cast("bigint")).alias("clicks"),
        F.coalesce(F.sum(F.when(t == "model_inference", F.col("latency_ms"))),
                   F.lit(0.0)).alias("latency_sum"))
    return with_ratios(g)


def with_ratios(g: DataFrame) -> DataFrame:
    denom = F.greatest(F.col("impressions"), F.lit(1))
    return g.select("experiment_id", "variant", "users", "impressions", "clicks",
                    "latency_sum", (F.col("clicks") / denom).alias("ctr"),
                    (F.col("latency_sum") / denom).alias("avg_latency_ms"))


def run_decision_of(snapshot: DataFrame, min_lift: float = 0.02,
                    ratio: float = 1.35, min_diff_ms: float = 50.0) -> DataFrame:
    """Dashboard decision on a cumulative snapshot, without a significance test."""
    p = _arms(snapshot, ["impressions", "clicks", "ctr", "avg_latency_ms"])
    p = p.withColumn("baseline", F.expr("try_divide(clicks_c, impressions_c)"))
    p = p.withColumn("h", F.expr(cohens_h_sql("baseline", min_lift)))
    p = p.withColumns({
        "required_n": F.expr(required_n_sql("h")),
        "min_impressions": F.when(F.col("has_t"), F.least("impressions_c", "impressions_t")),
        "latency_ratio": F.expr(
            "CASE WHEN has_t AND avg_latency_ms_c <> 0 "
            "THEN avg_latency_ms_t / avg_latency_ms_c END"),
    })
    under = (F.col("has_t").isNull() | F.col("required_n").isNull()
             | (F.col("min_impressions") < F.col("required_n")))
    slow = ((F.col("avg_latency_ms_t") > ratio * F.col("avg_latency_ms_c"))
            & (F.col("avg_latency_ms_t") - F.col("avg_latency_ms_c") > min_diff_ms))
    decision = (F.when(F.col("has_c").isNull(), F.lit(None).cast("string"))
                .when(under, "PENDING (UNDERPOWERED)")
                .when(slow, "PENDING (LATENCY REGRESSION)")
                .when(F.col("ctr_t") > F.col("ctr_c"), "SHIP")
                .otherwise("DO NOT SHIP"))
    return p.select("experiment_id", "required_n", "min_impressions",
                    "latency_ratio", decision.alias("decision"))


# ---------------------------------------------------------------- run ledger

def ledger_rows(metrics: DataFrame, alpha: float = 0.05, min_lift: float = 0.01,
                ratio: float = 1.25, run_time: _dt.datetime | None = None,
                run_token: str | None = None) -> DataFrame:
    """One ledger row per experiment for one analysis run."""
    run_time = run_time or _dt.datetime.now().replace(microsecond=0)
    run_token = run_token or uuid.uuid4().hex[:12]
    d = ship_decision_of(metrics, alpha, min_lift, ratio, with_metrics=True)
    params = F.create_map(F.lit("alpha"), F.lit(str(alpha)),
                          F.lit("min_lift"), F.lit(str(min_lift)),
                          F.lit("ratio"), F.lit(str(ratio)))
    names = ["users_control", "users_treatment", "ctr_control", "ctr_treatment",
             "abs_lift", "rel_lift", "z", "p_value"]
    kv = []
    for n in names:
        kv += [F.lit(n), F.col(n).cast("double")]
    kv += [F.lit("latency_control"), F.col("lat_c"), F.lit("latency_treatment"),
           F.col("lat_t")]
    return d.select(
        F.concat_ws("-", F.lit(run_token), "experiment_id").alias("run_id"),
        F.lit(run_time).cast("timestamp_ntz").alias("run_time"),
        "experiment_id", params.alias("params"),
        F.map_from_arrays(F.array(*kv[0::2]), F.array(*kv[1::2])).alias("metrics"),
        "decision")


def append_runs(runs: DataFrame, ledger_path: str) -> None:
    """Append run rows; earlier rows are never rewritten."""
    runs.write.mode("append").parquet(ledger_path)


def search_runs(spark: SparkSession, ledger_path: str,
                experiment_id: str | None = None) -> DataFrame:
    """Runs of one experiment (or all), newest first."""
    runs = spark.read.parquet(ledger_path)
    if experiment_id is not None:
        runs = runs.where(F.col("experiment_id") == experiment_id)
    return runs.orderBy(F.col("run_time").desc(), F.col("run_id").desc())


def guard_runs(runs: DataFrame, min_users: int = 2525, ratio: float = 1.30,
               min_diff_ms: float = 50.0) -> DataFrame:
    """Power and latency guardrails over logged decisions."""
    m = F.col("metrics")
    uc, ut = m["users_control"], m["users_treatment"]
    lc, lt = m["latency_control"], m["latency_treatment"]
    under = (uc < min_users) | (ut < min_users)
    slow = (lt > ratio * lc) & (lt - lc > min_diff_ms)
    under, slow = F.coalesce(under, F.lit(False)), F.coalesce(slow, F.lit(False))
    return runs.select(
        "run_id", "run_time", "experiment_id",
        F.col("decision").alias("logged_decision"),
        F.when(under, "PENDING (UNDERPOWERED)")
         .when(slow, "PENDING (LATENCY REGRESSION)")
         .otherwise(F.col("decision")).alias("final_decision"),
        F.when(under, "underpowered").when(slow, "latency").alias("guard"))


def alerts_of(guarded: DataFrame) -> DataFrame:
    """Runs not shipped, plus each experiment's headline run: the latest run
    that is not underpowered, else the latest run."""
    powered = (F.col("final_decision") != "PENDING (UNDERPOWERED)").cast("int")
    w = Window.partitionBy("experiment_id").orderBy(
        powered.desc(), F.col("run_time").desc(), F.col("run_id").desc())
    r = guarded.withColumn("headline", F.row_number().over(w) == 1)
    return (r.where(F.col("headline") | (F.col("final_decision") != "SHIP"))
            .select("experiment_id", "run_id", "run_time", "final_decision",
                    "headline"))


# ----------------------------------------------------------------- latency

def latency_values(events: DataFrame) -> DataFrame:
    e = normalise_events(events)
    return e.where((F.col("event_type") == "model_inference")
                   & F.col("latency_ms").isNotNull())


def latency_box(events: DataFrame) -> DataFrame:
    """Box-plot statistics of inference latency per experiment and variant."""
    from halyard.operators.quantiles import exact_quantiles

    v = latency_values(events).select("experiment_id", "variant", "latency_ms").cache()
    keys = ["experiment_id", "variant"]
    q = exact_quantiles(v, keys, "latency_ms", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = v.join(q, keys)
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    x = F.col("latency_ms")
    return (j.groupBy(*keys, "q1", "median", "q3")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.when(x >= lo, x)).alias("whisker_low"),
                 F.max(F.when(x <= hi, x)).alias("whisker_high"),
                 F.count_if((x < lo) | (x > hi)).alias("outliers"))
            .select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                    "outliers"))


def latency_kde(events: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per variant on a shared grid, Scott's bandwidth.

    Each value is expanded against the fixed grid inside its task and summed
    by (variant, grid point) with map-side partial aggregation, so only
    variants × points partial rows per task are shuffled.
    """
    v = latency_values(events).select("variant", F.col("latency_ms").alias("x"))
    stats = v.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"))
    # grid ends are fitted parameters: one row, brought to the driver
    lo, hi = v.agg(F.min("x"), F.max("x")).first()
    params = stats.select("variant", "n", F.lit(lo).cast("double").alias("lo"),
                          F.lit(hi).cast("double").alias("hi"),
                          (F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).alias("h"))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    g = (v.join(F.broadcast(params), "variant")
         .select("variant", "x", "n", "h", "lo", "hi",
                 F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index", "_i"))
         .withColumn("point", F.col("lo") + step * F.col("point_index")))
    u = (F.col("point") - F.col("x")) / F.col("h")
    kern = F.exp(-0.5 * u * u) / F.lit((2 * 3.141592653589793) ** 0.5)
    dens = g.groupBy("variant", "point_index", "point", "n", "h").agg(F.sum(kern).alias("ksum"))
    return dens.select("variant", F.col("point_index").cast("int").alias("point_index"), "point",
                       (F.col("ksum") / (F.col("n") * F.col("h"))).alias("density"))


# ------------------------------------------------------------------- ingest

def validate_events(events: DataFrame) -> DataFrame:
    """Attach the first failing check as ``reason`` (null for good rows)."""
    e = events.withColumn("variant", F.lower(F.trim("variant")))
    t = F.col("event_type")
    reason = (F.when(F.col("timestamp").isNull(), "null_timestamp")
              .when(~t.isin(*EVENT_TYPES) | t.isNull(), "bad_type")
              .when(~F.col("variant").isin(*VARIANTS) | F.col("variant").isNull(),
                    "bad_variant")
              .when((t == "model_inference") & (F.col("prediction_score").isNull()
                                                | F.col("latency_ms").isNull()),
                    "missing_score")
              .when((t == "user_response") & F.col("clicked").isNull(), "missing_click"))
    return e.withColumn("reason", reason)


CLEAN_EVENT_COLUMNS = ["event_id", "event_type", "timestamp", "event_date", "user_id",
                       "experiment_id", "variant", "model_version",
                       "prediction_score", "latency_ms", "clicked"]


def ingest_events(events: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split the raw log into a clean table partitioned by experiment and day
    and a quarantine of bad rows with reasons. Output folders are replaced."""
    v = validate_events(events)
    bad = v.where(F.col("reason").isNotNull())
    good = (v.where(F.col("reason").isNull()).drop("reason")
            .dropDuplicates(["event_id"])
            .withColumn("event_date", F.to_date("timestamp"))
            .select(*CLEAN_EVENT_COLUMNS))
    bad.write.mode("overwrite").parquet(quarantine_path)
    (good.repartition("experiment_id", "event_date")
     .write.mode("overwrite").partitionBy("experiment_id", "event_date")
     .parquet(clean_path))
    spark = events.sparkSession
    return spark.read.parquet(clean_path).select(*CLEAN_EVENT_COLUMNS)


# --------------------------------------------------------- metrics repair

METRIC_NUMBERS = ["users", "impressions", "clicks", "latency_sum", "ctr", "avg_latency_ms"]


def repair_metrics_of(text: DataFrame) -> DataFrame:
    """Repair a hand-edited metrics table held as text: numbers coerced
    (unreadable → 0), a zero ctr recomputed from clicks / impressions and a
    zero mean latency from latency_sum / users; run ids derived (position
    within the experiment by impressions, two rows per run) only when the
    column is absent; rows without an experiment id are marked unusable and
    get no status. Status per run uses the ctr as read, before filling."""
    num = {c: F.expr(f"try_cast(trim(`{c}`) AS DOUBLE)") for c in METRIC_NUMBERS}
    d = text.select("*", *[num[c].alias("_n_" + c) for c in METRIC_NUMBERS])
    filled = {c: F.coalesce("_n_" + c, F.lit(0.0)) for c in METRIC_NUMBERS}
    ctr = F.when((filled["ctr"] == 0) & (filled["impressions"] > 0),
                 filled["clicks"] / filled["impressions"]).otherwise(filled["ctr"])
    lat = F.when((filled["avg_latency_ms"] == 0) & (filled["users"] > 0),
                 filled["latency_sum"] / filled["users"]).otherwise(filled["avg_latency_ms"])
    d = d.withColumns({"_ctr_read": F.col("_n_ctr"), "_ctr": ctr, "_lat": lat,
                       **{"_f_" + c: filled[c] for c in METRIC_NUMBERS}})
    if "run_id" in text.columns:
        d = d.withColumn("_run", F.expr("try_cast(trim(run_id) AS BIGINT)"))
    else:
        w = Window.partitionBy("experiment_id").orderBy("_f_impressions", "variant")
        d = d.withColumn("_run", F.floor((F.row_number().over(w) - 1) / 2).cast("bigint") + 1)
    v = F.lower(F.trim("variant"))
    d = d.withColumn("_v", v)
    runs = d.where(F.col("experiment_id").isNotNull()).groupBy("experiment_id", "_run").agg(
        F.sort_array(F.collect_set("_v")).alias("_vs"),
        F.bool_and(F.col("_ctr_read").isNotNull()).alias("_all_ctr"))
    status = (F.when(F.col("_vs") == F.array(F.lit("control"), F.lit("treatment")),
                     F.when(F.col("_all_ctr"), "FINALIZED").otherwise("RUNNING"))
              .otherwise("INCOMPLETE"))
    runs = runs.select("experiment_id", "_run", status.alias("status"))
    out = d.join(runs, ["experiment_id", "_run"], "left")
    usable = F.col("experiment_id").isNotNull()
    return out.select(
        "experiment_id", F.col("_run").alias("run_id"), F.col("_v").alias("variant"),
        *[F.col("_f_" + c).cast("bigint").alias(c) for c in ("users", "impressions", "clicks")],
        F.col("_f_latency_sum").alias("latency_sum"), F.col("_ctr").alias("ctr"),
        F.col("_lat").alias("avg_latency_ms"), usable.alias("usable"),
        F.when(usable, F.col("status")).alias("status"))


# ------------------------------------------------------------- query entries

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exp_events")


def experiment_metrics_build(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the per-variant metrics table and the conflicting assignments.

    Each run writes into a new folder unless ``out_dir`` names one, in which
    both outputs replace what a previous run wrote.
    """
    out_dir = out_dir or fresh_path(spark, "experiments")
    events = _events(spark, data_dir)
    assignment_conflicts_of(events).write.mode("overwrite").parquet(
        f"{out_dir}/assignment_conflicts")
    variant_metrics(events).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment_conflicts_of(_events(spark, data_dir))


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance(variant_metrics(_events(spark, data_dir)))


def required_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return required_sample(variant_metrics(_events(spark, data_dir)))


def experiment_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_status_of(variant_metrics(_events(spark, data_dir)))


def ship_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ship_decision_of(variant_metrics(_events(spark, data_dir)))


def run_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_decision_of(cumulative_metrics(_events(spark, data_dir)))


def experiment_run_ledger(spark: SparkSession, data_dir: str,
                          ledger_path: str | None = None) -> DataFrame:
    """Append one analysis run to a ledger and return the ledger.

    Without a path, a new ledger is started so the result is one run.
    """
    ledger_path = ledger_path or fresh_path(spark, "run_ledger")
    append_runs(ledger_rows(variant_metrics(_events(spark, data_dir))), ledger_path)
    return spark.read.parquet(ledger_path)


def guarded_decision(spark: SparkSession, data_dir: str,
                     ledger_path: str | None = None) -> DataFrame:
    runs = experiment_run_ledger(spark, data_dir, ledger_path)
    return guard_runs(runs).select("run_id", "experiment_id", "logged_decision",
                                   "final_decision", "guard")


def lift_timeline(events: DataFrame) -> DataFrame:
    """Per experiment and day with responses: users, clicks and click rate of
    both variants from the start to that day's end, and the absolute lift."""
    arms = ("control", "treatment")
    rows = (normalise_events(events.where((F.col("event_type") == "user_response") & F.col("timestamp").isNotNull()))
            .where(F.col("variant").isin(*arms)).withColumn("day", F.to_date("timestamp")))
    # a user counts from the first day on
    users = (rows.where("user_id is not null").groupBy("experiment_id", "variant", "user_id").agg(F.min("day").alias("day"))
             .groupBy("experiment_id", "day").agg(*[F.count_if(F.col("variant") == a).alias(f"u_{a}") for a in arms]))
    days = rows.groupBy("experiment_id", "day").agg(*[
        F.coalesce(F.sum(F.when(F.col("variant") == a, F.col("clicked"))), F.lit(0)).alias(f"c_{a}") for a in arms])
    w = Window.partitionBy("experiment_id").orderBy("day")  # one row per day
    total = lambda c: F.coalesce(F.sum(c).over(w), F.lit(0)).cast("bigint")
    out = days.join(users, ["experiment_id", "day"], "left").select(
        "experiment_id", "day", *[total(f"u_{a}").alias(f"users_{a}") for a in arms],
        *[total(f"c_{a}").alias(f"clicks_{a}") for a in arms])
    rate = lambda a: F.col(f"clicks_{a}") / F.nullif(F.col(f"users_{a}"), F.lit(0))
    return out.select("*", *[rate(a).alias(f"ctr_{a}") for a in arms], (rate("treatment") - rate("control")).alias("abs_lift"))


def experiment_lift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return lift_timeline(_events(spark, data_dir))


def experiment_alerts(spark: SparkSession, data_dir: str,
                      ledger_path: str | None = None) -> DataFrame:
    return alerts_of(guard_runs(experiment_run_ledger(spark, data_dir, ledger_path)))


def exp_events_ingest(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_path(spark, "exp_events_ingest")
    return ingest_events(_events(spark, data_dir), f"{out_dir}/clean",
                         f"{out_dir}/quarantine")


def latency_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_box(_events(spark, data_dir))


def latency_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_kde(_events(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the queries above return, used by the tests
# to check the DataFrame plans on small tables.

_EVENTS_CTE = ("e AS (SELECT * REPLACE (lower(trim(variant)) AS variant) "
               "FROM (SELECT DISTINCT * FROM exp_events))")

_METRICS_BODY = """
SELECT experiment_id, variant, CAST(users AS BIGINT) AS users,
       CAST(impressions AS BIGINT) AS impressions, clicks, latency_sum,
       clicks / greatest(impressions, 1) AS ctr,
       latency_sum / greatest(impressions, 1) AS avg_latency_ms
FROM (
  SELECT experiment_id, variant,
         count(DISTINCT CASE WHEN event_type = 'user_response' THEN user_id END) AS users,
         count(*) FILTER (WHERE event_type = 'user_response') AS impressions,
         CAST(sum(CASE WHEN event_type = 'user_response' THEN clicked END) AS BIGINT) AS clicks,
         sum(CASE WHEN event_type = 'model_inference' THEN latency_ms END) AS latency_sum
  FROM e GROUP BY experiment_id, variant)
WHERE impressions > 0"""

VARIANT_METRICS_SQL = f"WITH {_EVENTS_CTE}\n{_METRICS_BODY}"

ASSIGNMENT_CONFLICTS_SQL = f"""WITH {_EVENTS_CTE}
SELECT experiment_id, user_id, CAST(count(DISTINCT variant) AS BIGINT) AS n_variants,
       CAST(count(*) AS BIGINT) AS assignments,
       list_sort(list_distinct(list(variant))) AS variants
FROM e WHERE event_type = 'variant_assignment'
GROUP BY experiment_id, user_id HAVING count(DISTINCT variant) >= 2"""

_ARMS_CTE = f"""{_EVENTS_CTE}, m AS ({_METRICS_BODY}),
a AS (SELECT experiment_id,
        bool_or(variant = 'control') AS hc, bool_or(variant = 'treatment') AS ht,
        max(CASE WHEN variant = 'control' THEN users END) AS uc,
        max(CASE WHEN variant = 'treatment' THEN users END) AS ut,
        max(CASE WHEN variant = 'control' THEN clicks END) AS cc,
        max(CASE WHEN variant = 'treatment' THEN clicks END) AS ct,
        max(CASE WHEN variant = 'control' THEN impressions END) AS ic,
        max(CASE WHEN variant = 'control' THEN latency_sum END) AS lc,
        max(CASE WHEN variant = 'treatment' THEN latency_sum END) AS lt
      FROM m GROUP BY experiment_id),
b AS (SELECT *, cc / uc AS pc, ct / ut AS pt, (ct + cc) / (ut + uc) AS pooled
      FROM a WHERE hc AND ht),
c AS (SELECT *, pt - pc AS abs_lift,
             pooled * (1 - pooled) * (1.0 / ut + 1.0 / uc) AS pv FROM b),
d AS (SELECT *, CASE WHEN pv > 0 THEN abs_lift / sqrt(pv) END AS z FROM c),
s AS (SELECT experiment_id, uc AS users_control, ut AS users_treatment,
             pc AS ctr_control, pt AS ctr_treatment, abs_lift,
             CASE WHEN pc <> 0 THEN abs_lift / pc END AS rel_lift, z,
             {normal_sf_sql('z')} AS p_value,
             abs_lift - {Z_ONE_SIDED_95!r} * sqrt(pc * (1 - pc) / uc + pt * (1 - pt) / ut) AS ci_low,
             abs_lift + {Z_ONE_SIDED_95!r} * sqrt(pc * (1 - pc) / uc + pt * (1 - pt) / ut) AS ci_high,
             coalesce(lc, 0) / uc AS lat_c, coalesce(lt, 0) / ut AS lat_t
      FROM d)"""

EXPERIMENT_SIGNIFICANCE_SQL = f"""WITH {_ARMS_CTE}
SELECT experiment_id, users_control, users_treatment, ctr_control, ctr_treatment,
       abs_lift, rel_lift, z, p_value, ci_low, ci_high FROM s"""

REQUIRED_SAMPLE_SQL = f"""WITH {_ARMS_CTE},
r AS (SELECT experiment_id, uc, ut, cc / ic AS baseline_observed,
             {cohens_h_sql('0.08', 0.02)} AS h_fixed FROM a WHERE hc),
r2 AS (SELECT *, {cohens_h_sql('baseline_observed', 0.02)} AS h_observed FROM r)
SELECT experiment_id, baseline_observed, h_fixed, {required_n_sql('h_fixed')} AS n_fixed,
       h_observed, {required_n_sql('h_observed')} AS n_observed,
       uc AS control_users, ut AS treatment_users,
       least(uc, ut) < {required_n_sql('h_fixed')} AS underpowered
FROM r2"""

RUN_STATUS_SQL = f"""WITH {_EVENTS_CTE}, m AS ({_METRICS_BODY})
SELECT experiment_id, list_sort(list_distinct(list(variant))) AS variants,
       CAST(count(DISTINCT variant) AS BIGINT) AS n_variants,
       CASE WHEN list_sort(list_distinct(list(variant))) = ['control', 'treatment']
                 AND bool_and(ctr IS NOT NULL) THEN 'FINALIZED'
            WHEN list_sort(list_distinct(list(variant))) = ['control', 'treatment']
                 THEN 'RUNNING'
            ELSE 'INCOMPLETE' END AS status
FROM m GROUP BY experiment_id"""

SHIP_DECISION_SQL = f"""WITH {_ARMS_CTE},
f AS (SELECT *, CASE WHEN lat_c <> 0 THEN lat_t / lat_c END AS latency_ratio,
             lat_t > 1.25 * lat_c AS latency_regression,
             coalesce(p_value < 0.05, false) AS sig,
             coalesce(abs_lift >= 0.01, false) AS big FROM s)
SELECT experiment_id, p_value, abs_lift, latency_ratio, latency_regression,
       CASE WHEN sig AND big AND NOT coalesce(latency_regression, false)
            THEN 'SHIP' ELSE 'DO NOT SHIP' END AS decision,
       CASE WHEN NOT sig THEN 'no_significance' WHEN NOT big THEN 'small_lift'
            WHEN coalesce(latency_regression, false) THEN 'latency' END AS reason
FROM f"""

CUMULATIVE_METRICS_SQL = """WITH e AS (
  SELECT * REPLACE (lower(trim(variant)) AS variant)
  FROM (SELECT DISTINCT * FROM exp_events WHERE timestamp IS NOT NULL)),
g AS (SELECT experiment_id, variant,
        CAST(count(DISTINCT CASE WHEN event_type = 'variant_assignment' THEN user_id END) AS BIGINT) AS users,
        CAST(count(*) FILTER (WHERE event_type = 'user_response') AS BIGINT) AS impressions,
        CAST(coalesce(sum(CASE WHEN event_type = 'user_response' THEN clicked END), 0) AS BIGINT) AS clicks,
        coalesce(sum(CASE WHEN event_type = 'model_inference' THEN latency_ms END), 0.0) AS latency_sum
      FROM e GROUP BY experiment_id, variant)
SELECT experiment_id, variant, users, impressions, clicks, latency_sum,
       clicks / greatest(impressions, 1) AS ctr,
       latency_sum / greatest(impressions, 1) AS avg_latency_ms
FROM g"""

RUN_DECISION_SQL = f"""WITH snap AS ({CUMULATIVE_METRICS_SQL}),
a AS (SELECT experiment_id,
        bool_or(variant = 'control') AS hc, bool_or(variant = 'treatment') AS ht,
        max(CASE WHEN variant = 'control' THEN impressions END) AS ic,
        max(CASE WHEN variant = 'treatment' THEN impressions END) AS it,
        max(CASE WHEN variant = 'control' THEN clicks END) AS cc,
        max(CASE WHEN variant = 'control' THEN ctr END) AS rc,
        max(CASE WHEN variant = 'treatment' THEN ctr END) AS rt,
        max(CASE WHEN variant = 'control' THEN avg_latency_ms END) AS lc,
        max(CASE WHEN variant = 'treatment' THEN avg_latency_ms END) AS lt
      FROM snap GROUP BY experiment_id),
b AS (SELECT *, CASE WHEN ic <> 0 THEN cc / ic END AS baseline FROM a),
c AS (SELECT *, {cohens_h_sql('baseline', 0.02)} AS h FROM b),
d AS (SELECT *, {required_n_sql('h')} AS required_n,
             CASE WHEN ht THEN least(ic, it) END AS min_impressions FROM c)
SELECT experiment_id, required_n, min_impressions,
       CASE WHEN ht AND lc <> 0 THEN lt / lc END AS latency_ratio,
       CASE WHEN hc IS NULL THEN NULL
            WHEN ht IS NULL OR required_n IS NULL OR min_impressions < required_n
                 THEN 'PENDING (UNDERPOWERED)'
            WHEN lt > 1.35 * lc AND lt - lc > 50.0 THEN 'PENDING (LATENCY REGRESSION)'
            WHEN rt > rc THEN 'SHIP' ELSE 'DO NOT SHIP' END AS decision
FROM d"""

_LATENCY_CTE = (f"{_EVENTS_CTE}, v AS (SELECT experiment_id, variant, latency_ms AS x "
                "FROM e WHERE event_type = 'model_inference' AND latency_ms IS NOT NULL)")

LATENCY_BOX_SQL = f"""WITH {_LATENCY_CTE},
q AS (SELECT experiment_id, variant, count(*) AS n, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY experiment_id, variant)
SELECT experiment_id, variant, CAST(n AS BIGINT) AS n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM v JOIN q USING (experiment_id, variant)
GROUP BY experiment_id, variant, n, q1, median, q3"""

LATENCY_DENSITY_SQL = f"""WITH {_LATENCY_CTE},
s AS (SELECT variant, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h
      FROM v GROUP BY variant),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point_index, lo + (hi - lo) / 199.0 * i AS point
      FROM r, range(200) t(i))
SELECT s.variant, g.point_index, g.point,
       sum(exp(-0.5 * ((g.point - v.x) / s.h) * ((g.point - v.x) / s.h)))
         / sqrt(2 * pi()) / (s.n * s.h) AS density
FROM v JOIN s USING (variant) CROSS JOIN g
GROUP BY s.variant, g.point_index, g.point, s.n, s.h"""

CLEAN_EVENTS_SQL = """WITH v AS (SELECT * REPLACE (lower(trim(variant)) AS variant) FROM exp_events),
r AS (SELECT *, CASE
        WHEN timestamp IS NULL THEN 'null_timestamp'
        WHEN event_type IS NULL OR event_type NOT IN ('variant_assignment', 'model_inference', 'user_response') THEN 'bad_type'
        WHEN variant IS NULL OR variant NOT IN ('control', 'treatment') THEN 'bad_variant'
        WHEN event_type = 'model_inference' AND (prediction_score IS NULL OR latency_ms IS NULL) THEN 'missing_score'
        WHEN event_type = 'user_response' AND clicked IS NULL THEN 'missing_click'
      END AS reason FROM v)
SELECT DISTINCT event_id, event_type, timestamp, CAST(timestamp AS DATE) AS event_date,
       user_id, experiment_id, variant, model_version, prediction_score, latency_ms, clicked
FROM r WHERE reason IS NULL"""

LIFT_TIMELINE_SQL = """WITH r AS (
  SELECT DISTINCT experiment_id, event_id, lower(trim(variant)) AS variant, user_id, clicked, CAST(timestamp AS DATE) AS day
  FROM exp_events WHERE event_type = 'user_response' AND timestamp IS NOT NULL AND lower(trim(variant)) IN ('control', 'treatment')),
t AS (SELECT d.experiment_id, d.day,
  count(DISTINCT user_id) FILTER (variant = 'control') AS users_control,
  count(DISTINCT user_id) FILTER (variant = 'treatment') AS users_treatment,
  CAST(coalesce(sum(clicked) FILTER (variant = 'control'), 0) AS BIGINT) AS clicks_control,
  CAST(coalesce(sum(clicked) FILTER (variant = 'treatment'), 0) AS BIGINT) AS clicks_treatment
  FROM (SELECT DISTINCT experiment_id, day FROM r) d JOIN r ON r.experiment_id = d.experiment_id AND r.day <= d.day
  GROUP BY ALL)
SELECT *, clicks_control / nullif(users_control, 0) AS ctr_control, clicks_treatment / nullif(users_treatment, 0) AS ctr_treatment,
  clicks_treatment / nullif(users_treatment, 0) - clicks_control / nullif(users_control, 0) AS abs_lift FROM t"""
