"""The churn table at many cutoffs at once.

Every table is read once. An event, payment or ticket goes to each cutoff whose
window holds it, which for month-ends is one to four of them, and is counted
there. Only the last event before a cutoff can lie further back; it is carried on
from cutoff to cutoff within a customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.plans.churn import NUMERIC_FEATURES
from halyard.session import fresh_path
from halyard.sources.tables import read_table

MONTH_ENDS = tuple(dt.date(2023 + (m + 6) // 12, (m + 6) % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 13))
_KEY = ["customer_id", "cutoff"]


def churn_history_of(subs: DataFrame, usage: DataFrame, payments: DataFrame, tickets: DataFrame,
                     cutoffs: Sequence[dt.date] = MONTH_ENDS, horizon: int = 30) -> DataFrame:
    """One row per cutoff and subscription, with the features and the label of
    :func:`halyard.plans.churn.churn_dataset_of` at that cutoff."""
    dates = F.array(*[F.lit(c) for c in sorted(set(cutoffs))])

    def at(day: str, first: int, last: int) -> Column:
        """The cutoffs from ``first`` to ``last`` days after ``day``."""
        return F.explode(F.filter(dates, lambda c: F.datediff(c, F.col(day)).between(first, last))).alias("cutoff")

    daily = (usage.where(F.col("timestamp") < F.lit(max(cutoffs) + dt.timedelta(days=1)).cast("timestamp_ntz"))
             .dropDuplicates(["event_id"]).groupBy("customer_id", F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("events")))
    # a slope does not depend on where the ranks of the active days begin
    daily = daily.withColumn("nth", F.row_number().over(Window.partitionBy("customer_id").orderBy("day")).cast("double"))
    next_one = F.element_at(F.filter(dates, lambda c: c >= F.col("day")), 1)
    holding = F.filter(dates, lambda c: (c == next_one) | F.datediff(c, F.col("day")).between(0, 30))
    age = F.datediff("cutoff", "day")
    recent = F.when(age <= 30, F.col("events"))
    used = daily.withColumn("cutoff", F.explode(holding)).groupBy(_KEY).agg(
        F.sum(F.when(age <= 7, F.col("events"))).alias("events_7d"), F.sum(recent).alias("events_30d"),
        F.when(F.count(recent) >= 4, F.regr_slope(recent.cast("double"), "nth")).alias("usage_trend_30d"),
        F.max("day").alias("last_day"))
    paid = payments.select("customer_id", "status", at("payment_date", 0, 90)).groupBy(_KEY).agg(
        F.count_if(F.col("status") == "late").alias("late_payments_90d"),
        F.count_if(F.col("status") == "failed").alias("failed_payments_90d"))
    asked = tickets.select("customer_id", "sentiment", at("created_at", 0, 90)).groupBy(_KEY).agg(
        F.count("sentiment").alias("tickets_90d"), F.avg("sentiment").alias("avg_sentiment_90d"))
    left = subs.select("customer_id", at("churn_date", -horizon, -1)).distinct().withColumn("churn_30d", F.lit(1))

    customers = (subs.select("customer_id").distinct().select("customer_id", F.explode(dates).alias("cutoff"))
                 .join(used, _KEY, "left").join(paid, _KEY, "left").join(asked, _KEY, "left").join(left, _KEY, "left"))
    last_day = F.max("last_day").over(Window.partitionBy("customer_id").orderBy("cutoff"))  # one row per cutoff
    customers = customers.withColumn("days_since_last_event", F.datediff("cutoff", last_day))
    types = {"tenure_days": "int", "usage_trend_30d": "double", "days_since_last_event": "int", "avg_sentiment_90d": "double",
             "churn_30d": "int"}
    return (subs.join(customers, "customer_id").withColumn("tenure_days", F.datediff("cutoff", "start_date"))
            .select("cutoff", "subscription_id", "customer_id", "plan_type", "billing_cycle", "start_date",
                    *[F.coalesce(c, F.lit(0)).cast(types.get(c, "long")).alias(c) for c in [*NUMERIC_FEATURES, "churn_30d"]],
                    (F.col("start_date") <= F.col("cutoff")).alias("eligible")))


def churn_history_build(spark: SparkSession, data_dir: str, cutoffs: Sequence[dt.date] = MONTH_ENDS) -> DataFrame:
    """Write the history as one folder per cutoff and return it read back."""
    path = fresh_path(spark, "churn_history")
    tables = [read_table(spark, data_dir, t) for t in ("subscriptions", "usage_log", "payments", "support_tickets")]
    history = churn_history_of(*tables, cutoffs=cutoffs)
    history.write.partitionBy("cutoff").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(history.columns)
