"""Declared schemas of the raw domain tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so a changed file
schema fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

from halyard.session import is_folder


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()
TS, DT = TimestampNTZType(), DateType()

CLAIM_METADATA = _schema(("location", S), ("accident_type", S),
                         ("repair_shop", S), ("estimated_cost", D))

SCHEMAS: dict[str, StructType] = {
    "exp_events": _schema(
        ("event_id", S), ("event_type", S), ("timestamp", TS), ("user_id", S),
        ("experiment_id", S), ("variant", S), ("model_version", S),
        ("prediction_score", D), ("latency_ms", D), ("clicked", I)),
    "subscriptions": _schema(
        ("subscription_id", L), ("customer_id", L), ("plan_type", S),
        ("billing_cycle", S), ("start_date", DT), ("status", S), ("churn_date", DT)),
    "usage_log": _schema(
        ("event_id", L), ("customer_id", L), ("event_type", S), ("timestamp", TS)),
    "payments": _schema(
        ("payment_id", L), ("customer_id", L), ("amount", D),
        ("payment_date", DT), ("status", S)),
    "support_tickets": _schema(
        ("ticket_id", L), ("customer_id", L), ("created_at", DT), ("sentiment", D)),
    "vehicles": _schema(
        ("vehicle_id", S), ("registration", S), ("make", S), ("model", S),
        ("year", I), ("estimated_value", L)),
    "policies": _schema(
        ("policy_id", S), ("policyholder_id", S), ("vehicle_id", S),
        ("coverage_type", S), ("start_date", TS), ("status", S), ("premium", L)),
    "claims": _schema(
        ("claim_id", S), ("policy_id", S), ("claim_amount", L), ("claim_type", S),
        ("submitted_at", TS), ("status", S), ("rule_score", I), ("ml_score", I),
        ("fraud_score", I)),
    "claim_events": _schema(
        ("claim_id", S), ("event_type", S), ("timestamp", TS),
        ("metadata", CLAIM_METADATA)),
    "news_corpus": _schema(
        ("article_id", L), ("title", S), ("text", S), ("source", S), ("date", S),
        ("dataset", S), ("label", I)),
    "campaign_days": _schema(
        ("date", DT), ("platform", S), ("campaign", S), ("views", L), ("clicks", L),
        ("conversions", L), ("ad_cost", D)),
    "ticker_prices": _schema(("ticker", S), ("date", DT), ("close", D)),
    "passengers": _schema(
        ("passenger_id", L), ("name", S), ("pclass", I), ("sex", S), ("age", D), ("sibsp", L),
        ("parch", L), ("fare", D), ("cabin", S), ("embarked", S), ("survived", I)),
    "product_specs": _schema(
        ("product_id", L), ("company", S), ("product", S), ("type_name", S), ("screen", S),
        ("cpu", S), ("ram", S), ("memory", S), ("gpu", S), ("op_sys", S), ("weight", S),
        ("price", D)),
    "movies": _schema(("movie_id", L), ("title", S), ("overview", S), ("genres", S),
                      ("keywords", S)),
    "credits": _schema(("movie_id", L), ("cast", S), ("crew", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", ArrayType(FloatType())),
                          ("label", I)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
}

#: The twelve tables that the profiling jobs cover, in a fixed order.
DOMAIN_TABLES = ["exp_events", "subscriptions", "usage_log", "payments",
                 "support_tickets", "vehicles", "policies", "claims",
                 "claim_events", "news_corpus", "campaign_days", "ticker_prices"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern that a stream reads for one raw table: the
    table's own folder, or ``data_dir`` if the table is a single file, as
    streams read folders only."""
    path = table_path(data_dir, name)
    return (path, None) if is_folder(spark, path) else (data_dir, f"{name}.parquet")
