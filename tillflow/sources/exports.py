"""Read a directory of exported tables, each stored as ``<name>.parquet``, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import configure

AUDIT_COLUMNS = "created_at timestamp, updated_at timestamp"

LOG_SCHEMA = f"""event_id string, ingestion_date date, topic_name string, event_timestamp timestamp,
    payload string, schema_version string, source_service string, ingestion_ts timestamp, {AUDIT_COLUMNS}"""
MESSAGE_SCHEMA = """msg_offset bigint, topic string, partition_no int, msg_key binary, msg_value binary,
    arrival_ts timestamp"""
DEAD_LETTER_SCHEMA = """event_id string, event_timestamp timestamp, source_topic string, failure_reason string,
    payload string"""
USER_DIMENSION_SCHEMA = f"""user_id string, user_sk bigint, email string, full_name string, city string,
    country string, signup_ts timestamp, is_active boolean, {AUDIT_COLUMNS}"""
PRODUCT_DIMENSION_SCHEMA = f"""product_id string, product_sk bigint, sku string, product_name string,
    category string, unit_price decimal(12,2), is_active boolean, {AUDIT_COLUMNS}"""
METRIC_SCHEMA = """metric_id bigint, metric_name string, metric_value decimal(18,2), metric_timestamp timestamp,
    created_at timestamp"""
FRAUD_REVIEW_SCHEMA = (
    "review_id bigint, payment_id string, is_fraud boolean, reviewed_ts timestamp"
)

EXPORT_SCHEMAS = {
    "events_raw": LOG_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "dead_letters": DEAD_LETTER_SCHEMA,
    "stored_users": USER_DIMENSION_SCHEMA,
    "stored_products": PRODUCT_DIMENSION_SCHEMA,
    "stored_metrics": METRIC_SCHEMA,
    "payment_reviews": FRAUD_REVIEW_SCHEMA,
}


def get_export_path(data_dir: str, table_name: str) -> str:
    """Return the path of an exported table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_export(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table. The explicit schema avoids schema inference from Parquet footers."""
    return (
        configure(spark)
        .read.schema(EXPORT_SCHEMAS[table_name])
        .parquet(get_export_path(data_dir, table_name))
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported raw log, which has one row per event ID and ingestion date."""
    return read_export(spark, data_dir, "events_raw")
