"""Reading the analysed tables.

Each table is a Parquet dataset read with a declared schema, so no job pays
for schema inference and a drifting file fails loudly instead of silently
changing types.  Column pruning and filter pushdown reach the scan because
every operator selects only what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from tabsight.session import table_path

SUBSCRIBERS = StructType([
    StructField("sub_id", StringType()),
    StructField("signup_date", StringType()),
    StructField("plan_type", StringType()),
    StructField("tenure_days", LongType()),
    StructField("usage_score_30d", DoubleType()),
    StructField("support_tickets", LongType()),
    StructField("login_frequency", LongType()),
    StructField("revenue_monthly", DoubleType()),
    StructField("discount_pct", StringType()),
    StructField("auto_renew", StringType()),
    StructField("country", StringType()),
    StructField("notes", StringType()),
    StructField("churn_flag", LongType()),
])

USAGE_LOG = StructType([
    StructField("event_id", LongType()),
    StructField("sub_id", StringType()),
    StructField("event_ts", TimestampNTZType()),
    StructField("received_ts", TimestampNTZType()),
    StructField("feature", StringType()),
    StructField("minutes", DoubleType()),
    StructField("device", StringType()),
    StructField("outcome", StringType()),
])

STOREFRONT_SESSIONS = StructType([
    StructField("session_id", LongType()),
    StructField("visitor_ref", StringType()),
    StructField("started_at", TimestampNTZType()),
    StructField("channel", StringType()),
    StructField("device", StringType()),
    StructField("pages_viewed", IntegerType()),
    StructField("minutes_on_site", DoubleType()),
    StructField("cart_items", IntegerType()),
    StructField("discount_shown", StringType()),
    StructField("coupon_code", StringType()),
    StructField("basket_value", DoubleType()),
    StructField("converted", LongType()),
])

UPLOAD_LINES = StructType([
    StructField("upload_id", LongType()),
    StructField("file_name", StringType()),
    StructField("uploaded_at", TimestampNTZType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

SCENARIOS = StructType([
    StructField("scenario_id", LongType()),
    StructField("label", StringType()),
    StructField("changes", ArrayType(StructType([
        StructField("feature", StringType()),
        StructField("delta_pct", DoubleType()),
    ]))),
])

SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "usage_log": USAGE_LOG,
    "storefront_sessions": STOREFRONT_SESSIONS,
    "upload_lines": UPLOAD_LINES,
    "scenarios": SCENARIOS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def trimmed_names(df: DataFrame) -> DataFrame:
    """Trim white space around column names once, on entry; two names that trim alike are an error."""
    names = [c.strip() for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after trimming: {dupes}")
    return df.toDF(*names)
