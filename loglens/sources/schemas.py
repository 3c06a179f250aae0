"""Explicit schemas for every table the package reads or writes.

Reading with a fixed schema means no inference pass and a stable result type
whatever the files hold.
"""

from pyspark.sql import types as T

LOG_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# The record layout of Spark's Kafka source.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CATALOG_PRODUCTS = T.StructType(
    [
        T.StructField("sku", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("url_path", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
    ]
)

ALERT_RULES = T.StructType(
    [
        T.StructField("error_code", T.IntegerType()),
        T.StructField("threshold", T.IntegerType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("severity", T.StringType()),
    ]
)

# One raised alert, as the detectors write it.
ALERTS = T.StructType(
    [
        T.StructField("alert_type", T.StringType()),
        T.StructField("error_code", T.IntegerType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("threshold", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("severity", T.StringType()),
        T.StructField("batch_number", T.LongType()),
    ]
)

# The alert store: alerts plus the input they came from.
ALERT_HISTORY = T.StructType(list(ALERTS.fields) + [T.StructField("data_source", T.StringType())])

PARSED_LOG = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("ident", T.StringType()),
        T.StructField("auth_user", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

TOP_PRODUCTS_REPORT = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("analysis_date", T.StringType()),
        T.StructField("data_source", T.StringType()),
    ]
)

ALERT_COLUMNS = [f.name for f in ALERTS.fields]
ALERT_HISTORY_COLUMNS = [f.name for f in ALERT_HISTORY.fields]

TABLE_SCHEMAS = {
    "log_lines": LOG_LINES,
    "topic_records": TOPIC_RECORDS,
    "catalog_products": CATALOG_PRODUCTS,
    "alert_rules": ALERT_RULES,
    "alert_history": ALERT_HISTORY,
}
