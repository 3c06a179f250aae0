"""Checks of the web-logs topic as landed: partitions, retries, bad payloads, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import is_utf8, seconds_between
from loglens.operators.parsing import valid_requests
from loglens.plans._sql import utc
from loglens.sources.tables import read_table
from loglens.sources.topic import with_topic_line


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, time range and NULL payloads."""
    agg = _records(spark, data_dir).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    return agg.select(
        "topic",
        "partition",
        "record_count",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
        "min_timestamp",
        "max_timestamp",
        "null_values",
    )


TOPIC_PARTITION_SUMMARY_SQL = f"""SELECT topic, "partition", count(*) AS record_count, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       {utc('min("timestamp")')} AS min_timestamp, {utc('max("timestamp")')} AS max_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_records GROUP BY 1, 2"""


def topic_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads appended more than once (exact bytes), with their copies and time span."""
    agg = (
        _records(spark, data_dir)
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )
    span = F.floor((F.unix_micros("last_timestamp") - F.unix_micros("first_timestamp")) / F.lit(1000)).cast("long")
    return agg.select("value", "copies", "first_timestamp", "last_timestamp", span.alias("span_ms"))


TOPIC_RETRY_DUPLICATES_SQL = f"""SELECT value, count(*) AS copies, {utc('min("timestamp")')} AS first_timestamp, {utc('max("timestamp")')} AS last_timestamp,
       CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000) AS BIGINT) AS span_ms
FROM topic_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""


def undecodable_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload is NULL or not well-formed UTF-8."""
    reason = F.when(F.col("value").isNull(), F.lit("null")).when(~is_utf8("value"), F.lit("bad_utf8"))
    return (
        _records(spark, data_dir)
        .select("partition", "offset", reason.alias("reason"), F.octet_length("value").alias("byte_length"))
        .where(F.col("reason").isNotNull())
    )


def topic_event_lag(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per partition: how far each valid record's event time trails its topic timestamp.

    ``lag_s`` is topic timestamp minus event time in seconds.  Count, late
    count (over 60 s) and maximum are exact; the median and 99th percentile
    come from a bounded quantile summary per partition.
    """
    lines = with_topic_line(_records(spark, data_dir))
    parsed = valid_requests(lines.select("partition", "timestamp", "line"), value="line")
    lag = parsed.select("partition", seconds_between(F.col("timestamp"), F.col("ts")).alias("lag_s"))
    agg = lag.groupBy("partition").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("lag_s") > 60).alias("late_count"),
        F.max("lag_s").alias("max_lag_s"),
        F.percentile_approx("lag_s", [0.5, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "partition", "record_count", "late_count", "max_lag_s", F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p99_lag_s")
    )


UNDECODABLE_TOPIC_RECORDS_SQL = """SELECT "partition", "offset", CASE WHEN value IS NULL THEN 'null' ELSE 'bad_utf8' END AS reason,
       CAST(octet_length(value) AS INTEGER) AS byte_length
FROM topic_records WHERE value IS NULL OR try(decode(value)) IS NULL"""
