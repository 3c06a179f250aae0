"""Log quality reports: per-file profiles, parse failures, repeats and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import product_match
from loglens.operators.parsing import invalid_reason, parse_access_log, valid_requests
from loglens.operators.quality import prior_max_in_file, repeated_adjacent_lines as repeated_lines
from loglens.operators.traffic import interval_seconds
from loglens.plans._sql import LINES, PARSED, utc
from loglens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, valid lines, product-request lines and the event-time range."""
    parsed = parse_access_log(_lines(spark, data_dir)).withColumn("_product", product_match("value"))
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if("is_valid").alias("valid_count"),
        F.count("_product").alias("product_request_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


FILE_SUMMARY_SQL = f"""WITH {PARSED}
SELECT file_path, count(*) AS line_count, count(ts) AS valid_count,
       count(*) FILTER (WHERE regexp_matches(value, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)')) AS product_request_count,
       {utc('min(ts)')} AS first_ts, {utc('max(ts)')} AS last_ts
FROM parsed GROUP BY 1"""


def invalid_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail parsing, per file and reason ('empty', 'bad_time', 'no_match')."""
    parsed = parse_access_log(_lines(spark, data_dir), keep_match=True)
    reasons = parsed.select("file_path", invalid_reason().alias("reason"))
    return (
        reasons.groupBy("file_path", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .where(F.col("reason").isNotNull())
    )


INVALID_LINE_REASONS_SQL = f"""WITH {PARSED}
SELECT file_path, CASE WHEN value = '' THEN 'empty' WHEN matched THEN 'bad_time' ELSE 'no_match' END AS reason,
       count(*) AS line_count
FROM parsed WHERE ts IS NULL GROUP BY 1, 2"""


def repeated_adjacent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written twice in a row: same non-empty text as the previous line of the file."""
    return repeated_lines(_lines(spark, data_dir)).select("file_path", "line_no", "value")


REPEATED_ADJACENT_LINES_SQL = f"""WITH {LINES}
SELECT c.file_path, c.line_no, c.value FROM lines c
WHERE c.value <> '' AND EXISTS (SELECT 1 FROM lines p WHERE p.file_path = c.file_path AND p.line_no = c.line_no - 1 AND p.value = c.value)"""


def late_lines(spark: SparkSession, data_dir: str, lateness: str = "1 minute") -> DataFrame:
    """Valid lines whose time trails the latest earlier line of the same file by more than ``lateness``."""
    limit = interval_seconds(lateness)
    valid = valid_requests(_lines(spark, data_dir)).select("file_path", "line_no", "ts")
    with_prior = prior_max_in_file(valid)
    lag_us = F.unix_micros("prior_max") - F.unix_micros("ts")
    return with_prior.where(lag_us > F.lit(limit * 1_000_000)).select(
        "file_path", "line_no", "ts", F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")
    )


LATE_LINES_SQL = f"""WITH {PARSED},
p AS (SELECT file_path, line_no, ts,
             max(ts) OVER (PARTITION BY file_path ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM valid)
SELECT file_path, line_no, {utc('ts')} AS ts, CAST(floor((epoch_us(prior_max) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM p WHERE prior_max - ts > INTERVAL 1 MINUTE"""
