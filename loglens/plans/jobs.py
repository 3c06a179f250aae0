"""Batch jobs with side effects: stored reports, alert stores, typed tables and the publisher.

Each job writes through Spark's data source API and returns what it stored,
read back.  Targets default to a new folder of this run under the session's
shared checkpoint folder; pass a path (or another format and its options) to
write elsewhere.  Failures raise.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.columns import product_category, product_id, product_match, utc_date
from loglens.functions.patterns import LOG_TOPIC
from loglens.operators.alerts import (
    alert_summary,
    explode_rule_counts,
    load_rules,
    utc as in_utc,
    threshold_alerts,
    with_detection_time,
)
from loglens.operators.batching import assign_batches, batch_counts, with_http11_status
from loglens.operators.parsing import format_access_log, parse_access_log, valid_requests
from loglens.operators.products import PRODUCT_KEY, product_report, product_requests, top_products
from loglens.plans._sql import PARSED, PRODUCTS, utc
from loglens.sources.schemas import ALERT_COLUMNS, ALERT_HISTORY, PARSED_LOG, TOP_PRODUCTS_REPORT
from loglens.sources.sinks import append_alerts, kafka_payload, overwrite_partitions, publish_log_lines, read_results, read_store, replace_days, replace_store, write_snapshot
from loglens.sources.files import read_log_lines
from loglens.sources.tables import read_table, table_path
from loglens.sources.workspace import run_dir

log = logging.getLogger("loglens.jobs")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _log_lines(spark: SparkSession, data_dir: str, log_path: str | None) -> DataFrame:
    """The log table of ``data_dir``, or raw text log files under ``log_path`` when given."""
    return read_log_lines(spark, log_path) if log_path else read_table(spark, data_dir, "log_lines")


def run_top_products(
    lines: DataFrame,
    target: str,
    data_source: str,
    k: int = 10,
    as_of: dt.datetime | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> dict[str, int]:
    """Rank the ``k`` most requested products of ``lines`` and replace the report at ``target``.

    ``lines`` has a ``value`` column, e.g. from ``read_log_lines`` (raw files,
    blank lines included) or the log table.  All lines and product-request
    lines are counted in the same pass as the ranking, through an
    observation, and returned.  An empty ranking still replaces the report.
    """
    m = product_match("value")
    keyed = lines.select(product_id(m).alias("product_id"), product_category(m).alias("product_category"))
    seen = Observation("top_products_input")
    observed = keyed.observe(
        seen, F.count(F.lit(1)).alias("line_count"), F.count("product_id").alias("product_request_count")
    )
    counts = (
        observed.where(F.col("product_id").isNotNull())
        .groupBy(*PRODUCT_KEY)
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    report = product_report(top_products(counts, k), data_source, as_of or _utc_now())
    replace_store(report, target, fmt, options)
    metrics = {k_: int(v) for k_, v in seen.get.items()}
    log.info("top products: %s lines, %s product requests", metrics["line_count"], metrics["product_request_count"])
    return metrics


def top_products_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    as_of: dt.datetime | None = None,
    data_source: str | None = None,
    target: str | None = None,
    log_path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rank the ten most requested products of the log and replace the stored top-products report.

    Reads the log table of ``data_dir``, or, with ``log_path``, raw text log
    files (blank lines included).  The report goes to any store that Spark can
    write: ``fmt`` and ``options`` are those of its connector.
    """
    target = target or run_dir(spark, "top-products")
    lines = _log_lines(spark, data_dir, log_path)
    source = data_source or log_path or table_path(data_dir, "log_lines")
    run_top_products(lines, target, source, k, as_of, fmt, options)
    return read_store(spark, target, TOP_PRODUCTS_REPORT, fmt, options)


# Reference result with ``as_of`` pinned to 2024-03-07 and the label 'log_lines'.
TOP_PRODUCTS_JOB_SQL = f"""WITH {PRODUCTS},
counts AS (SELECT product_id, product_category, count(*) AS request_count FROM products GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, product_id, product_category) AS INTEGER) AS rank,
       product_id, product_category, request_count, '2024-03-07' AS analysis_date, 'log_lines' AS data_source
FROM counts ORDER BY request_count DESC, product_id, product_category LIMIT 10"""


def run_batch_error_alerts(
    lines: DataFrame,
    rules: list,
    target: str,
    data_source: str,
    size: int = 10,
    as_of: dt.datetime | None = None,
    reset: bool = False,
    report_target: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> dict[str, object]:
    """Cut ``lines`` into batches of ``size`` in file order, alert per batch, append to the store.

    ``lines`` needs ``file_path``, ``line_no`` and ``value``.  The batch report
    replaces what is at ``report_target`` (by default a new folder of this
    run; ``read_batch_report`` reads it), and the alerts are taken from it.
    With ``reset`` the store is cleared before the new alerts are written.
    Returns the numbers of batches and of those holding a watched error, and
    the store's totals.
    """
    spark = lines.sparkSession
    report_target = report_target or run_dir(spark, "batch-report")
    as_of = in_utc(as_of or _utc_now())
    batched = assign_batches(with_http11_status(lines).select("file_path", "line_no", "status"), size)
    per_batch = batch_counts(batched, rules)
    write_snapshot(per_batch, report_target)
    stored = read_results(spark, report_target, per_batch.schema)
    stamped = with_detection_time(explode_rule_counts(stored, rules, ["batch_number"]), as_of)
    alerts = threshold_alerts(stamped, as_of, F.col("batch_number"))
    append_alerts(alerts.withColumn("data_source", F.lit(data_source)), target, fmt, options, reset)

    report = stored.agg(F.count(F.lit(1)).alias("batches"), F.count_if("has_errors").alias("batches_with_errors")).first()
    totals = alert_summary(read_results(spark, target, ALERT_HISTORY, fmt, options)).first()
    summary = {
        "batches": int(report["batches"]),
        "batches_with_errors": int(report["batches_with_errors"]),
        "total_alerts": int(totals["total_alerts"]),
        "critical_alerts": int(totals["critical_alerts"]),
        "warning_alerts": int(totals["warning_alerts"]),
    }
    log.info("batch alerts: %s", summary)
    return summary


def read_batch_report(spark: SparkSession, report_target: str) -> DataFrame:
    """The report of ``run_batch_error_alerts``: each batch's line count and whether it held a watched error."""
    return spark.read.schema("batch_number bigint, line_count bigint, has_errors boolean").parquet(report_target)


def batch_error_alerts_job(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    as_of: dt.datetime | None = None,
    reset: bool = False,
    target: str | None = None,
    data_source: str | None = None,
    log_path: str | None = None,
    report_target: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The line-count detector: alerts per batch of ``size`` lines, appended to the alert store.

    Reads the log table of ``data_dir``, or, with ``log_path``, raw text log
    files numbered line by line in file order.  Stores a report of all batches
    at ``report_target``.  ``fmt`` and ``options`` are those of the alert store's
    connector.  Returns this run's alerts as stored.
    """
    as_of = in_utc(as_of or _utc_now())
    # Many stores keep milliseconds only, and this run's alerts are found by their time.
    as_of = as_of.replace(microsecond=as_of.microsecond // 1000 * 1000)
    target = target or run_dir(spark, "alert-store")
    source = data_source or log_path or table_path(data_dir, "log_lines")
    rules = load_rules(read_table(spark, data_dir, "alert_rules"))
    lines = _log_lines(spark, data_dir, log_path)
    run_batch_error_alerts(lines, rules, target, source, size, as_of, reset, report_target, fmt, options)
    stored = read_results(spark, target, ALERT_HISTORY, fmt, options)
    return stored.where((F.col("data_source") == source) & (F.col("detected_at") == F.lit(as_of))).select(*ALERT_COLUMNS)


# Reference result with ``as_of`` pinned to 2024-03-07 00:00:30 UTC and batches of 10 lines.
BATCH_ERROR_ALERTS_JOB_SQL = """WITH numbered AS (
  SELECT value, row_number() OVER (ORDER BY file_path, line_no) AS line_index FROM log_lines
),
batched AS (
  SELECT (line_index - 1) // 10 + 1 AS batch_number,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(value, '\\r$', ''), 'HTTP/1[.]1"\\s+([0-9]{3})', 1), '') AS INTEGER) AS status
  FROM numbered
),
counts AS (SELECT batch_number, status, count(*) AS n FROM batched GROUP BY 1, 2)
SELECT r.alert_type, r.error_code, c.n AS error_count, r.threshold, TIMESTAMP '2024-03-07 00:00:00' AS window_start,
       TIMESTAMP '2024-03-07 00:00:30' AS window_end, TIMESTAMP '2024-03-07 00:00:30' AS detected_at, r.severity,
       c.batch_number
FROM counts c JOIN alert_rules r ON c.status = r.error_code WHERE c.n >= r.threshold"""


def run_parse_logs(lines: DataFrame, target: str) -> dict[str, int]:
    """Parse ``lines`` in one pass into a request table and a quarantine under ``target``.

    One write, partitioned by a routing column: valid rows land in
    ``target/kind=requests``, partitioned by ``event_date`` (UTC date of
    ``ts``), and invalid rows in ``target/kind=quarantine``; each folder reads
    as a table of its own (``read_parsed_requests`` / ``read_quarantine``).
    The counts of valid and invalid lines are observed in the same pass, so
    the log is scanned and parsed once and nothing is cached.
    """
    seen = Observation("parse_report")
    parsed = parse_access_log(lines).observe(
        seen, F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("invalid")
    )
    routed = parsed.select(
        *PARSED_LOG.fieldNames(),
        F.when(F.col("is_valid"), F.lit("requests")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(F.col("is_valid"), utc_date("ts")).alias("event_date"),
    )
    overwrite_partitions(routed, target, ["kind", "event_date"], whole=True)
    report = seen.get
    counts = {"valid_lines": int(report.get("valid", 0)), "invalid_lines": int(report.get("invalid", 0))}
    log.info("parsed logs: %s", counts)
    return counts


def read_parsed_requests(spark: SparkSession, target: str) -> DataFrame:
    """The request table written by ``run_parse_logs`` (valid lines, with ``event_date``)."""
    return spark.read.parquet(f"{target}/kind=requests").select(
        *PARSED_LOG.fieldNames(), F.col("event_date").cast("date").alias("event_date")
    )


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantine written by ``run_parse_logs``: ``file_path``, ``line_no`` and ``value`` of invalid lines."""
    return spark.read.parquet(f"{target}/kind=quarantine").select("file_path", "line_no", "value")


def parse_logs_job(
    spark: SparkSession, data_dir: str, target: str | None = None, log_path: str | None = None
) -> DataFrame:
    """Parse the log into a date-partitioned request table and a quarantine; return every parsed line.

    Reads the log table of ``data_dir``, or raw text log files under ``log_path``, and
    returns what is stored, so that each line is parsed once.
    """
    target = target or run_dir(spark, "parsed-logs")
    run_parse_logs(_log_lines(spark, data_dir, log_path), target)
    stored = spark.read.schema(f"{_ddl(PARSED_LOG)}, kind string, event_date date").parquet(target)
    return stored.select(*PARSED_LOG.fieldNames(), (F.col("kind") == "requests").alias("is_valid"))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


PARSE_LOGS_JOB_SQL = f"""WITH {PARSED}
SELECT file_path, line_no, client_ip, ident, auth_user, {utc('ts')} AS ts, method, url, protocol, status, size_bytes, value,
       ts IS NOT NULL AS is_valid
FROM parsed"""


def backfill_parsed_days(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    target: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Re-parse the log for the days ``start_date`` to ``end_date`` (inclusive, UTC, open if None).

    Only the date partitions in the range are replaced in the request table
    at ``target``; the others stay untouched.  A line counts on the date of
    its own time, wherever it sits in the files.  Returns the rows now stored
    for the range.  Reads the log table of ``data_dir``, or raw text log files
    under ``log_path``.
    """
    target = target or run_dir(spark, "parsed-logs") + "/requests"
    parsed = valid_requests(_log_lines(spark, data_dir, log_path))
    dated = parsed.select(*PARSED_LOG.fieldNames(), utc_date("ts").alias("event_date"))
    in_range = F.lit(True)
    if start_date is not None:
        in_range = in_range & (F.col("event_date") >= F.lit(str(start_date)).cast("date"))
    if end_date is not None:
        in_range = in_range & (F.col("event_date") <= F.lit(str(end_date)).cast("date"))
    stored = replace_days(dated.where(in_range), target, "event_date", in_range).where(in_range)
    return stored.select(*PARSED_LOG.fieldNames())


BACKFILL_PARSED_DAYS_SQL = f"""WITH {PARSED}
SELECT file_path, line_no, client_ip, ident, auth_user, {utc('ts')} AS ts, method, url, protocol, status, size_bytes, value
FROM valid"""


def daily_product_counts_upsert(
    spark: SparkSession, data_dir: str, day: dt.date | str | None = None, target: str | None = None
) -> DataFrame:
    """Maintain product request counts per UTC day; reprocessing a day replaces only that day.

    With ``day`` one date is processed; without, every date in the log is, in
    one job.  Either way each processed date's partition is overwritten, so a
    rerun is idempotent.  Returns the whole table.
    """
    target = target or run_dir(spark, "daily-product-counts")
    requests = product_requests(valid_requests(read_table(spark, data_dir, "log_lines")))
    keyed = requests.select(utc_date("ts").alias("request_date"), *PRODUCT_KEY)
    in_range = F.lit(True) if day is None else F.col("request_date") == F.lit(str(day)).cast("date")
    keyed = keyed.where(in_range)
    counts = keyed.groupBy("request_date", *PRODUCT_KEY).agg(F.count(F.lit(1)).alias("request_count"))
    return replace_days(counts, target, "request_date", in_range).select("request_date", *PRODUCT_KEY, "request_count")


DAILY_PRODUCT_COUNTS_UPSERT_SQL = f"""WITH {PARSED}
SELECT CAST({utc('ts')} AS DATE) AS request_date,
       regexp_extract(value, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', 2) AS product_id,
       regexp_extract(value, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', 1) AS product_category,
       count(*) AS request_count
FROM valid WHERE regexp_matches(value, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)') GROUP BY 1, 2, 3"""


def log_messages(lines: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    """Valid lines re-rendered in Common Log Format (UTC) as keyless UTF-8 topic messages."""
    requests = valid_requests(lines)
    return kafka_payload(format_access_log(requests, "line"), "line", topic)


def publish_log_lines_job(
    spark: SparkSession,
    data_dir: str,
    bootstrap_servers: str | None = None,
    topic: str = LOG_TOPIC,
) -> DataFrame:
    """Render the log's valid requests as topic messages and publish them when a broker is given.

    Publishing acknowledges from all in-sync replicas with 3 retries.
    Returns the messages (``key``, ``value``, ``topic``).
    """
    messages = log_messages(read_table(spark, data_dir, "log_lines"), topic)
    if bootstrap_servers:
        publish_log_lines(messages, bootstrap_servers)
    return messages


LOG_MESSAGES_SQL = f"""WITH {PARSED}
SELECT CAST(NULL AS BLOB) AS key,
       encode(concat_ws(' ', client_ip, coalesce(ident, '-'), coalesce(auth_user, '-'),
                        '[' || strftime({utc('ts')}, '%d/%b/%Y:%H:%M:%S') || ' +0000]',
                        '"' || method || ' ' || url || ' ' || protocol || '"',
                        lpad(CAST(status AS VARCHAR), 3, '0'), coalesce(CAST(size_bytes AS VARCHAR), '-'))) AS value,
       'web-logs' AS topic
FROM valid"""
