"""Queries and jobs over the alert store (alerts written by earlier runs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import utc_date
from loglens.operators.alerts import (
    alert_summary,
    latest_alerts as order_latest,
    load_rules,
    threshold_alerts,
    window_alerts,
    window_rule_counts,
)
from loglens.operators.parsing import valid_requests
from loglens.operators.store import (
    alert_episodes as episodes_of,
    distinct_alerts,
    merge_window_alerts,
    reconcile_alerts,
    window_alert_rows,
)
from loglens.plans._sql import utc
from loglens.plans.errors import WINDOW_ALERTS
from loglens.sources.schemas import ALERT_HISTORY, ALERT_HISTORY_COLUMNS
from loglens.sources.sinks import current_version, replace_table
from loglens.sources.tables import read_table, table_path
from loglens.sources.workspace import run_dir

# Alert-store label of alerts computed from the web servers' log files.
FILE_SOURCE_LABEL = "files:logs/web-00"

_HISTORY_OUT = ", ".join(
    utc(c) + f" AS {c}" if c in ("window_start", "window_end", "detected_at") else c for c in ALERT_HISTORY_COLUMNS
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = current_version(spark, table_path(data_dir, "alert_history"))
    return spark.read.schema(ALERT_HISTORY).parquet(path)


def stored_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, CRITICAL and WARNING alerts of the store as stored (case-sensitive, repeats counted)."""
    return alert_summary(_history(spark, data_dir))


STORED_ALERT_SUMMARY_SQL = """SELECT count(*) AS total_alerts, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (WHERE severity = 'WARNING') AS warning_alerts FROM alert_history"""


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert, newest first, with its ``position`` in that order."""
    return order_latest(_history(spark, data_dir))


LATEST_ALERTS_SQL = f"""SELECT row_number() OVER (ORDER BY detected_at DESC, window_start DESC, batch_number DESC NULLS LAST, error_code,
                                  alert_type, error_count, threshold, window_end, severity, data_source) AS position,
       alert_type, error_code, error_count, threshold, {utc('window_start')} AS window_start, {utc('window_end')} AS window_end,
       {utc('detected_at')} AS detected_at, severity, batch_number, data_source
FROM alert_history"""


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored alerts per UTC day of ``window_start`` and upper-cased severity."""
    rows = distinct_alerts(_history(spark, data_dir))
    return rows.groupBy(utc_date("window_start").alias("alert_date"), F.upper("severity").alias("severity")).agg(
        F.count(F.lit(1)).alias("alert_count")
    )


ALERTS_BY_DAY_SQL = f"""SELECT CAST({utc('window_start')} AS DATE) AS alert_date, upper(severity) AS severity, count(*) AS alert_count
FROM (SELECT DISTINCT * FROM alert_history) GROUP BY 1, 2"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents: runs of back-to-back window alerts per source and code."""
    return episodes_of(_history(spark, data_dir))


ALERT_EPISODES_SQL = f"""WITH w AS (SELECT DISTINCT * FROM alert_history WHERE batch_number IS NULL),
s AS (SELECT data_source, error_code, window_start, max(window_end) AS window_end, sum(error_count) AS total, max(error_count) AS peak
      FROM w GROUP BY 1, 2, 3),
f AS (SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY data_source, error_code ORDER BY window_start) = window_start THEN 0 ELSE 1 END AS new_ep
      FROM s),
e AS (SELECT *, sum(new_ep) OVER (PARTITION BY data_source, error_code ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS ep FROM f)
SELECT data_source, error_code, {utc('min(window_start)')} AS episode_start, {utc('arg_max(window_end, window_start)')} AS episode_end,
       count(*) AS window_count, CAST(sum(total) AS BIGINT) AS total_errors, max(peak) AS peak_errors
FROM e GROUP BY data_source, error_code, ep"""


def dedupe_alert_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Collapse replayed alerts and store the distinct rows.

    The collapsed rows become the new version of the store at ``target``, which
    may be the one being read.  By default they go to a new folder of this run.
    """
    return replace_table(distinct_alerts(_history(spark, data_dir)), target or run_dir(spark, "alert-store"))


DEDUPE_ALERT_HISTORY_SQL = f"SELECT DISTINCT {_HISTORY_OUT} FROM alert_history"


def _computed_window_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime | None) -> DataFrame:
    requests = valid_requests(read_table(spark, data_dir, "log_lines"))
    rules = load_rules(read_table(spark, data_dir, "alert_rules"))
    return window_alerts(requests, rules, "5 minutes", as_of)


def merge_window_alerts_into_history(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    data_source: str = FILE_SOURCE_LABEL,
    target: str | None = None,
) -> DataFrame:
    """Upsert the log's five-minute window alerts for ``data_source`` into the alert store.

    The merged rows become the new version of the store at ``target`` (by
    default a new folder of this run), which may be the one being read.
    Alerts count as detected at ``as_of``, by default the end of the last
    window with a valid line, so a rerun with the same input changes nothing.
    """
    requests = valid_requests(read_table(spark, data_dir, "log_lines"))
    rules = load_rules(read_table(spark, data_dir, "alert_rules"))
    # Stored, so that finding the last window doesn't parse the log again.
    path = run_dir(spark, "window-counts")
    counts = window_rule_counts(requests, rules, "5 minutes")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    last = counts.agg(F.max(F.unix_micros("window_end"))).first()[0]
    fresh = threshold_alerts(counts, as_of or F.timestamp_micros(F.lit(last).cast("long")))
    merged = merge_window_alerts(_history(spark, data_dir), fresh, data_source)
    return replace_table(merged, target or run_dir(spark, "alert-store"))


# Reference result with ``as_of`` pinned to 2024-03-07 00:00:00 UTC.
MERGE_WINDOW_ALERTS_INTO_HISTORY_SQL = f"""WITH {WINDOW_ALERTS},
fresh AS (SELECT alert_type, error_code, error_count, threshold, window_start, window_end,
                 TIMESTAMP '2024-03-07 00:00:00' AS detected_at, severity, CAST(NULL AS BIGINT) AS batch_number,
                 '{FILE_SOURCE_LABEL}' AS data_source FROM alerts),
old AS (SELECT DISTINCT {_HISTORY_OUT} FROM alert_history)
SELECT * FROM old o
WHERE NOT (o.batch_number IS NULL AND o.data_source = '{FILE_SOURCE_LABEL}'
           AND EXISTS (SELECT 1 FROM fresh f WHERE f.alert_type = o.alert_type AND f.window_start = o.window_start))
UNION ALL SELECT * FROM fresh"""


def reconcile_window_alerts(spark: SparkSession, data_dir: str, data_source: str = FILE_SOURCE_LABEL) -> DataFrame:
    """Stored window alerts of ``data_source`` against alerts recomputed from the log."""
    stored = window_alert_rows(_history(spark, data_dir)).where(F.col("data_source") == F.lit(data_source))
    computed = _computed_window_alerts(spark, data_dir, None)
    return reconcile_alerts(stored, computed)


RECONCILE_WINDOW_ALERTS_SQL = f"""WITH {WINDOW_ALERTS},
s AS (SELECT alert_type, window_start AT TIME ZONE 'UTC' AS window_start, max(error_count) AS stored_count
      FROM (SELECT DISTINCT * FROM alert_history) WHERE batch_number IS NULL AND data_source = '{FILE_SOURCE_LABEL}' GROUP BY 1, 2),
c AS (SELECT alert_type, window_start, max(error_count) AS computed_count FROM alerts GROUP BY 1, 2)
SELECT coalesce(s.alert_type, c.alert_type) AS alert_type, coalesce(s.window_start, c.window_start) AS window_start,
       stored_count, computed_count,
       CASE WHEN stored_count IS NULL THEN 'missing' WHEN computed_count IS NULL THEN 'extra'
            WHEN stored_count <> computed_count THEN 'changed' ELSE 'same' END AS status
FROM s FULL OUTER JOIN c ON s.alert_type = c.alert_type AND s.window_start = c.window_start"""
