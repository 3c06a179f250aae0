"""Error detection in batch: watched-error lines, window counts, alerts and count batches.

Watched codes and thresholds come from the rule table.  Window queries use the
line's own event time (any protocol); count-batch queries use the detector's
reading of the status (after ``HTTP/1.1"``) and the file order of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.alerts import load_rules, one_rule_per_code, window_alerts, window_rule_counts
from loglens.operators.batching import (
    assign_batches as number_batches,
    batch_summary as summarise_batches,
    error_counts_by_batch as count_batch_errors,
    error_requests,
    with_http11_status,
)
from loglens.operators.incidents import spike_impact, threshold_tradeoff
from loglens.operators.parsing import valid_requests
from loglens.operators.timeseries import ewma_by_code, window_grid_counts
from loglens.plans._sql import LINES, PARSED, window_start
from loglens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _rules(spark: SparkSession, data_dir: str):
    return load_rules(read_table(spark, data_dir, "alert_rules"))


def error_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line whose detector-read status is a watched code."""
    codes = [r.error_code for r in _rules(spark, data_dir)]
    return error_requests(_lines(spark, data_dir), codes).select("file_path", "line_no", "status")


ERROR_REQUEST_LINES_SQL = f"""WITH {LINES},
s AS (SELECT file_path, line_no, TRY_CAST(NULLIF(regexp_extract(value, 'HTTP/1[.]1"\\s+([0-9]{{3}})', 1), '') AS INTEGER) AS status FROM lines)
SELECT file_path, line_no, status FROM s WHERE status IN (SELECT error_code FROM alert_rules)"""


def error_counts_by_window(spark: SparkSession, data_dir: str, duration: str = "5 minutes") -> DataFrame:
    """Watched errors per event-time window and code; no row for a zero."""
    requests = valid_requests(_lines(spark, data_dir))
    counts = window_rule_counts(requests, one_rule_per_code(_rules(spark, data_dir)), duration)
    return counts.where(F.col("error_count") > 0).select("window_start", "window_end", "error_code", "error_count")


ERROR_COUNTS_BY_WINDOW_SQL = f"""WITH {PARSED}
SELECT {window_start('ts', 300)} AS window_start, {window_start('ts', 300)} + INTERVAL 5 MINUTE AS window_end,
       status AS error_code, count(*) AS error_count
FROM valid WHERE status IN (SELECT error_code FROM alert_rules) GROUP BY 1, 2, 3"""


def window_error_alerts(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, duration: str = "5 minutes"
) -> DataFrame:
    """Threshold alerts for every event-time window of the log, the last one included."""
    requests = valid_requests(_lines(spark, data_dir))
    return window_alerts(requests, _rules(spark, data_dir), duration, as_of)


WINDOW_ALERTS = f"""{PARSED},
counts AS (
  SELECT {window_start('ts', 300)} AS window_start, status, count(*) AS n FROM valid GROUP BY 1, 2
),
alerts AS (
  SELECT r.alert_type, r.error_code, c.n AS error_count, r.threshold, c.window_start,
         c.window_start + INTERVAL 5 MINUTE AS window_end, r.severity
  FROM counts c JOIN alert_rules r ON c.status = r.error_code WHERE c.n >= r.threshold
)"""

# Reference result with ``as_of`` pinned to 2024-03-07 00:00:00 UTC.
WINDOW_ERROR_ALERTS_SQL = f"""WITH {WINDOW_ALERTS}
SELECT alert_type, error_code, error_count, threshold, window_start, window_end,
       TIMESTAMP '2024-03-07 00:00:00' AS detected_at, severity, CAST(NULL AS BIGINT) AS batch_number
FROM alerts"""


def window_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, critical and warning window alerts of the whole log; one row."""
    requests = valid_requests(_lines(spark, data_dir))
    counts = window_rule_counts(requests, _rules(spark, data_dir), "5 minutes")
    alerts = counts.where(F.col("error_count") >= F.col("threshold"))
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_alerts"),
        F.count_if(F.col("severity") == "WARNING").alias("warning_alerts"),
    )


WINDOW_ALERT_SUMMARY_SQL = f"""WITH {WINDOW_ALERTS}
SELECT count(*) AS total_alerts, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (WHERE severity = 'WARNING') AS warning_alerts FROM alerts"""


def error_ewma_baseline(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Per five-minute window and watched code: the count and its exponentially smoothed baseline.

    Windows run from the first to the last window with a valid line, empty
    ones counting 0.  ``baseline`` starts at the first count and then moves
    ``alpha`` of the way to each new count; ``prior_baseline`` is the value
    before the window.
    """
    requests = valid_requests(_lines(spark, data_dir))
    grid = window_grid_counts(requests, _rules(spark, data_dir), 300)
    return ewma_by_code(grid, alpha)


ERROR_EWMA_BASELINE_SQL = f"""WITH RECURSIVE {PARSED},
w AS (SELECT {window_start('ts', 300)} AS ws, status FROM valid),
span AS (SELECT min(ws) AS lo, max(ws) AS hi FROM w),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS window_start FROM span WHERE lo IS NOT NULL),
per AS (SELECT ws, status, count(*) AS n FROM w GROUP BY 1, 2),
c AS (
  SELECT g.window_start, r.error_code, coalesce(p.n, 0) AS n,
         row_number() OVER (PARTITION BY r.error_code ORDER BY g.window_start) AS t
  FROM grid g JOIN alert_rules r ON true LEFT JOIN per p ON p.ws = g.window_start AND p.status = r.error_code
),
e AS (
  SELECT error_code, t, window_start, n AS error_count, CAST(NULL AS DOUBLE) AS prior_baseline, CAST(n AS DOUBLE) AS baseline
  FROM c WHERE t = 1
  UNION ALL
  SELECT c.error_code, c.t, c.window_start, c.n, e.baseline, 0.3 * c.n + 0.7 * e.baseline
  FROM e JOIN c ON c.error_code = e.error_code AND c.t = e.t + 1
)
SELECT window_start, error_code, error_count, prior_baseline, baseline FROM e"""


def assign_batches(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Every line in file order with its position and tumbling batch number."""
    batched = number_batches(_lines(spark, data_dir).select("file_path", "line_no"), size)
    return batched.select("file_path", "line_no", "line_index", "batch_number")


BATCHES = """numbered AS (
  SELECT file_path, line_no, value, row_number() OVER (ORDER BY file_path, line_no) AS line_index FROM log_lines
),
batched AS (
  SELECT *, (line_index - 1) // {size} + 1 AS batch_number,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(value, '\\r$', ''), 'HTTP/1[.]1"\\s+([0-9]{{3}})', 1), '') AS INTEGER) AS status
  FROM numbered
)"""

ASSIGN_BATCHES_SQL = "WITH " + BATCHES.format(size=10) + "\nSELECT file_path, line_no, line_index, batch_number FROM batched"


def _batched(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    lines = with_http11_status(_lines(spark, data_dir)).select("file_path", "line_no", "status")
    return number_batches(lines, size)


def error_counts_by_batch(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Watched errors per tumbling batch of lines and code; no row for a zero."""
    return count_batch_errors(_batched(spark, data_dir, size), _rules(spark, data_dir))


ERROR_COUNTS_BY_BATCH_SQL = (
    "WITH "
    + BATCHES.format(size=10)
    + """
SELECT batch_number, status AS error_code, count(*) AS error_count FROM batched
WHERE status IN (SELECT error_code FROM alert_rules) GROUP BY 1, 2"""
)


def batch_summary(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Every batch with its line count and whether it held a watched error."""
    return summarise_batches(_batched(spark, data_dir, size), _rules(spark, data_dir))


BATCH_SUMMARY_SQL = (
    "WITH "
    + BATCHES.format(size=10)
    + """
SELECT batch_number, count(*) AS line_count,
       coalesce(bool_or(status IN (SELECT error_code FROM alert_rules)), false) AS has_errors
FROM batched GROUP BY 1"""
)


def window_alert_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every five-minute window alert, how the errors spread over the web servers.

    The server is the log folder a file sits in (``logs/<server>/<day>/...``).
    Many servers with errors point to a shop-wide incident, one server with
    most of them to a bad host.  Errors are counted per (window, code,
    server) first, a small table, and the alert windows then summarised;
    ``top_server`` has the most errors (ties to the smaller name).  A code with
    several rules alerts from the lowest threshold on.
    """
    rules = one_rule_per_code(_rules(spark, data_dir))
    codes = [r.error_code for r in rules]
    thresholds = F.create_map(*[x for r in rules for x in (F.lit(r.error_code), F.lit(r.threshold))])
    server = F.regexp_extract("file_path", r"([^/]+)/[^/]+/[^/]+$", 1)
    per_server = (
        valid_requests(_lines(spark, data_dir))
        .where(F.col("status").isin(codes))
        .groupBy(F.window("ts", "5 minutes").start.alias("window_start"), F.col("status").alias("error_code"), server.alias("server"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_window = per_server.groupBy("window_start", "error_code").agg(
        F.sum("n").cast("long").alias("error_count"),
        F.count(F.lit(1)).alias("servers_with_errors"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("server"))).alias("_top"),
    )
    alerts = per_window.where(F.col("error_count") >= thresholds[F.col("error_code")])
    return alerts.select(
        "window_start",
        F.col("error_code").cast("int").alias("error_code"),
        "error_count",
        "servers_with_errors",
        F.col("_top.server").alias("top_server"),
        (-F.col("_top.neg_n") / F.col("error_count")).alias("top_server_share"),
    )


WINDOW_ALERT_SERVERS_SQL = f"""WITH {PARSED},
per_server AS (
  SELECT {window_start('ts', 300)} AS window_start, status AS error_code,
         regexp_extract(file_path, '([^/]+)/[^/]+/[^/]+$', 1) AS server, count(*) AS n
  FROM valid WHERE status IN (SELECT error_code FROM alert_rules) GROUP BY 1, 2, 3
),
per_window AS (
  SELECT window_start, error_code, CAST(sum(n) AS BIGINT) AS error_count, count(*) AS servers_with_errors,
         arg_min(server, (-n, server)) AS top_server, max(n) AS top_n
  FROM per_server GROUP BY 1, 2
)
SELECT w.window_start, w.error_code, w.error_count, w.servers_with_errors, w.top_server, w.top_n / w.error_count AS top_server_share
FROM per_window w JOIN alert_rules r ON r.error_code = w.error_code WHERE w.error_count >= r.threshold"""


def error_spike_impact(spark: SparkSession, data_dir: str, duration: str = "5 minutes") -> DataFrame:
    """How many clients each error spike hit, and how many of them never came back."""
    return spike_impact(valid_requests(_lines(spark, data_dir)), _rules(spark, data_dir), duration)


ERROR_SPIKE_IMPACT_SQL = f"""WITH {PARSED},
hot AS (
  SELECT error_code, {window_start('ts', 300)} AS w FROM valid JOIN alert_rules ON status = error_code
  GROUP BY error_code, threshold, w HAVING count(*) >= threshold
),
runs AS (SELECT *, w - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY error_code ORDER BY w) AS run FROM hot),
spikes AS (SELECT error_code, min(w) AS incident_start, max(w) + INTERVAL 5 MINUTE AS incident_end FROM runs GROUP BY error_code, run),
visits AS (SELECT client_ip, status, ts AT TIME ZONE 'UTC' AS seen_at, max(ts AT TIME ZONE 'UTC') OVER (PARTITION BY client_ip) AS last_at FROM valid)
SELECT error_code, incident_start, incident_end, count(*) AS error_count, count(DISTINCT client_ip) AS client_count,
       count(DISTINCT client_ip) FILTER (WHERE last_at < incident_end) AS lost_client_count
FROM spikes JOIN visits ON status = error_code AND seen_at >= incident_start AND seen_at < incident_end GROUP BY ALL"""


def alert_threshold_tradeoff(spark: SparkSession, data_dir: str, duration: str = "5 minutes") -> DataFrame:
    """For every possible alert threshold, the alerts that the log would have raised and the errors they cover."""
    return threshold_tradeoff(error_counts_by_window(spark, data_dir, duration))


ALERT_THRESHOLD_TRADEOFF_SQL = f"""WITH counts AS ({ERROR_COUNTS_BY_WINDOW_SQL}),
thresholds AS (SELECT DISTINCT error_code, error_count AS threshold FROM counts)
SELECT error_code, threshold, count(*) FILTER (WHERE error_count >= threshold) AS alert_count,
       sum(error_count) FILTER (WHERE error_count >= threshold) / sum(error_count) AS error_share
FROM thresholds JOIN counts USING (error_code) GROUP BY ALL"""
