"""Error alerting: watched-error counts, threshold rules, alert records and summaries.

Rules are configuration: a handful of rows ``(error_code, threshold,
alert_type, severity)``.  They are read once on the driver (with a hard size
cap) and compiled into literal expressions, so counting and thresholding are
a single aggregate with no join, in batch and in streaming alike.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import utc_date
from loglens.operators.numbering import number_in_order
from loglens.sources.schemas import ALERT_COLUMNS

# Upper bound on the rule table; rules are compiled into the query plan.
MAX_RULES = 1000


@dataclass(frozen=True)
class Rule:
    error_code: int
    threshold: int
    alert_type: str
    severity: str


# Alert rules of the error detector: 500s at 10 or more are critical, 404s at 30 or more a warning.
DEFAULT_RULES = (
    Rule(500, 10, "HIGH_500_ERRORS", "CRITICAL"),
    Rule(404, 30, "HIGH_404_ERRORS", "WARNING"),
)


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rule table (``error_code, threshold, alert_type, severity``) on the driver.

    A code may have several rules, such as a warning and a critical threshold.
    Rows with a NULL field are ignored: they say neither what to watch nor when
    to raise.  Fails when the table holds more than ``MAX_RULES`` rows.
    """
    rows = rules.select("error_code", "threshold", "alert_type", "severity").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} alert rules")
    found = {Rule(int(r.error_code), int(r.threshold), r.alert_type, r.severity) for r in rows if None not in tuple(r)}
    return sorted(found, key=lambda r: (r.error_code, r.threshold, r.alert_type, r.severity))


def one_rule_per_code(rules: list[Rule]) -> list[Rule]:
    """The first rule of each code, for results that count codes and don't depend on thresholds."""
    return list({r.error_code: r for r in reversed(rules)}.values())[::-1]


def utc(at: dt.datetime) -> dt.datetime:
    """A moment in UTC; one without a time zone is meant in UTC."""
    return at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at.astimezone(dt.timezone.utc)


def code_count_columns(rules: list[Rule], status: str = "status") -> list[Column]:
    """One ``count_if(status = code)`` aggregate per watched code, named ``_n<code>``; a dummy without rules."""
    codes = sorted({r.error_code for r in rules})
    return [F.count_if(F.col(status) == F.lit(c)).alias(f"_n{c}") for c in codes] or [F.count_if(F.lit(False)).alias("_none")]


def explode_rule_counts(counts: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """Turn the per-rule count columns into one row per rule with its fields.

    Emits ``error_code, error_count, threshold, alert_type, severity`` after the
    ``keep`` columns.  No rows are dropped here; without rules there are none.
    """
    if not rules:
        fields = "error_code int, error_count bigint, threshold int, alert_type string, severity string"
        return counts.select(*keep, F.inline(F.array().cast(f"array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>")))
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.error_code).cast("int").alias("error_code"),
                F.col(f"_n{r.error_code}").cast("long").alias("error_count"),
                F.lit(r.threshold).cast("int").alias("threshold"),
                F.lit(r.alert_type).alias("alert_type"),
                F.lit(r.severity).alias("severity"),
            )
            for r in rules
        ]
    )
    return counts.select(*keep, F.inline(per_rule))


def window_rule_counts(requests: DataFrame, rules: list[Rule], duration: str = "5 minutes", slide: str | None = None) -> DataFrame:
    """Per event-time window, the count of each rule's status, zeros included.

    Windows are epoch-aligned ``[start, end)``.  Every row is aggregated and
    nothing is filtered on status first: under a watermark, healthy traffic
    must keep advancing event time.  Rows without a time join no window.
    """
    w = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    agg = requests.groupBy(w.alias("window")).agg(*code_count_columns(rules))
    return explode_rule_counts(
        agg,
        rules,
        [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")],
    )


def threshold_alerts(
    counts: DataFrame,
    detected_at: Column | dt.datetime | None = None,
    batch_number: Column | None = None,
) -> DataFrame:
    """Keep counts at or above their rule's threshold and shape them as alert records."""
    if detected_at is None:
        detected = F.current_timestamp()
    elif isinstance(detected_at, Column):
        detected = detected_at
    else:
        detected = F.lit(utc(detected_at)).cast("timestamp")
    batch = batch_number if batch_number is not None else F.lit(None).cast("long")
    return counts.where(F.col("error_count") >= F.col("threshold")).select(
        "alert_type",
        "error_code",
        "error_count",
        "threshold",
        "window_start",
        "window_end",
        detected.alias("detected_at"),
        "severity",
        batch.cast("long").alias("batch_number"),
    )


def with_detection_time(counts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stamp count-batch results with the detection time (UTC).

    Count batches have no event-time bounds, so, as the line-count detector
    records them, ``window_start`` is the detection time truncated to the
    minute and ``window_end`` the detection time itself.
    """
    at = utc(as_of)
    return counts.select(
        "*",
        F.lit(at.replace(second=0, microsecond=0)).alias("window_start"),
        F.lit(at).alias("window_end"),
    )


def window_alerts(
    requests: DataFrame,
    rules: list[Rule],
    duration: str = "5 minutes",
    detected_at: Column | dt.datetime | None = None,
    slide: str | None = None,
) -> DataFrame:
    """Threshold alerts over event-time windows; ``batch_number`` is NULL."""
    return threshold_alerts(window_rule_counts(requests, rules, duration, slide), detected_at)


def alert_summary(alerts: DataFrame, severity: str = "severity") -> DataFrame:
    """Totals by severity: one row, zeros when there is no alert.

    Severities compare case-sensitively, so a lower-case severity counts only
    in the total.
    """
    s = F.col(severity)
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(s == "CRITICAL").alias("critical_alerts"),
        F.count_if(s == "WARNING").alias("warning_alerts"),
    )


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts newest first, numbered by ``position``.

    Order: detected_at, window_start and batch_number descending (NULL batch
    numbers last), then error_code and the remaining columns ascending.  Rows
    are numbered per UTC day of ``detected_at`` (a day of alerts per task) and
    offset by the days after it.
    """
    order = [
        F.col("detected_at").desc(),
        F.col("window_start").desc(),
        F.col("batch_number").desc_nulls_last(),
        F.col("error_code").asc(),
        F.col("alert_type").asc(),
        F.col("error_count").asc(),
        F.col("threshold").asc(),
        F.col("window_end").asc(),
        F.col("severity").asc(),
        F.col("data_source").asc(),
    ]
    numbered = number_in_order(alerts, order, "position", [utc_date("detected_at")], ["desc"])
    return numbered.select("position", *ALERT_COLUMNS, "data_source")
