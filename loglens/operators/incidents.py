"""Incidents: runs of adjacent time windows in which a watched error reached its threshold, and whom they hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import floor_time
from loglens.operators.alerts import Rule, code_count_columns, explode_rule_counts, one_rule_per_code
from loglens.operators.traffic import interval_seconds
from loglens.sources.sinks import kept


def incidents(window_counts: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Join hot windows that follow each other to one incident, per error code and severity.

    ``window_counts`` has a row per window and rule, as ``window_rule_counts`` gives it; windows below
    the rule's threshold, and missing ones, end an incident.  A rule has few hot windows (at most one per
    ``duration``), whatever the traffic.
    """
    rule = ["error_code", "severity"]
    hot = window_counts.where(F.col("error_count") >= F.col("threshold"))
    number = F.row_number().over(Window.partitionBy(*rule).orderBy("window_start"))
    # Windows in a row all lead back to the same start when each goes back by its number.
    run = F.unix_seconds("window_start") - number * interval_seconds(duration)
    return (
        hot.select("*", run.alias("_run"))
        .groupBy(*rule, "_run")
        .agg(
            F.min("window_start").alias("incident_start"),
            F.max("window_end").alias("incident_end"),
            F.sum("error_count").alias("error_count"),
            F.max("error_count").alias("peak_errors"),
        )
        .select("error_code", "incident_start", "incident_end", "error_count", "peak_errors", "severity")
    )


def incident_state(last_closed: Column, duration: str = "5 minutes") -> Column:
    """``open`` while no window after the incident has closed, given the moment up to which windows have."""
    next_end = F.col("incident_end") + F.expr(f"INTERVAL {interval_seconds(duration)} SECONDS")
    return F.when(next_end > last_closed, "open").otherwise("closed")


def spike_impact(requests: DataFrame, rules: list[Rule], duration: str = "5 minutes") -> DataFrame:
    """Per error spike, the clients that got its error and those of them that sent no request after it.

    Requests are reduced to a row per client and window in one pass, which everything else is taken from;
    whether a client came back shows in its last request.  A code with several rules counts from the lowest
    threshold on.
    """
    seconds = interval_seconds(duration)
    rules = one_rule_per_code(rules)
    end = (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end")
    visits = requests.groupBy("client_ip", floor_time("ts", seconds).alias("window_start")).agg(*code_count_columns(rules), F.max("ts").alias("last_ts"))
    visits = kept(visits, "client-visits")
    counts = explode_rule_counts(visits, rules, ["client_ip", "window_start"]).where("error_count > 0")
    windows = counts.groupBy("window_start", "error_code", "threshold", "severity").agg(F.sum("error_count").alias("error_count"))
    spikes = incidents(windows.select("*", end), duration)
    step = F.expr(f"INTERVAL {seconds} SECONDS")
    hot = spikes.select("error_code", "incident_start", "incident_end", F.explode(F.sequence("incident_start", F.col("incident_end") - step, step)).alias("window_start"))
    hit = counts.join(hot, ["error_code", "window_start"]).groupBy("error_code", "incident_start", "incident_end", "client_ip").agg(F.sum("error_count").alias("errors"))
    last = visits.groupBy("client_ip").agg(F.max("last_ts").alias("last_ts"))
    return hit.join(last, "client_ip").groupBy("error_code", "incident_start", "incident_end").agg(
        F.sum("errors").alias("error_count"),
        F.count(F.lit(1)).alias("client_count"),
        F.count_if(F.col("last_ts") < F.col("incident_end")).alias("lost_client_count"),
    )


def threshold_tradeoff(window_counts: DataFrame) -> DataFrame:
    """Per error code and possible threshold, the alerts it would raise and the share of all errors in them.

    ``window_counts`` has a row per window and code.  Windows are first counted by their number of errors, so
    the running sums go over few distinct counts.
    """
    counts = window_counts.where("error_count > 0").groupBy("error_code", F.col("error_count").alias("threshold")).agg(F.count(F.lit(1)).alias("windows"))
    code = Window.partitionBy("error_code")
    from_here = code.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    errors = F.col("windows") * F.col("threshold")
    return counts.select(
        "error_code", "threshold", F.sum("windows").over(from_here).alias("alert_count"), (F.sum(errors).over(from_here) / F.sum(errors).over(code)).alias("error_share")
    )
