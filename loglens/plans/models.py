"""Learned alternatives to fixed thresholds, forecasts and client segments, computed from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.alerts import load_rules, one_rule_per_code
from loglens.operators.models import CLIENT_FEATURES, client_features, cluster_clients, hourly_thresholds, one_step_forecast
from loglens.operators.parsing import valid_requests
from loglens.operators.timeseries import ewma_by_code, window_grid_counts
from loglens.sources.tables import read_table


def _series(spark: SparkSession, data_dir: str):
    rules = load_rules(read_table(spark, data_dir, "alert_rules"))
    requests = valid_requests(read_table(spark, data_dir, "log_lines"))
    return window_grid_counts(requests, rules, 300), rules


def learned_error_thresholds(spark: SparkSession, data_dir: str, k: float = 4.0) -> DataFrame:
    """Per watched code and UTC hour of day, a threshold for five-minute counts learned from past windows.

    Next to it are the statistics it rests on and the fixed rule threshold it
    would replace, the lowest one of its code.
    """
    series, rules = _series(spark, data_dir)
    fixed = F.create_map(*[x for r in one_rule_per_code(rules) for x in (F.lit(r.error_code), F.lit(r.threshold))])
    learned = hourly_thresholds(series, k)
    return learned.select(
        F.col("error_code").cast("int").alias("error_code"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "window_count",
        "mean_count",
        F.col("median_count").cast("long").alias("median_count"),
        F.col("mad_count").cast("long").alias("mad_count"),
        F.col("p99_count").cast("long").alias("p99_count"),
        "learned_threshold",
        fixed[F.col("error_code")].alias("fixed_threshold"),
    )


def error_count_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Forecast each watched code's count in the next five-minute window, with a 95% interval."""
    series, _ = _series(spark, data_dir)
    return one_step_forecast(ewma_by_code(series, alpha), 300)


def client_behaviour_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Clients grouped into ``k`` behaviour clusters by methods, statuses, products and volume."""
    features = client_features(valid_requests(read_table(spark, data_dir, "log_lines")))
    clustered = cluster_clients(features, k)
    return clustered.select(
        "client_ip",
        F.col("cluster").cast("int").alias("cluster"),
        "request_count",
        "distinct_products",
        *[c for c in CLIENT_FEATURES if not c.startswith("log_")],
    )
