"""Learned detection: per-hour thresholds, one-step forecasts and client behaviour clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import product_match


def hourly_thresholds(series: DataFrame, k: float = 4.0, accuracy: int = 10_000) -> DataFrame:
    """Learn a threshold per error code and UTC hour of day from past window counts.

    ``series`` has ``window_start``, ``error_code`` and ``error_count`` (zeros
    included).  Robust statistics keep recurring bursts from raising the bar:
    the threshold is ``ceil(median + k * spread)``, where ``spread`` is the
    larger of ``1.4826 * MAD`` (MAD: median absolute deviation of that hour's
    counts) and the counting noise ``sqrt(median + 1)``, so quiet hours whose
    counts are mostly zero do not end up alerting on a single error.
    """
    hours = series.withColumn("hour_of_day", F.hour(F.convert_timezone(None, F.lit("UTC"), "window_start")))
    centre = hours.groupBy("error_code", "hour_of_day").agg(
        F.count(F.lit(1)).alias("window_count"),
        F.avg("error_count").alias("mean_count"),
        F.percentile_approx("error_count", 0.5, accuracy).alias("median_count"),
        F.percentile_approx("error_count", 0.99, accuracy).alias("p99_count"),
    )
    spread = (
        hours.join(centre.select("error_code", "hour_of_day", "median_count"), ["error_code", "hour_of_day"])
        .groupBy("error_code", "hour_of_day")
        .agg(F.percentile_approx(F.abs(F.col("error_count") - F.col("median_count")), 0.5, accuracy).alias("mad_count"))
    )
    out = centre.join(spread, ["error_code", "hour_of_day"])
    spread = F.greatest(F.lit(1.4826) * F.col("mad_count"), F.sqrt(F.col("median_count") + 1))
    return out.withColumn("learned_threshold", F.ceil(F.col("median_count") + F.lit(k) * spread).cast("long"))


def one_step_forecast(smoothed: DataFrame, seconds: int = 300, z: float = 1.96) -> DataFrame:
    """Forecast each code's count in the window after the last one, by simple exponential smoothing.

    ``smoothed`` is the output of ``ewma_by_code``: the forecast is the last
    baseline, and the interval uses the spread of past one-step errors
    (count minus prior baseline).
    """
    per_code = smoothed.groupBy("error_code").agg(
        F.max("window_start").alias("last_window_start"),
        F.max_by("error_count", "window_start").alias("last_count"),
        F.max_by("baseline", "window_start").alias("forecast"),
        F.stddev_samp(F.col("error_count") - F.col("prior_baseline")).alias("error_sd"),
        F.count(F.lit(1)).alias("history_windows"),
    )
    sd = F.coalesce(F.col("error_sd"), F.lit(0.0))
    return per_code.select(
        "error_code",
        (F.col("last_window_start") + F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("forecast_window_start"),
        "forecast",
        F.greatest(F.col("forecast") - F.lit(z) * sd, F.lit(0.0)).alias("forecast_low"),
        (F.col("forecast") + F.lit(z) * sd).alias("forecast_high"),
        "last_count",
        "history_windows",
    )


CLIENT_FEATURES = [
    "log_requests",
    "get_share",
    "post_share",
    "ok_share",
    "redirect_share",
    "client_error_share",
    "server_error_share",
    "product_share",
    "log_distinct_products",
]


def client_features(requests: DataFrame) -> DataFrame:
    """One row per client with its request mix: volume, methods, status classes and products."""
    n = F.count(F.lit(1))
    status = F.col("status")
    product = product_match("value")
    agg = requests.groupBy("client_ip").agg(
        n.alias("request_count"),
        (F.count_if(F.col("method") == "GET") / n).alias("get_share"),
        (F.count_if(F.col("method") == "POST") / n).alias("post_share"),
        (F.count_if(status.between(200, 299)) / n).alias("ok_share"),
        (F.count_if(status.between(300, 399)) / n).alias("redirect_share"),
        (F.count_if(status.between(400, 499)) / n).alias("client_error_share"),
        (F.count_if(status.between(500, 599)) / n).alias("server_error_share"),
        (F.count(product) / n).alias("product_share"),
        F.approx_count_distinct(product).alias("distinct_products"),
    )
    return agg.withColumn("log_requests", F.log1p("request_count")).withColumn(
        "log_distinct_products", F.log1p("distinct_products")
    )


def cluster_clients(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each client to one of ``k`` behaviour clusters (k-means on standardised features).

    k-means passes over its input once per iteration, so the per-client
    feature table (one row per client, far smaller than the log) is written
    once with ``checkpoint()`` into the shared checkpoint folder; the fits and
    the final assignment read it instead of re-reading the log.
    """
    from loglens.sources.workspace import checkpoint_root

    checkpoint_root(features.sparkSession)
    assembled = VectorAssembler(inputCols=CLIENT_FEATURES, outputCol="_raw").transform(features).checkpoint(eager=True)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster", maxIter=20).fit(scaled)
    return model.transform(scaled).drop("_raw", "_features")
