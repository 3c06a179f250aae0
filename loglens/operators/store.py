"""Alert-store maintenance: replays, incidents, upserts and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.schemas import ALERT_HISTORY_COLUMNS


def distinct_alerts(history: DataFrame) -> DataFrame:
    """Collapse exact repeats (NULL equal to NULL); rows differing in any column stay apart."""
    return history.select(*ALERT_HISTORY_COLUMNS).distinct()


def window_alert_rows(history: DataFrame) -> DataFrame:
    """Distinct window alerts (those without a batch number)."""
    return distinct_alerts(history).where(F.col("batch_number").isNull())


def alert_episodes(history: DataFrame) -> DataFrame:
    """Join back-to-back window alerts of one source and code into incidents.

    Within a (data_source, error_code) series ordered by ``window_start``, an
    alert continues the episode when its start equals the previous window's
    end.  Rows sharing a start belong together.  The series are alert rows,
    a small table next to the log they summarise.
    """
    rows = window_alert_rows(history)
    per_start = rows.groupBy("data_source", "error_code", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.sum("error_count").alias("_total"),
        F.max("error_count").alias("_peak"),
    )
    series = Window.partitionBy("data_source", "error_code").orderBy("window_start")
    flagged = per_start.withColumn(
        "_new",
        F.when(F.lag("window_end").over(series) == F.col("window_start"), F.lit(0)).otherwise(F.lit(1)),
    )
    numbered = flagged.withColumn(
        "_episode", F.sum("_new").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("data_source", "error_code", "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max_by("window_end", "window_start").alias("episode_end"),
        F.count(F.lit(1)).alias("window_count"),
        F.sum("_total").cast("long").alias("total_errors"),
        F.max("_peak").cast("long").alias("peak_errors"),
    ).drop("_episode")


def merge_window_alerts(history: DataFrame, fresh: DataFrame, data_source: str) -> DataFrame:
    """The store after upserting ``fresh`` window alerts of ``data_source``.

    Earlier window alerts of that source with the same (alert_type,
    window_start) as a fresh alert are replaced; every other distinct row
    stays.  Merging the same alerts again gives the same store.
    """
    fresh_rows = fresh.withColumn("data_source", F.lit(data_source)).select(*ALERT_HISTORY_COLUMNS)
    keys = fresh_rows.select("alert_type", "window_start").distinct().withColumn("_replaced", F.lit(True))
    old = distinct_alerts(history).join(keys, ["alert_type", "window_start"], "left")
    replaced = F.col("_replaced") & F.col("batch_number").isNull() & (F.col("data_source") == F.lit(data_source))
    kept = old.where(~F.coalesce(replaced, F.lit(False))).select(*ALERT_HISTORY_COLUMNS)
    # Kept rows are distinct and can never equal a fresh row, so no second distinct is needed.
    return kept.unionByName(fresh_rows)


def reconcile_alerts(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare stored and recomputed alerts on (alert_type, window_start).

    ``status`` is 'missing' (only computed), 'extra' (only stored), 'changed'
    (counts differ) or 'same'.  Several stored rows for one key keep the
    largest count.
    """
    s = stored.groupBy("alert_type", "window_start").agg(F.max("error_count").alias("stored_count"))
    c = computed.groupBy("alert_type", "window_start").agg(F.max("error_count").alias("computed_count"))
    j = s.join(c, ["alert_type", "window_start"], "full_outer")
    status = (
        F.when(F.col("stored_count").isNull(), F.lit("missing"))
        .when(F.col("computed_count").isNull(), F.lit("extra"))
        .when(F.col("stored_count") != F.col("computed_count"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select("alert_type", "window_start", "stored_count", "computed_count", status.alias("status"))
