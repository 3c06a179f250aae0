"""A detector that keeps one stored row per error spike up to date.

What it must remember between micro-batches is small: the counts of windows that are still open and
of those in incidents that last, and the latest time seen.  It is kept in two tables that take turns,
so a micro-batch that runs again after a failure finds what it started from.  A line whose window has
closed is counted before it is left out; behind a watermark it would be dropped unseen.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import floor_time
from loglens.operators.alerts import Rule, code_count_columns, explode_rule_counts, one_rule_per_code
from loglens.operators.incidents import incident_state, incidents
from loglens.operators.traffic import interval_seconds
from loglens.sources.sinks import overwrite_partitions, replace_store, write_snapshot
from loglens.sources.workspace import path_exists

log = logging.getLogger("loglens.incidents")

INCIDENTS = (
    "error_code int, incident_start timestamp, incident_end timestamp, error_count bigint, peak_errors bigint, severity string, state string"
)
_COUNTS = "window_start timestamp, error_code int, error_count bigint, latest bigint"
_RULES = "error_code int, threshold int, alert_type string, severity string"


def _recorded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def current_incidents(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every incident that the detector of ``work_dir`` has recorded, as it last was."""
    changes = _recorded(spark, f"{work_dir}/changes", f"{INCIDENTS}, batch_id bigint")
    key, state = ["error_code", "severity", "incident_start"], ["incident_end", "error_count", "peak_errors", "state"]
    last = changes.groupBy(*key).agg(F.max_by(F.struct(*state), "batch_id").alias("last")).select(*key, "last.*")
    return last.select([column.split()[0] for column in INCIDENTS.split(", ")])


def late_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The lines that each micro-batch left out because their window had closed; no row where there were none."""
    return _recorded(spark, f"{work_dir}/late", "late_lines bigint, batch_id bigint")


def incident_writer(
    rules: list[Rule],
    work_dir: str,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    duration: str = "5 minutes",
    lateness: str = "1 minute",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of valid requests that opens, extends and closes incidents.

    A window closes, and counts from then on, when a request of whatever status has a time at least
    ``lateness`` after its end.  What changes of an incident is recorded under ``work_dir`` by micro-batch,
    and the table at ``target`` then replaced by all incidents as they are: there is one row per spike.  A
    write that fails stops the stream, and the micro-batch runs again on restart.
    """
    length = interval_seconds(duration)
    wait = interval_seconds(lateness) * 1_000_000
    end = (F.col("window_start") + F.expr(f"INTERVAL {length} SECONDS")).alias("window_end")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.createDataFrame([], _COUNTS) if batch_id == 0 else _recorded(spark, f"{work_dir}/windows{(batch_id - 1) % 2}", _COUNTS)
        seen = before.agg(F.max("latest")).first()[0]
        late = F.lit(False) if seen is None else F.unix_micros(end) <= seen - wait
        windows = batch.groupBy(floor_time("ts", length).alias("window_start")).agg(
            *code_count_columns(rules), F.count(F.lit(1)).alias("lines"), F.max(F.unix_micros("ts")).alias("latest")
        ).withColumn("late", late).persist()
        new = windows.agg(F.max("latest").alias("latest"), F.sum(F.when(F.col("late"), F.col("lines"))).alias("late")).first()
        if new["late"]:
            log.warning("micro-batch %s: %s lines came after their window had closed", batch_id, new["late"])
            report = spark.createDataFrame([(new["late"], batch_id)], "late_lines bigint, batch_id bigint")
            overwrite_partitions(report, f"{work_dir}/late", ["batch_id"])
        latest = max((t for t in (seen, new["latest"]) if t is not None), default=None)
        if latest is None:
            windows.unpersist()
            return

        fresh = explode_rule_counts(windows.where("NOT late"), one_rule_per_code(rules), ["window_start"])
        counts = before.drop("latest").unionByName(fresh.select("window_start", "error_code", "error_count"))
        counts = counts.groupBy("window_start", "error_code").agg(F.sum("error_count").alias("error_count")).withColumn("latest", F.lit(latest))
        closed_by = F.timestamp_micros(F.lit(latest - wait))
        rule_table = spark.createDataFrame([(r.error_code, r.threshold, r.alert_type, r.severity) for r in rules], _RULES)
        found = incidents(counts.select("*", end).where(end <= closed_by).join(rule_table, "error_code"), duration)
        found = found.withColumn("state", incident_state(closed_by, duration))

        lasting = found.where("state = 'open'").groupBy("error_code").agg(F.min("incident_start").alias("since"))
        needed = (end > closed_by) | (F.col("window_start") >= F.col("since"))
        state = counts.join(lasting, "error_code", "left").where(needed).drop("since")
        write_snapshot(state, f"{work_dir}/windows{batch_id % 2}")

        changes = found.exceptAll(current_incidents(spark, work_dir)).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        if not changes.isEmpty():
            overwrite_partitions(changes, f"{work_dir}/changes", ["batch_id"])
        if batch_id == 0 or path_exists(spark, f"{work_dir}/changes/batch_id={batch_id}"):
            replace_store(current_incidents(spark, work_dir), target, fmt, options)
        changes.unpersist()
        windows.unpersist()

    return write
