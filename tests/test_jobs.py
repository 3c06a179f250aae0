"""Jobs that replace partitions or stores, the publisher's round trip and the topic archive."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from loglens.operators.parsing import parse_access_log, valid_requests
from loglens.plans import jobs, store
from loglens.sources.tables import read_table

AS_OF = dt.datetime(2024, 3, 7, tzinfo=dt.timezone.utc)


def test_backfill_replaces_only_days_in_range(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="parsed-"), "requests")
    everything = jobs.backfill_parsed_days(spark, sf_small, target=target).count()
    one_day = jobs.backfill_parsed_days(spark, sf_small, "2024-03-05", "2024-03-05", target=target)
    stored = spark.read.parquet(target)
    assert stored.count() == everything
    assert one_day.count() == stored.where(F.col("event_date") == "2024-03-05").count() > 0


def test_daily_counts_rerun_is_idempotent_and_keeps_other_days(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="daily-"), "counts")
    full = sorted(jobs.daily_product_counts_upsert(spark, sf_small, target=target).collect())
    again = sorted(jobs.daily_product_counts_upsert(spark, sf_small, day="2024-03-05", target=target).collect())
    assert full == again


def test_merge_rerun_leaves_store_unchanged(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="store-"), "alerts")
    first = sorted(store.merge_window_alerts_into_history(spark, sf_small, as_of=AS_OF, target=target).collect())
    # Merging again into the store just written (which it now reads as history) changes nothing.
    spark_tables = tempfile.mkdtemp(prefix="tables-")
    for name in ("log_lines", "alert_rules"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), os.path.join(spark_tables, f"{name}.parquet"))
    os.symlink(target, os.path.join(spark_tables, "alert_history.parquet"))
    second = sorted(store.merge_window_alerts_into_history(spark, spark_tables, as_of=AS_OF, target=target).collect())
    assert first == second


def test_dedupe_store_in_place(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="store-"), "alerts")
    read_table(spark, sf_small, "alert_history").write.parquet(target)
    tables = tempfile.mkdtemp(prefix="tables-")
    os.symlink(target, os.path.join(tables, "alert_history.parquet"))
    out = store.dedupe_alert_history(spark, tables, target=target)
    assert out.count() == read_table(spark, sf_small, "alert_history").distinct().count()


def test_published_lines_parse_back_to_their_source(spark, sf_medium):
    messages = jobs.publish_log_lines_job(spark, sf_medium)
    assert set(messages.columns) == {"key", "value", "topic"}
    assert messages.where(F.col("key").isNotNull() | (F.col("topic") != "web-logs")).count() == 0
    back = valid_requests(messages.select(F.col("value").cast("string").alias("value")))
    fields = ["client_ip", "ident", "auth_user", "ts", "method", "url", "protocol", "status", "size_bytes"]
    source = valid_requests(read_table(spark, sf_medium, "log_lines")).select(fields)
    assert back.select(fields).exceptAll(source).count() == 0
    assert source.exceptAll(back.select(fields)).count() == 0


def _python_lines(spark, data_dir):
    rows = read_table(spark, data_dir, "topic_records").select("partition", "offset", "value").collect()
    return {(r.partition, r.offset): (None if r.value is None else bytes(r.value).decode("utf-8", "replace")) for r in rows}


def test_parse_logs_job_writes_both_tables(spark, sf_small):
    target = tempfile.mkdtemp(prefix="parsed-")
    parsed = jobs.parse_logs_job(spark, sf_small, target=target)
    valid = parsed.where("is_valid").count()
    requests = jobs.read_parsed_requests(spark, target)
    quarantine = jobs.read_quarantine(spark, target)
    assert requests.count() == valid
    assert quarantine.count() == parsed.count() - valid
    assert quarantine.columns == ["file_path", "line_no", "value"]
    assert requests.where(F.col("event_date").isNull()).count() == 0
    counts = jobs.run_parse_logs(read_table(spark, sf_small, "log_lines"), tempfile.mkdtemp(prefix="parsed-"))
    assert counts == {"valid_lines": valid, "invalid_lines": parsed.count() - valid}
    assert parse_access_log(read_table(spark, sf_small, "log_lines")).count() == parsed.count()
