"""Stores that are replaced as a whole, reports per batch, and copies that arrive out of order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loglens.operators.batching import assign_batches, batch_summary, with_http11_status
from loglens.operators.alerts import load_rules
from loglens.plans import jobs, store
from loglens.sources.sinks import current_version, replace_table
from loglens.sources.tables import read_table


def test_failed_replacement_leaves_the_table(spark, tmp_path):
    target = str(tmp_path / "table")
    spark.range(3).write.parquet(target)
    read = lambda: sorted(r.id for r in spark.read.parquet(current_version(spark, target)).collect())
    failing = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(failing, target)
    assert read() == [0, 1, 2]
    replace_table(spark.read.parquet(current_version(spark, target)).where("id > 0"), target)
    assert read() == [1, 2]
    with pytest.raises(Exception, match="made to fail"):
        replace_table(failing, target)
    assert read() == [1, 2]
    replace_table(spark.range(0), target)
    assert read() == []


def test_merge_without_as_of_can_run_again(spark, sf_small, tmp_path):
    for name in ("log_lines", "alert_rules"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    target = str(tmp_path / "alert_history.parquet")
    read_table(spark, sf_small, "alert_history").write.parquet(target)
    first = sorted(map(str, store.merge_window_alerts_into_history(spark, str(tmp_path), target=target).collect()))
    second = sorted(map(str, store.merge_window_alerts_into_history(spark, str(tmp_path), target=target).collect()))
    assert first == second
    assert store.latest_alerts(spark, str(tmp_path)).count() == len(first)


def test_batch_report_holds_every_batch(spark, sf_small, tmp_path):
    report = str(tmp_path / "report")
    jobs.batch_error_alerts_job(spark, sf_small, report_target=report)
    lines = with_http11_status(read_table(spark, sf_small, "log_lines")).select("file_path", "line_no", "status")
    expected = batch_summary(assign_batches(lines, 10), load_rules(read_table(spark, sf_small, "alert_rules")))
    assert sorted(jobs.read_batch_report(spark, report).collect()) == sorted(expected.collect())
