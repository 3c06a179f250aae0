"""The typed request table is written without holding a task's rows in memory."""

from __future__ import annotations

import datetime as dt
import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loglens.sources.sinks import OPEN_PARTITIONS, overwrite_partitions

WRITE = """
import sys
from loglens.plans import jobs
from loglens.session import build_session

job, data_dir, work = sys.argv[1:]
events = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{work}", "spark.eventLog.rolling.enabled": "false"}
conf = events | {"spark.eventLog.compress": "false", "spark.ui.enabled": "false"}
spark = build_session(master="local[1]", checkpoint_dir=f"{work}/checkpoints", conf=conf)
getattr(jobs, job)(spark, data_dir)
spark.stop()
"""


@pytest.mark.parametrize("job", ["backfill_parsed_days", "parse_logs_job"])
def test_no_task_sorts_the_log(sf_small, tmp_path, job):
    subprocess.run([sys.executable, "-c", WRITE, job, sf_small, str(tmp_path)], cwd=Path(__file__).parents[1], check=True, timeout=300)
    (log,) = [f for f in tmp_path.iterdir() if f.is_file() and not f.name.startswith(".")]
    ended = [e for e in map(json.loads, log.read_text().splitlines()) if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(e["Task Metrics"]["Output Metrics"]["Records Written"] for e in ended) > 0
    assert max(e["Task Metrics"]["Peak Execution Memory"] for e in ended) == 0


def test_more_days_than_a_task_keeps_open(spark, tmp_path):
    days = 3 * OPEN_PARTITIONS
    rows = spark.range(0, 50 * days, 1, 1).select("id", F.date_add(F.lit(dt.date(2024, 3, 1)), (F.col("id") % days).cast("int")).alias("day"))
    overwrite_partitions(rows, str(tmp_path / "t"), ["day"])
    assert sorted(spark.read.schema("id long, day date").parquet(str(tmp_path / "t")).collect()) == sorted(rows.collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
