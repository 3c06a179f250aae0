"""Late lines, emptied days, odd rule tables and quiet streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.operators.alerts import Rule, load_rules, utc, window_alerts
from loglens.operators.parsing import format_access_log, parse_access_log, valid_requests
from loglens.sources.sinks import replace_days

RULES = [Rule(500, 10, "HIGH", "CRITICAL")]


def made_up_requests(spark, hour, n, status=500):
    """Invented log lines of one minute."""
    line = f'10.0.0.1 - - [04/Mar/2024:{hour:02d}:00:10 +0000] "GET / HTTP/1.1" {status:03d} 5'
    return valid_requests(spark.createDataFrame([("f", i, line) for i in range(n)], "file_path string, line_no long, value string"))


def test_several_rules_on_one_code_and_none(spark):
    table = [(500, 100, "MANY", "CRITICAL"), (500, 10, "SOME", "WARNING"), (404, None, "OPEN", "WARNING")]
    schema = "error_code int, threshold int, alert_type string, severity string"
    requests = made_up_requests(spark, 3, 120)
    found = window_alerts(requests, load_rules(spark.createDataFrame(table, schema))).collect()
    assert sorted((r["alert_type"], r["error_count"]) for r in found) == [("MANY", 120), ("SOME", 120)]
    assert window_alerts(requests, load_rules(spark.createDataFrame([], schema))).count() == 0


def test_a_day_that_lost_its_rows_ends_up_empty(spark, tmp_path):
    target, first, second = str(tmp_path / "days"), dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    frame = lambda rows: spark.createDataFrame(rows, "n long, day date")
    assert replace_days(frame([]), target, "day", F.lit(True)).count() == 0
    assert replace_days(frame([(1, first), (2, second)]), target, "day", F.lit(True)).count() == 2
    left = replace_days(frame([]), target, "day", F.col("day") == F.lit(first))
    assert [tuple(r) for r in left.collect()] == [(2, second)]
    assert replace_days(frame([(3, first)]), target, "day", F.col("day") == F.lit(first)).count() == 2


def test_status_keeps_three_digits(spark):
    lines = format_access_log(made_up_requests(spark, 3, 1, status=99), "line").select(F.col("line").alias("value"))
    again = parse_access_log(lines.selectExpr("'f' AS file_path", "0L AS line_no", "value")).first()
    assert again["is_valid"] and again["status"] == 99


def test_moments_without_a_zone_are_utc():
    assert utc(dt.datetime(2024, 3, 4, 5)) == dt.datetime(2024, 3, 4, 5, tzinfo=dt.timezone.utc)
