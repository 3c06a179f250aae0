"""Count batches in file order, the line-count detector, and report/alert sinks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loglens.operators.alerts import DEFAULT_RULES, alert_summary
from loglens.operators.batching import assign_batches
from loglens.plans.jobs import run_batch_error_alerts, run_top_products
from loglens.sources.files import read_log_lines
from loglens.sources.schemas import ALERT_HISTORY, TOP_PRODUCTS_REPORT
from loglens.sources.sinks import append_alerts, overwrite_partitions, read_results, read_store, write_snapshot

AS_OF = dt.datetime(2024, 3, 7, 0, 0, 30, tzinfo=dt.timezone.utc)
RULES = list(DEFAULT_RULES)


# Log lines and alerts in these tests are made up for the test.
def line(status: int, second: int = 0) -> str:
    return f'10.0.0.1 - - [05/Mar/2024:12:00:{second:02d} +0000] "GET /x HTTP/1.1" {status} 10'


def lines_df(spark, texts, path="f"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no long, value string")


def alerts_for(spark, texts, size=10):
    target = tempfile.mkdtemp(prefix="alerts-")
    run_batch_error_alerts(lines_df(spark, texts), RULES, target, "test", size, AS_OF)
    return sorted((r.batch_number, r.error_code, r.error_count, r.severity) for r in read_results(spark, target, ALERT_HISTORY).collect())


@pytest.mark.parametrize(
    "texts, size, expected",
    [
        ([line(500)] * 10, 10, [(1, 500, 10, "CRITICAL")]),
        ([line(500)] * 9 + ["junk"] + [line(500)], 10, []),
        ([line(200)] * 5 + [line(500)] * 10 + [line(200)] * 5, 10, []),
        ([line(500)] * 20, 10, [(1, 500, 10, "CRITICAL"), (2, 500, 10, "CRITICAL")]),
        ([line(404)] * 40, 10, []),
        ([line(404)] * 30 + [line(500)] * 10, 40, [(1, 404, 30, "WARNING"), (1, 500, 10, "CRITICAL")]),
    ],
)
def test_count_batches_raise_inclusive_thresholds(spark, texts, size, expected):
    assert alerts_for(spark, texts, size) == expected


def test_batches_follow_file_order_across_files_and_splits(spark):
    # Two files of 13 and 8 lines in blocks of 4 line numbers, shuffled over many partitions:
    # numbering must follow (path, line).
    rows = [("b", i, "x") for i in range(1, 9)] + [("a", i, "x") for i in range(1, 14)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string").repartition(7)
    got = sorted((r.file_path, r.line_no, r.line_index, r.batch_number) for r in assign_batches(df, 5, block_lines=4).collect())
    expected_order = sorted((p, n) for p, n, _ in rows)
    assert [(p, n) for p, n, _, _ in got] == expected_order
    assert [i for _, _, i, _ in got] == list(range(1, 22))
    assert [b for _, _, _, b in got] == [(i - 1) // 5 + 1 for i in range(1, 22)]


def test_empty_log_gives_no_batches_and_zero_summary(spark):
    target = tempfile.mkdtemp(prefix="alerts-")
    empty = spark.createDataFrame([], "file_path string, line_no long, value string")
    summary = run_batch_error_alerts(empty, RULES, target, "test", 10, AS_OF)
    assert summary["batches"] == 0 and summary["total_alerts"] == 0


def test_snapshot_replaces_and_empty_snapshot_clears(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="report-"), "top")
    schema = TOP_PRODUCTS_REPORT
    write_snapshot(spark.createDataFrame([(1, "1", "a", 5, "2024-03-07", "s")], schema), target)
    write_snapshot(spark.createDataFrame([(1, "2", "b", 6, "2024-03-07", "s")], schema), target)
    assert [r.product_id for r in read_results(spark, target, schema).collect()] == ["2"]
    write_snapshot(spark.createDataFrame([], schema), target)
    assert read_results(spark, target, schema).count() == 0


def test_alert_appends_accumulate_and_reset_clears(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="store-"), "alerts")
    row = ("HIGH_500_ERRORS", 500, 10, 10, AS_OF, AS_OF, AS_OF, "CRITICAL", 1, "t")
    one = spark.createDataFrame([row], ALERT_HISTORY)
    append_alerts(one, target)
    append_alerts(one, target)
    assert alert_summary(read_results(spark, target, ALERT_HISTORY)).first().total_alerts == 2
    append_alerts(one, target, reset=True)
    assert read_results(spark, target, ALERT_HISTORY).count() == 1


def test_partition_overwrite_keeps_other_partitions(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    df = spark.createDataFrame([("2024-03-04", 1), ("2024-03-05", 2)], "d string, v int")
    overwrite_partitions(df, target, ["d"])
    overwrite_partitions(spark.createDataFrame([("2024-03-05", 3)], "d string, v int"), target, ["d"])
    got = sorted((str(r.d), r.v) for r in spark.read.parquet(target).collect())
    assert got == [("2024-03-04", 1), ("2024-03-05", 3)]


def test_top_products_from_raw_text_files(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    texts = [
        '192.0.2.1 - - [05/Mar/2024:12:00:00 +0000] "GET /products/soap?id=7 HTTP/1.1" 200 1',
        "",
        '192.0.2.1 - - [05/Mar/2024:12:00:01 +0000] "GET /products/bath/salt?id=2 HTTP/1.1" 404 1',
        '192.0.2.1 - - [05/Mar/2024:12:00:02 +0000] "GET /products/soap?id=7 HTTP/1.1" 200 1',
    ]
    with open(os.path.join(folder, "access.log"), "w") as fh:
        fh.write("\n".join(texts) + "\n")
    target = os.path.join(tempfile.mkdtemp(prefix="report-"), "top")
    metrics = run_top_products(read_log_lines(spark, folder), target, "files", 10, AS_OF)
    assert metrics == {"line_count": 4, "product_request_count": 3}
    report = [(r.rank, r.product_id, r.product_category, r.request_count, r.analysis_date) for r in read_store(spark, target, TOP_PRODUCTS_REPORT).orderBy("rank").collect()]
    assert report == [(1, "7", "soap", 2, "2024-03-07"), (2, "2", "bath", 1, "2024-03-07")]


def test_text_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    for name, n in (("a.log", 3000), ("b.log", 17)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.writelines(f"{name} line {i}\n" for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_log_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for r in rows:
        name = os.path.basename(r.file_path)
        assert r.value == f"{name} line {r.line_no}"
    assert len(rows) == 3017


def test_windows_ignore_lines_without_time(spark):
    from loglens.operators.alerts import window_rule_counts
    from loglens.operators.parsing import parse_access_log

    texts = [line(500, s) for s in range(10)] + ["junk", ""]
    counts = window_rule_counts(parse_access_log(lines_df(spark, texts)), RULES)
    got = counts.where(F.col("error_count") > 0).collect()
    assert [(r.error_code, r.error_count) for r in got] == [(500, 10)]


def test_repeated_lines_across_block_edges(spark):
    from loglens.operators.quality import repeated_adjacent_lines

    # Made-up lines: repeats inside a block, across block edges (blocks of 3), empty repeats and a gap.
    texts = ["a", "a", "b", "b", "b", "", "", "c", "d", "d"]
    rows = [("f", i + 1, t) for i, t in enumerate(texts)] + [("g", 1, "a"), ("g", 3, "a")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string").repartition(5)
    for block in (3, 1 << 20):
        got = sorted((r.file_path, r.line_no) for r in repeated_adjacent_lines(df, block_lines=block).collect())
        assert got == [("f", 2), ("f", 4), ("f", 5), ("f", 10)]


def test_jobs_read_raw_log_files(spark, sf_small):
    from loglens.plans.jobs import batch_error_alerts_job, top_products_job

    tables, logs = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="logs-")
    os.symlink(os.path.join(sf_small, "alert_rules.parquet"), os.path.join(tables, "alert_rules.parquet"))
    # Two made-up files: a.log holds ten 500s (one full batch), b.log a product request and a blank line.
    with open(os.path.join(logs, "a.log"), "w") as fh:
        fh.write("\n".join(line(500, s) for s in range(10)) + "\n")
    with open(os.path.join(logs, "b.log"), "w") as fh:
        fh.write('192.0.2.9 - - [05/Mar/2024:12:00:00 +0000] "GET /products/soap?id=7 HTTP/1.1" 200 1\n\n')
    alerts = batch_error_alerts_job(spark, tables, as_of=AS_OF, log_path=logs)
    assert [(r.batch_number, r.error_code, r.error_count) for r in alerts.collect()] == [(1, 500, 10)]
    top = top_products_job(spark, tables, as_of=AS_OF, log_path=logs)
    assert [(r.rank, r.product_id, r.request_count, r.data_source) for r in top.collect()] == [(1, "7", 1, logs)]
