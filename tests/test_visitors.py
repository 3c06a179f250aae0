"""Rates, crawlers and referers against DuckDB, and on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from compare import assert_same_rows
from loglens.plans import visitors


@pytest.mark.parametrize("name", ["client_peak_rates", "crawler_clients", "referer_product_paths"])
def test_same_as_reference_sql(spark, sf_medium, odd_dir, name):
    for folder in (sf_medium, odd_dir):
        assert_same_rows(getattr(visitors, name)(spark, folder), getattr(visitors, name.upper() + "_SQL"), folder)


def test_crawlers_by_each_limit(spark, tmp_path):
    """Made-up visitors: only the one that reaches every limit is a crawler."""
    line = '{ip} - - [05/Mar/2024:10:00:{s:02} +0000] "GET /products/hair/oil?id={i} HTTP/1.1" 200 5{tail}'
    visits = {"bot": (6, 6, ' "-" "a"'), "silent": (6, 6, ""), "slow": (3, 3, ' "-" "a"'), "loyal": (6, 1, ' "-" "a"'), "human": (6, 6, ' "/" "a"')}
    lines = [line.format(ip=ip, s=s, i=s % products, tail=tail) for ip, (n, products, tail) in visits.items() for s in range(n)]
    frame = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_path string, line_no long, value string")
    frame.write.parquet(str(tmp_path / "log_lines.parquet"))
    found = visitors.crawler_clients(spark, str(tmp_path), min_per_hour=5, min_products=3).collect()
    assert {(r["client_ip"], r["request_count"], r["missing_referer_share"]) for r in found} == {("bot", 6, 1.0), ("silent", 6, 1.0)}
