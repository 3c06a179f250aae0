"""Error spikes, thresholds, silent servers, broken links and searches."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote_to_bytes

import pytest

from compare import assert_same_rows
from loglens.functions.columns import decode_form, query_value, referer
from loglens.operators.alerts import Rule
from loglens.operators.incidents import spike_impact
from loglens.plans import errors

QUERIES = [
    (errors, "error_spike_impact"),
    (errors, "alert_threshold_tradeoff"),
]


@pytest.mark.parametrize("module, name", QUERIES)
def test_reference_sql(spark, sf_medium, odd_dir, module, name):
    for folder in (sf_medium, odd_dir):
        assert_same_rows(getattr(module, name)(spark, folder), getattr(module, f"{name.upper()}_SQL"), folder)


def at(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 5, 12, minute, second)


def test_clients_lost_at_the_very_end_of_a_spike(spark):
    # Made-up requests around a spike from 12:00 to 12:10.
    rows = [("stays", at(1), 500), ("stays", at(10), 200), ("leaves", at(2), 500), ("leaves", at(9, 59), 200), ("late", at(9, 59), 500), ("fine", at(3), 200)]
    rows += [("hot", at(6), 500)] * 3 + [("alone", at(30), 500)]
    requests = spark.createDataFrame(rows, "client_ip string, ts timestamp, status int")
    found = spike_impact(requests, [Rule(500, 2, "A", "B"), Rule(500, 90, "A", "C")]).collect()
    assert [tuple(r) for r in found] == [(500, at(0), at(10), 6, 4, 3)]


def test_form_values_decode_as_strict_utf8(spark):
    texts = ["a+b", "%C3%A9", "%c3", "%C3©", "%", "%4", "%+1", "%zz", "%EF%BF%BD", "�%ff", "�", "100%25", "%F0%9F%99%82", "", "é%20"]

    def expected(text: str) -> str:
        import re

        if re.search("%(?![0-9A-Fa-f]{2})", text):
            return text
        try:
            return unquote_to_bytes(text.replace("+", " ")).decode("utf-8")
        except UnicodeDecodeError:
            return text

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_form("t").alias("d")).collect()
    assert {r["t"]: r["d"] for r in rows} == {t: expected(t) for t in texts}


def test_query_values_and_referers(spark):
    urls = {"/search?q=a&q=b": "a", "/search?x=1&q=": "", "/search?qq=1": None, "/search": None, "/s?a?q=1&q=2?3": "2?3"}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", query_value("u", "q").alias("q")).collect()
    assert {r["u"]: r["q"] for r in rows} == urls
    head = '1.1.1.1 - - [05/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 404 '
    lines = {'5 "/from" "agent"': "/from", '- "-" "agent"': None, '5 ""': None, "5": None, '5  "/two-spaces"': None, '5 x "/later"': None}
    rows = spark.createDataFrame([(head + t,) for t in lines], "v string").select(referer("v").alias("r"), "v").collect()
    assert {r["v"]: r["r"] for r in rows} == {head + t: r for t, r in lines.items()}
