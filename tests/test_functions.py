"""Line-level semantics: the access-line parser, product URLs, detector status and time."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.columns import floor_time, http11_status, product_category, product_id, product_match, product_path, strip_cr, utc_date
from loglens.operators.parsing import format_access_log, invalid_reason, parse_access_log

# Log lines in these tests are made up for the test; addresses are private or documentation ranges.
BASE = '10.9.0.1 - - [05/Mar/2024:12:00:00 +0000] "GET {url} HTTP/1.1" 200 10'

# (line, product_id, product_category, detector status, matches the access-line pattern)
CASES = [
    (BASE.format(url="/products/soap?id=7"), "7", "soap", 200, True),
    (BASE.format(url="/products/bath/soap?id=7"), "7", "bath", 200, True),
    (BASE.format(url="/products/a/b/c?id=8"), "8", "a", 200, True),
    (BASE.format(url="/products/soap?id=007"), "007", "soap", 200, True),
    (BASE.format(url="/products/soap?id=12ab"), "12", "soap", 200, True),
    (BASE.format(url="/products/soap?id=7&x=1"), "7", "soap", 200, True),
    (BASE.format(url="/products/soap?x=1&id=7"), None, None, 200, True),
    (BASE.format(url="/products/soap/?id=7"), None, None, 200, True),
    (BASE.format(url="/Products/soap?id=7"), None, None, 200, True),
    (BASE.format(url="/v2/products/soap?id=7").replace(" 200 ", " 404 "), "7", "soap", 404, True),
    (BASE.format(url="/cart") + ' "http://shop.example/products/soap?id=9" "ua"', "9", "soap", 200, True),
    (BASE.format(url="/cart").replace("HTTP/1.1", "HTTP/2.0").replace(" 200 ", " 500 "), None, None, None, True),
    (BASE.format(url="/cart").replace(" 200 ", " 5001 "), None, None, 500, False),
    (BASE.format(url="/cart").replace(" 200 10", " 304 -"), None, None, 304, True),
    ("garbage", None, None, None, False),
    ("", None, None, None, False),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [(i, line) for i, (line, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "i int, value string")


def test_product_and_status_extraction(cases_df):
    m = product_match("value")
    got = {
        r.i: (r.pid, r.cat, r.status)
        for r in cases_df.select("i", product_id(m).alias("pid"), product_category(m).alias("cat"), http11_status("value").alias("status")).collect()
    }
    for i, (_line, pid, cat, status, _ok) in enumerate(CASES):
        assert got[i] == (pid, cat, status), CASES[i][0]


def test_access_line_pattern(cases_df):
    parsed = parse_access_log(cases_df, keep_match=True)
    got = {r.i: r.matched for r in parsed.select("i", "matched").collect()}
    for i, case in enumerate(CASES):
        assert got[i] == case[4], case[0]


def test_parsed_fields_and_nulls(spark):
    line = '2001:db8::1 id7 alice [05/Mar/2024:12:00:00 +0200] "POST /a?q=1 HTTP/1.0" 503 99999999999999999999 "ref" "ua x"'
    row = parse_access_log(spark.createDataFrame([(line,)], "value string")).first()
    assert row.client_ip == "2001:db8::1"
    assert row.ident == "id7" and row.auth_user == "alice"
    assert row.ts == dt.datetime(2024, 3, 5, 10, 0)
    assert (row.method, row.url, row.protocol, row.status) == ("POST", "/a?q=1", "HTTP/1.0", 503)
    assert row.size_bytes is None  # too large for BIGINT
    assert row.is_valid is True


@pytest.mark.parametrize(
    "time_text, expected",
    [
        ("05/Mar/2024:12:00:00 +0200", dt.datetime(2024, 3, 5, 10, 0)),
        ("05/mar/2024:12:00:00 -0500", dt.datetime(2024, 3, 5, 17, 0)),
        ("31/Feb/2024:12:00:00 +0000", None),
        ("05/mars/2024:12:00:00 +0000", None),
        ("5/Mar/2024:12:00:00 +0000", None),
    ],
)
def test_time_parsing(spark, time_text, expected):
    line = f'192.0.2.4 - - [{time_text}] "GET / HTTP/1.1" 200 1'
    row = parse_access_log(spark.createDataFrame([(line,)], "value string"), keep_match=True).first()
    assert row.ts == expected
    assert row.is_valid is (expected is not None)
    assert row.matched is True


def test_invalid_reasons(spark):
    lines = [
        ("",),
        ("junk",),
        ('192.0.2.4 - - [31/Feb/2024:12:00:00 +0000] "GET / HTTP/1.1" 200 1',),
        ('192.0.2.4 - - [01/Feb/2024:12:00:00 +0000] "GET / HTTP/1.1" 200 1\r',),
        (' 192.0.2.4 - - [01/Feb/2024:12:00:00 +0000] "GET / HTTP/1.1" 200 1',),
    ]
    parsed = parse_access_log(spark.createDataFrame(lines, "value string"), keep_match=True)
    got = [r.reason for r in parsed.select(invalid_reason().alias("reason")).collect()]
    assert got == ["empty", "no_match", "bad_time", None, "no_match"]


def test_strip_cr_drops_one_carriage_return(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("\r",)], "v string")
    assert [r.s for r in df.select(strip_cr("v").alias("s")).collect()] == ["a", "a\r", "a", ""]


def test_product_path(spark):
    df = spark.createDataFrame([("x /products/skincare/toner?id=5 y",)], "v string")
    m = product_match("v")
    r = df.select(product_path(m).alias("p"), product_id(m).alias("i"), product_category(m).alias("c")).first()
    assert (r.p, r.i, r.c) == ("/products/skincare/toner", "5", "skincare")


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        r = df.select(utc_date("ts").alias("d"), F.unix_seconds(floor_time("ts", 3600)).alias("h")).first()
        assert r.d == dt.date(2024, 3, 5)
        assert r.h == int(dt.datetime(2024, 3, 5, 23, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_field = st.text(alphabet="abcdefghijklmnopqrstuvwxyz0123456789.:/?=&_-", min_size=1, max_size=20)


@settings(max_examples=25, deadline=None)
@given(
    ip=_field,
    url=_field.map(lambda s: "/" + s),
    status=st.integers(100, 599),
    size=st.one_of(st.none(), st.integers(0, 2**40)),
    seconds=st.integers(0, 10 * 365 * 86400),
    method=st.sampled_from(["GET", "POST", "HEAD"]),
)
def test_format_then_parse_round_trip(spark, ip, url, status, size, seconds, method):
    ts = dt.datetime(2020, 1, 1) + dt.timedelta(seconds=seconds)
    df = spark.createDataFrame(
        [(ip, None, None, ts, method, url, "HTTP/1.1", status, size)],
        "client_ip string, ident string, auth_user string, ts timestamp, method string, url string, protocol string, status int, size_bytes bigint",
    )
    line = format_access_log(df).select(F.col("line").alias("value"))
    back = parse_access_log(line).first()
    assert back.is_valid
    assert (back.client_ip, back.ts, back.method, back.url, back.status, back.size_bytes) == (ip, ts, method, url, status, size)
