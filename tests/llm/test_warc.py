"""Archives written and read back, and their merged index."""

from __future__ import annotations

import gzip
import hashlib
import random

from loglens.llm.warc import archive_pages, merge_runs, url_key


def made_up_pages():
    """Invented pages: copies, short and empty payloads, odd addresses, one of them very frequent."""
    rng = random.Random(5)
    copy, rows = "<p>" + "same é " * 30, []
    for i in range(200):
        html = rng.choice([copy, copy + "!", "short", "", None, f"<p>{i}</p>" + "own text\r\n\r\n" * 20])
        url = rng.choice(["http://www.b.example/x?q=1", f"https://a.example/{i}", "http://[broken", "bad\r\nurl", "", None])
        rows.append((i * 2 + 3, url, html, "clash"))
    return rows + [(1000, "http://a.example", "long " * 100_000, None), (None, "http://a.example", copy, None), rows[0]]


def test_round_trip(spark):
    rows = made_up_pages()
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(5)
    index, records = archive_pages(frame)
    first = {}
    for page_id, _, html, _ in rows:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page_id), page_id)
    expected = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        again = page_id is not None and first.get(html, page_id) != page_id
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    assert sorted(map(tuple, records.collect()), key=repr) == sorted(expected, key=repr)

    captures = index.collect()
    keys = [(r["url_key"], r["captured"], r["page_id"] is not None, r["page_id"] or 0) for r in captures]
    assert keys == sorted(keys) and sorted(k[0] for k in keys) == sorted(url_key(r[1]) for r in rows)
    whole = gzip.open(captures[0]["file"].removeprefix("file:")).read()
    assert whole.startswith(b"WARC/1.1\r\n")


def test_captures_of_one_address_are_in_order_of_time(spark):
    times = [f"2024-03-{1 + i * 7 % 20:02} 10:00:00{'.5' if i % 2 else ''}+00:00" for i in range(20)]
    pages = spark.createDataFrame([(i, "http://a.example", f"<p>{i}</p>", t) for i, t in enumerate(times)], "page_id long, url string, html string, seen string")
    index, _ = archive_pages(pages.withColumn("seen", pages["seen"].cast("timestamp")).repartition(4), time_column="seen")
    captures = index.collect()
    assert [r["page_id"] for r in captures] == sorted(range(20), key=lambda i: times[i])
    assert captures[0]["captured"] == "2024-03-01T10:00:00.000000Z"
    record = gzip.open(captures[0]["file"].removeprefix("file:")).read()
    assert b"WARC-Date: 2024-03-01T10:00:00.000000Z\r\n" in record


def test_no_pages(spark):
    index, records = archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))
    assert index.count() == records.count() == 0


def test_merging_runs():
    rng = random.Random(2)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted(rng.randrange(50) for _ in range(rng.choice([0, 1, 30]))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for r in runs for x in r)
