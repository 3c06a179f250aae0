"""Line deduplication against a plain Python version."""

from __future__ import annotations

from corpus import SCHEMA, WHITE, made_up_documents
from loglens.llm import line_dedup
from loglens.llm.line_dedup import drop_repeated_lines

ASCII_LOWER = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)


def brute_force(rows, min_chars=10):
    key = lambda line: line.strip(WHITE).translate(ASCII_LOWER)
    first = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    keeps = lambda d, k: d is None or len(k) < min_chars or first[k] == d
    return sorted(((r[0], [x for x in (r[1] or "").split("\n") if keeps(r[0], key(x))]) for r in rows), key=repr)


def result(spark, rows):
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert out.columns[:6] == ["doc_id", "text", "lang", "source", "n_chars", "keep"]
    return sorted(((r["doc_id"], list(r["lines_after"])) for r in out.collect()), key=repr)


def test_same_as_plain_python(spark):
    rows = made_up_documents()
    rows += [rows[5], (None, rows[5][1], None, None, None, None), (rows[6][0], "another text\nunder a used id", None, None, None, None)]
    assert result(spark, rows) == brute_force(rows)


def test_without_hot_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", 1)
    rows = made_up_documents(seed=8)
    assert result(spark, rows) == brute_force(rows)


def test_many_lines_in_one_document(spark):
    text = "\n".join(f"line number {i}" for i in range(500))
    rows = [(1, "line number 70\nline number 499", "", "", 1, ""), (2, text, "", "", 1, "")]
    assert result(spark, rows) == brute_force(rows)


def test_no_documents(spark):
    assert result(spark, []) == []
