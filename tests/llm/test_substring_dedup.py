"""Passage deduplication against a search for every window."""

from __future__ import annotations

from corpus import SCHEMA, WHITE, made_up_documents
from loglens.llm import substring_dedup
from loglens.llm.substring_dedup import drop_repeated_passages


def words_of(text):
    for w in WHITE:
        text = (text or "").replace(w, " ")
    return [w for w in text.split(" ") if w]


def brute_force(rows, window):
    first = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        for i in range(len(words) - window + 1):
            if doc_id is not None:
                key = tuple(words[i : i + window])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text, *_ in rows:
        words, gone = words_of(text), set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def result(spark, rows, window):
    out = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()
    return sorted(((r["doc_id"], r["passages"]["n_words"], r["passages"]["n_removed"], r["passages"]["kept"]) for r in out), key=repr)


def test_same_as_plain_search(spark):
    rows = made_up_documents()
    rows += [rows[5], (None, rows[5][1], None, None, None, None), (rows[6][0], "another text " * 40, None, None, None, None)]
    expected = brute_force(rows, 50)
    assert sum(r[2] > 0 for r in expected) > 10
    assert result(spark, rows, 50) == expected


def test_hot_minimisers_and_short_windows(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT", 3)
    monkeypatch.setattr(substring_dedup, "BUCKET", 40)
    rows = made_up_documents(seed=9)
    for window in (50, 7):
        assert result(spark, rows, window) == brute_force(rows, window)


def test_no_documents(spark):
    assert result(spark, [], 50) == []
