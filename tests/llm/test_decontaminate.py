"""Benchmark passages against a search for every window, word by word."""

from __future__ import annotations

import re

import pandas as pd

from corpus import SCHEMA, made_up_documents
from loglens.llm import decontaminate
from loglens.llm.decontaminate import passage_finder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def brute_force(text, items, size):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        parts = words_of(item)
        if not parts:
            continue
        n = min(size, len(parts))
        windows = {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.update([] if item_id is None else [str(item_id)])
    return len(words), len(hit), sorted(found)


def check(spark, size, **options):
    rows = made_up_documents()
    texts = [r[1] for r in rows if r[1]]
    items = [(i, " ".join(t.split()[3:40]).upper()) for i, t in enumerate(texts[:25])]
    items += [(90, "One"), (91, None), (92, ""), (93, "..."), (None, texts[3]), (0, items[0][1]), (94, texts[8] + " unseen")]
    find = passage_finder(spark.createDataFrame(items, "item_id long, text string"), size, **options)
    out = spark.createDataFrame(rows, SCHEMA).select("text", find("text").alias("hit")).collect()
    assert len(out) == len(rows)
    for r in out:
        hit = r["hit"]
        assert (hit["n_words"], hit["n_hit"], sorted(hit["items"])) == brute_force(r["text"], items, size)
        covered = [w for s in hit["spans"] for w in words_of(r["text"][s["start"] : s["end"]])]
        assert len(covered) == hit["n_hit"]
    assert any(r["hit"]["n_hit"] for r in out)


def test_same_as_plain_search(spark):
    check(spark, 13)
    check(spark, 3)


def test_items_split_over_several_automata(spark):
    check(spark, 13, slice_items=9)


def test_automata_are_built_once_per_batch(spark, monkeypatch):
    built, automaton = [], decontaminate.ahocorasick.Automaton
    monkeypatch.setattr(decontaminate.ahocorasick, "Automaton", lambda: built.append(1) or automaton())
    items = spark.createDataFrame([(i, f"item {i}") for i in range(20)], "item_id long, text string")
    find = passage_finder(items, slice_items=5)
    out = pd.concat(find.func(iter([pd.Series([f"an item {i}" for i in range(20)])])))
    assert list(out["items"]) == [[str(i)] for i in range(20)]
    assert len(built) == 4


def test_no_items(spark):
    find = passage_finder(spark.createDataFrame([], "item_id long, text string"))
    hit = spark.createDataFrame([("a b",), (None,)], "text string").select(find("text").alias("h")).collect()
    assert [(r["h"]["n_words"], r["h"]["n_hit"], r["h"]["items"]) for r in hit] == [(2, 0, []), (0, 0, [])]
