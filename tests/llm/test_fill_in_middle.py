"""Cuts against a plain list of units, and texts got back from every form."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from corpus import SCHEMA, made_up_documents
from loglens.llm.fill_in_middle import STEP, SkipList, fill_in_middle, restore_order
from loglens.llm.queries import rearranged_documents

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def test_every_rank_of_a_long_text():
    # Invented text with characters outside the basic plane, long enough for three lanes.
    rng = random.Random(3)
    text = "".join(rng.choices(["ab", "Z", " ", "é", "🙂", "\n", "1"], k=STEP**2 * 3))
    units, chars = SkipList(text), 0
    assert len(units.lanes) == 3
    for rank, unit in enumerate(UNIT.findall(text)):
        assert units.chars_before(rank) == chars
        chars += len(unit)
    assert units.units == rank + 1 and units.chars_before(rank + 1) == len(text)
    assert SkipList("").units == SkipList("").chars_before(0) == 0


def expected(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_same_as_plain_cuts_and_back(spark, tmp_path):
    # Made-up texts, some holding markers or pieces of them.
    marked = ["a<P>b", "<S>", "x <M", "P> <", "<<>S>", "🙂 é" * 9, "<P<S"] * 6
    rows = made_up_documents() + [(20_000 + i, t, None, None, None, None) for i, t in enumerate(marked)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("cuts", F.lit("clash"))
    cut = docs.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("f")).select("*", "f.*")
    out = cut.withColumn("back", restore_order(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows) and {r["form"] for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], r["text"] or "")
        assert r["back"] == (r["text"] or "")

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {(i, *e[:4], sha(e[4]), sha(t or "")) for i, t, *_ in rows for e in [expected(i, t or "")]}
    assert {tuple(r) for r in rearranged_documents(spark, str(tmp_path)).collect()} == want


def test_no_rows_and_no_key(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    cut = docs.select(fill_in_middle(F.col("text"), F.col("doc_id")).alias("f"))
    assert cut.distinct().count() == 1
    assert cut.where("false").count() == 0
