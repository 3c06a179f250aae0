"""The quality classifier on held-out texts."""

from __future__ import annotations

import random

from loglens.llm.quality import quality_scorer


def made_up_labelled(n=600):
    """Invented clean sentences (1) and texts with symbols, stutter or menus (0)."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abdeinorst", k=rng.randint(2, 8)))
    spoil = [lambda w: w + "$$$", lambda w: w + " |", lambda w: " ".join([w] * 9)]
    rows = []
    for i in range(n):
        words, good = [word() for _ in range(rng.randint(20, 90))], rng.random() < 0.8
        rows.append((i, " ".join(words if good else map(rng.choice(spoil), words)) + ".", int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_labelled()
    schema = "doc_id long, text string, quality int"
    odd = [(None, "no id", 1), (9001, None, 1), (9002, "", 1), (9003, "no label", None), (9004, "x " * 50_000, 0), rows[0]]
    labelled = spark.createDataFrame(rows[:400] + odd, schema)
    score = quality_scorer(labelled.drop("quality"), labelled.drop("text"))
    out = spark.createDataFrame(rows[400:], schema).select("quality", score("text").alias("s")).collect()
    assert sum((r["s"] >= 0.7) == r["quality"] for r in out) >= 0.95 * len(out)
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(score("text").alias("s")).collect()
    assert empty[0]["s"] == empty[1]["s"] and 0 <= empty[0]["s"] <= 1


def test_without_labels_every_text_scores_one_half(spark):
    score = quality_scorer(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int"))
    assert spark.createDataFrame([("a b",)], "text string").select(score("text")).first()[0] == 0.5
