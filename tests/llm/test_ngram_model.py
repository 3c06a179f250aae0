"""The language model against the textbook formulas over plain dictionaries."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from corpus import SCHEMA, made_up_documents
from loglens.llm.ngram_model import _discounts, ngram_scorer, train_ngram_model

LOWER = {c: c + 32 for c in range(65, 91)}


def tokens_of(text):
    return [w.encode() for w in (text or "").translate(LOWER).split()] + ["end"]


def plain_model(texts, order):
    """Probability of a token after its context, by interpolated modified Kneser-Ney."""
    counts = [Counter() for _ in range(order)]
    for t in texts:
        padded = ["start"] * (order - 1) + tokens_of(t)
        counts[-1].update(tuple(padded[i - order + 1 : i + 1]) for i in range(order - 1, len(padded)))
    for n in range(order - 1, 0, -1):
        counts[n - 1] = Counter(g[1:] for g in counts[n])
    discounts = [_discounts([sum(c == k for c in level.values()) for k in (1, 2, 3, 4)]) for level in counts]
    followers = [defaultdict(list) for _ in range(order)]
    for level, by in zip(counts, followers):
        for g, c in level.items():
            by[g[:-1]].append(c)

    def p(gram):
        n = len(gram)
        if not n:
            return 1 / (len(counts[0]) + 1)
        after, d = followers[n - 1][gram[:-1]], discounts[n - 1]
        if not after:
            return p(gram[1:])
        c = counts[n - 1][gram]
        return (c - d[min(c, 3)] + sum(d[min(x, 3)] for x in after) * p(gram[1:])) / sum(after)

    return p


@pytest.mark.parametrize("order", [1, 2, 3])
def test_same_as_formulas(spark, order):
    rows = made_up_documents(n=30)
    rows = [r for r in rows if r[1] is None or "\x1c" not in r[1]]
    train = [r for r in rows if r[0] % 5]
    p = plain_model([r[1] for r in train], order)
    score = ngram_scorer(train_ngram_model(spark.createDataFrame(train, SCHEMA), order))
    out = spark.createDataFrame(rows, SCHEMA).select("text", score("text").alias("s")).collect()
    seen = Counter(t for r in train for t in tokens_of(r[1]))
    for r in out:
        tokens = tokens_of(r["text"])
        padded = ["start"] * (order - 1) + tokens
        expected = sum(math.log10(p(tuple(padded[i : i + order]))) for i in range(len(tokens)))
        base = sum(math.log10((seen[t] + 1) / (seen.total() + len(seen) + 1)) for t in tokens)
        assert (r["s"]["n_tokens"], r["s"]["n_known"]) == (len(tokens), sum(t in seen for t in tokens))
        assert r["s"]["score"] == pytest.approx(expected, rel=1e-9)
        assert r["s"]["base_score"] == pytest.approx(base, rel=1e-9)


def test_chances_of_all_followers_sum_to_one():
    p = plain_model(["a b a b c", "b a d", "a a a"], 2)
    words = [b"a", b"b", b"c", b"d", "end", "never seen"]
    assert sum(p((b"a", w)) for w in words) == pytest.approx(1)


def test_without_training_texts(spark):
    score = ngram_scorer(train_ngram_model(spark.createDataFrame([], SCHEMA)))
    row = spark.createDataFrame([("a b",)], "text string").select(score("text").alias("s")).first()["s"]
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (3, 0, 0.0, 0.0)
