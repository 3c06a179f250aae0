"""Scores of a whole corpus against those of a model that is held in one place."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus import SCHEMA, made_up_documents
from loglens.llm.ngram_model import ngram_scorer, train_ngram_model
from loglens.llm.ngram_scores import score_corpus


@pytest.mark.parametrize(("order", "frequent"), [(1, 10**6), (2, 10**6), (3, 10**6), (3, 5), (4, 5)])
def test_same_as_model(spark, order, frequent):
    docs = spark.createDataFrame(made_up_documents(n=30), SCHEMA).select("doc_id", "text")
    docs = docs.union(docs.where("doc_id < 4"))  # ids may repeat
    learn = F.col("doc_id") % 5 != 0
    score = ngram_scorer(train_ngram_model(docs.where(learn), order))
    expected = sorted((r["doc_id"], *r["s"]) for r in docs.select("doc_id", score("text").alias("s")).collect())
    found = sorted((r["doc_id"], *r["scores"]) for r in score_corpus(docs, learn, order, frequent).collect())
    assert len(found) == len(expected)
    assert len({r[-1] for r in found}) == 1
    for x, y in zip(found, expected):
        assert x[:3] == y[:3]
        assert x[3:5] == pytest.approx(y[3:], rel=1e-9)


def test_only_texts_and_nothing_learned(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    rows = score_corpus(docs, F.lit(False)).select("scores.*").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 0.0, 0.0, 0), (3, 0, 0.0, 0.0, 0)]


def test_without_texts(spark):
    assert score_corpus(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
