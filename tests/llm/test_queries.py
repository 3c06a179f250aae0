"""The corpus operators as applied to whole tables."""

from __future__ import annotations

from loglens.llm.queries import document_likelihood


def test_likelihood_depends_on_more_than_one_preceding_word(spark, tmp_path):
    texts = ["a b c", "d b e"] * 50 + ["a b e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    score = {r["doc_id"]: r["score"] for r in document_likelihood(spark, str(tmp_path)).collect()}
    # Every pair of neighbours in the last text is as frequent as those in the first.
    assert score[0] > score[100] + 0.5
