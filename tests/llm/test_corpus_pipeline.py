"""Stages of the corpus pipeline, and all of them together, on odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import (
    drop_contaminated_documents,
    drop_lines_seen_before,
    keep_good_documents,
    keep_one_of_near_duplicates,
    run,
)


def test_one_row_of_near_duplicates_stays_whatever_the_ids(spark):
    rng = random.Random(3)
    # Invented texts of random words; those with " end" are near copies.
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400)) for _ in range(4))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c), (3, c), (None, a), (None, d), (None, d), (None, d + " end")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    out = keep_one_of_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    kept = [(r["doc_id"], r["text"].removesuffix(" end"), r["row"]) for r in out.collect()]
    assert sorted(kept, key=repr) == sorted([(1, a, "kept"), (2, b, "kept"), (3, c, "kept"), (None, d, "kept")], key=repr)


def odd_documents(spark):
    """Invented documents with NULLs, empty texts, repeated rows, and columns whose names could clash."""
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n)) + "."
    shared, item = "This line stands in many documents.", words(20)
    texts = [None, None, "", " ", "\n", words(60), words(60)] + [words(60) + "\n" + shared for _ in range(6)] + [words(40) + " " + item, item]
    rows = [(i, t, "en", "web", None if t is None else len(t), "clash", i, None) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], rows[0], (None, words(50), None, None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, lines_after string, `a.b` long, others string"
    return spark.createDataFrame(rows, schema), shared, item


def tables(spark, folder, item: str) -> str:
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(13)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def rows_of(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


def test_quality_stage_judges_rows_by_their_texts(spark, tmp_path):
    docs, _, item = odd_documents(spark)
    kept = keep_good_documents(spark, docs, tables(spark, tmp_path, item))
    assert kept.columns == docs.columns
    # All labels are good, so whatever has words stays, repeated rows with it.
    assert rows_of(kept.where("text LIKE '%.%'")) == rows_of(docs.where("text LIKE '%.%'"))
    assert not rows_of(kept) - rows_of(docs)


def test_line_stage_changes_text_and_length_only(spark, tmp_path):
    docs, shared, _ = odd_documents(spark)
    docs = docs.where("doc_id IS NULL OR doc_id <> 5").cache()
    kept = drop_lines_seen_before(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert kept.where(kept["text"].contains(shared)).count() == 1
    same = ["doc_id", "lang", "source", "lines_after", "`a.b`", "others"]
    assert rows_of(kept.select(*same)) == rows_of(docs.select(*same))
    for r in kept.where("text IS NOT NULL AND n_chars IS NOT NULL").collect():
        assert r["n_chars"] == len(r["text"])
    assert kept.where("text IS NULL").count() == docs.where("text IS NULL").count()


def test_near_duplicate_stage_keeps_other_columns(spark):
    docs, _, _ = odd_documents(spark)
    kept = keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert not rows_of(kept) - rows_of(docs.distinct()) and kept.where("doc_id = 5").count() == 1


def test_contaminated_documents_go(spark, tmp_path):
    docs, _, item = odd_documents(spark)
    kept = drop_contaminated_documents(spark, docs, tables(spark, tmp_path, item))
    assert rows_of(kept) == rows_of(docs.where(~F.coalesce(docs["text"].contains(item), F.lit(False))))


def test_whole_run(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor

    docs, shared, item = odd_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = run(spark, tables(spark, tmp_path, item)).collect()
    decode = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).decode
    texts = {decode(list(r["piece_ids"])) for r in out}
    assert sum(shared in t for t in texts) == 1 and not any(item in t for t in texts)
    assert {5, 6, 7, 12}.issubset({r["doc_id"] for r in out}) and len({r["doc_id"] for r in out}) == len(out)
