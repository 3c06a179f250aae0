"""Piece ids against the SentencePiece library, and texts got back from them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import SCHEMA, made_up_documents
from loglens.llm import sentencepiece
from loglens.llm.sentencepiece import SPACE, Vocabulary, default_model, piece_decoder, piece_encoder


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_model()


def odd_texts():
    """Invented strings that are hard to tokenise."""
    rng = random.Random(4)
    pick = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    texts = ["   ", " a  b   c ", "\t\n x \r", "<s> </s> <0x41> <unk>", SPACE + "a" + SPACE, "\x00\x01", "日本語のテキスト", "🙂🙂 é́", "a" * 3000]
    texts += [pick("abcdefghilmnoprstuwy", rng.randint(1, 80)) for _ in range(300)]
    texts += [pick("etaoin shrdlu", rng.randint(1, 200)) for _ in range(300)]
    return texts + [pick(" =-_.(){};:/0123456789\n", rng.randint(1, 90)) for _ in range(100)] + [" " * n + "x" for n in range(40)]


def test_same_as_library_and_back(spark, model):
    from sentencepiece import SentencePieceProcessor

    library, vocabulary = SentencePieceProcessor(model_file=model), Vocabulary(model)
    rows = made_up_documents() + [(50_000 + i, t, None, None, None, None) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, SCHEMA)
    encode, decode = piece_encoder(docs, vocabulary), piece_decoder(vocabulary, docs)
    out = docs.select("text", encode(F.col("text")).alias("ids")).select("text", "ids", decode("ids").alias("back")).collect()
    assert len(out) == len(rows)
    wrong = [r["text"] for r in out if r["ids"] != library.encode(r["text"] or "")]
    assert not wrong
    assert all(r["back"] == (r["text"] or "").replace(SPACE, " ") for r in out)
    checked = piece_encoder(docs, vocabulary, check=True)
    assert docs.select(checked(F.col("text")).alias("e")).where("e.restored").count() == len(rows)


def unigram_model(folder, with_bytes):
    """A small model whose pieces and scores are made up for the test; sums of the scores are exact."""
    from sentencepiece import sentencepiece_model_pb2

    rng = random.Random(8)
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model.trainer_spec.UNIGRAM, with_bytes
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    pieces = {SPACE, SPACE * 2, "日本", "本語", "語", "テキスト"} | set("etaoinshrdlu")
    while len(pieces) < 400:
        pieces.add(rng.choice(["", SPACE]) + "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 4))))
    kinds = model.SentencePiece
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for b in range(256 if with_bytes else 0):
        model.pieces.add(piece=f"<0x{b:02X}>", score=0, type=kinds.BYTE)
    for p in sorted(pieces):
        model.pieces.add(piece=p, score=-rng.randint(2**10, 2**13) / 2**10, type=kinds.NORMAL)
    path = folder / f"unigram-{with_bytes}.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("with_bytes", [True, False])
def test_best_paths_of_a_unigram_model(spark, tmp_path, with_bytes):
    from sentencepiece import SentencePieceProcessor

    path = unigram_model(tmp_path, with_bytes)
    library, vocabulary = SentencePieceProcessor(model_file=path), Vocabulary(path)
    texts = [None, "", *odd_texts(), "日本語テキスト" * 40]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    out = docs.select("text", piece_encoder(docs, vocabulary)(F.col("text")).alias("ids")).collect()
    assert len(out) == len(texts)
    assert not [r["text"] for r in out if r["ids"] != library.encode(r["text"] or "")]


def test_no_texts(spark, model):
    docs = spark.createDataFrame([], SCHEMA)
    assert docs.select(piece_encoder(docs, Vocabulary(model))(F.col("text"))).count() == 0


def test_words_met_before_are_not_encoded_again():
    one, two = (np.array([i], np.int32).tobytes() for i in (1, 2))
    known, older = {"a": one}, {"b": two, "c": one}
    ids = sentencepiece._encoded(["a b b"], None, None, known, older)  # has no pieces or borders to encode with
    assert [x.tolist() for x in ids] == [[1, 2, 2]] and known == {"a": one, "b": two}
