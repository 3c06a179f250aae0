"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from corpus import SCHEMA, made_up_documents
from loglens.llm.bpe import Encoder, Vocabulary, bpe_decoder, default_tokenizer
from loglens.llm.queries import tokenized_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_tokenizer()


def library_ids(tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    return library, lambda t: library.encode(t, add_special_tokens=False).ids


def odd_texts() -> list[str]:
    """Invented strings that are hard to tokenise."""
    rng = random.Random(4)
    pick = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    texts = ["", " ", "<|endoftext|>A<|STARTOFTEXT|><|startoftext|>", "<|endoftext|", "I'll they'RE 's''s", "日本語のテキスト" * 40, "ΑΣ İ ǅ é é́ ́"]
    texts += ["a\tb\x0b\x1c\x85\xa0 c\r\n", "🙂🙂👩‍👩‍👧", "x" * 3000, "\x00\x01", "12345 ½ ² ٣"]
    texts += [pick("abcdefghilmnoprstuwy", rng.randint(1, 80)) for _ in range(300)]
    return texts + [pick("etaoin shrdlu'.-", rng.randint(1, 200)) for _ in range(300)]


def test_every_character(tokenizer_file):
    _, ids = library_ids(tokenizer_file)
    encoder = Encoder(Vocabulary(tokenizer_file))
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(0, 0x3000) if not 0xD800 <= c < 0xE000] + odd_texts()
    packed = encoder.encode(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [ids(t) for t in texts]


def test_whole_table_as_library(spark, tokenizer_file, tmp_path):
    library, ids = library_ids(tokenizer_file)
    rows = made_up_documents() + [(50_000 + i, t, None, None, None, None) for i, t in enumerate(odd_texts())]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = set()
    for doc_id, text, *_ in rows:
        found = ids(text or "")
        decoded = library.decode(found, skip_special_tokens=False)
        want.add((doc_id, len(found), sha(np.array(found, "<u4").tobytes()), sha(decoded.encode())))
    result = tokenized_documents(spark, str(tmp_path))
    assert {tuple(r) for r in result.collect()} == want
    assert result.where("false").count() == 0


def test_unknown_and_missing_ids(spark, tokenizer_file):
    vocabulary = Vocabulary(tokenizer_file)
    known = next(iter(vocabulary.tokens))
    rows = [(np.array([known, 10**9, known], "<u4").tobytes(),), (None,)]
    decode = bpe_decoder(spark, vocabulary)
    out = [r[0] for r in spark.createDataFrame(rows, "ids binary").select(decode("ids")).collect()]
    assert out == [f"{vocabulary.tokens[known]} {vocabulary.tokens[known]}", ""]


def test_other_kinds_of_files(tokenizer_file):
    with pytest.raises(ValueError):
        Vocabulary(os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_50k.json"))
