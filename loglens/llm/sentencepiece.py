"""Encode texts with a SentencePiece vocabulary, and decode them.

Every distinct word is encoded once, relationally: its substrings are joined to the
table of pieces, which gives a lattice of the pieces it could be made of.  A fold over
those finds the path with the best score (Viterbi) for a unigram model; for a model of
byte-pair merges it merges characters in the order of the pieces' scores.  Texts are then
put together from their words' results, which workers map into memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.hash_arrays import HashArrays, hash_arrays

# What stands for a space in pieces.  Each word brings the spaces before it; it is named without the first of them.
SPACE = "▁"
WORD = re.compile(" ( *[^ ]*)")
# Borders between characters are the bits of a long; longer words are merged by the workers.
LONGEST = 62
SLICE, CACHED = 100, 100_000


# How much worse than the worst piece a unigram model scores a character that is none.
UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """The pieces of a model file: ids, scores or merge order, and the bytes that unknown characters fall back to.

    Models of type unigram and BPE are taken, if they keep spaces as they are and no piece
    has one after another character; others raise ``ValueError``.
    """

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model, settings = SentencePieceProcessor(model_file=model_file), sentencepiece_model_pb2.ModelProto()
        settings.ParseFromString(model.serialized_model_proto())
        kinds = settings.trainer_spec
        self.unigram = kinds.model_type == kinds.UNIGRAM
        if not self.unigram and kinds.model_type != kinds.BPE:
            raise ValueError(f"{model_file} holds neither a unigram nor a BPE model")
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special and not model.is_byte(i)}
        normal = settings.normalizer_spec
        if normal.remove_extra_whitespaces or not normal.add_dummy_prefix or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{model_file} changes spaces, or has pieces of several words")
        self.score = {p: model.get_score(i) for p, i in self.ids.items()} if self.unigram else {}
        self.unknown_score = min(self.score.values(), default=0.0) - UNKNOWN_PENALTY
        order = {s: n for n, s in enumerate(sorted({model.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = {p: order[model.get_score(i)] for p, i in self.ids.items() if len(p) > 1}
        self.longest = max(map(len, self.ids), default=1)
        self.pieces = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.unknown = model.unk_id()

    def split(self, word: str) -> list[str]:
        """The pieces of one word, by the fold that ``word_borders`` does in Spark."""
        return self._best_path(word) if self.unigram else self._merged(word)

    def _best_path(self, word: str) -> list[str]:
        best, came = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        for a in range(len(word)):
            for b in range(a + 1, min(a + self.longest, len(word)) + 1):
                score = self.score.get(word[a:b], self.unknown_score if b == a + 1 else None)
                if score is not None and best[a] + score > best[b]:
                    best[b], came[b] = best[a] + score, a
        pieces, b = [], len(word)
        while b:
            pieces.append(word[came[b] : b])
            b = came[b]
        return pieces[::-1]

    def _merged(self, word: str) -> list[str]:
        edges = ((self.rank.get(word[a:b]), b, -a) for a in range(len(word)) for b in range(a + 2, min(a + self.longest, len(word)) + 1))
        border = bytearray(b"\1" * (len(word) + 1))
        for _, b, a in sorted(e for e in edges if e[0] is not None):
            a = -a
            if border[a] and border[b] and border.count(1, a + 1, b) == 1:
                border[a + 1 : b] = bytes(b - a - 1)
        cuts = [i for i, x in enumerate(border) if x]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]


class PieceCodes(dict):
    """The ids of pieces as packed 32-bit numbers.

    A character that is no piece has those of its bytes, or the unknown id in a model without bytes.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__((p, np.int32(i).tobytes()) for p, i in vocabulary.ids.items())
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        v = self.vocabulary
        return np.array([v.bytes.get(b, v.unknown) for b in piece.encode()] if v.bytes else [v.unknown], np.int32).tobytes()

    def of(self, pieces: list[str]) -> bytes:
        """The ids of a word's pieces; unknown characters in a row count as one."""
        if self.vocabulary.bytes:
            return b"".join([self[p] for p in pieces])
        return b"".join([self[p] for i, p in enumerate(pieces) if p in self or i == 0 or pieces[i - 1] in self])


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain(text: Column) -> Column:
    """A text whose own marks of spaces are spaces; NULL is an empty text."""
    return F.coalesce(F.replace(text, F.lit(SPACE), F.lit(" ")), F.lit(""))


def word_borders(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each distinct word of ``text`` that has pieces to join, where its pieces meet: ``(key, borders)``.

    Bit i of ``borders`` is set if a piece starts at character i.  For a unigram model they
    are those of the path with the best sum of scores.  Otherwise a piece of the lattice is taken if both its ends are borders by then, with one border between them; in the order of
    scores, then of where pieces end, the shortest first, that gives the merges of byte-pair encoding.
    """
    spark = texts.sparkSession
    text = plain(F.col("text"))
    # Most words follow a single space; only texts with others are searched by pattern.
    spaced = F.concat(F.lit(" "), text)
    more = F.regexp_extract_all(spaced, F.lit(" ( +[^ ]*)"), F.lit(1))
    after_more = F.when(spaced.contains("  "), more).otherwise(F.array().cast("array<string>"))
    names = texts.select(F.explode(F.concat(F.split(text, " "), after_more)).alias("name"))
    names = names.where(F.char_length("name").between(1, LONGEST - 1)).distinct()
    words = names.select(F.concat(F.lit(SPACE), F.replace("name", F.lit(" "), F.lit(SPACE))).alias("word")).select(F.xxhash64("word").alias("key"), "word")
    # Few bytes, but much work: adaptive execution would put them into too few tasks.
    words = words.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
    if vocabulary.unigram:
        return _best_borders(words, vocabulary)
    starts = words.withColumn("a", F.explode(F.expr("sequence(0, char_length(word) - 2)")))
    spans = starts.withColumn("b", F.explode(F.expr(f"sequence(a + 2, least(a + {vocabulary.longest}, char_length(word)))")))
    # The vocabulary is fixed and small, whatever the corpus.
    pieces = F.broadcast(spark.createDataFrame(list(vocabulary.rank.items()), "piece string, rank long"))
    # One number per edge, which sorts by rank, then by end, then the shortest first.
    edges = (
        spans.select("key", "a", "b", F.expr("substring(word, a + 1, b - a)").alias("piece"))
        .join(pieces, "piece")
        .select("key", F.expr("shiftleft(rank, 12) + 64 * b + 63 - a").alias("edge"))
    )
    # Shifts go by the last six bits of a number, which are b here, and a or 63 - a.
    e, b = "cast(e AS int)", "cast(shiftright(e, 6) AS int)"
    inside = f"(shiftleft(1L, {b}) - shiftleft(2L, 63 - {e}))"
    fits = f"shiftleft(s, {e}) < 0 AND shiftright(s, {b}) & 1 = 1 AND bit_count(s & {inside}) = 1"
    merge = f"(s, e) -> if({fits}, s & ~{inside}, s)"
    return edges.groupBy("key").agg(F.expr("collect_list(edge)").alias("edges")).select("key", F.expr(f"aggregate(sort_array(edges), -1L, {merge})").alias("borders"))


def _best_borders(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Viterbi over the lattice of each word.

    The fold takes pieces by where they start.  For every place in the word it holds the best
    score of a path up to there, and the starts of that path's pieces as bits.  Of equal scores
    the one with the longest last piece stays.
    """
    starts = words.withColumn("a", F.explode(F.expr("sequence(0, char_length(word) - 1)")))
    spans = starts.withColumn("b", F.explode(F.expr(f"sequence(a + 1, least(a + {vocabulary.longest}, char_length(word)))")))
    # The vocabulary is fixed and small, whatever the corpus.
    pieces = F.broadcast(words.sparkSession.createDataFrame(list(vocabulary.score.items()), "piece string, score double"))
    edges = (
        spans.withColumn("piece", F.expr("substring(word, a + 1, b - a)"))
        .join(pieces, "piece", "left")
        .where("score IS NOT NULL OR b = a + 1")
        .select("key", F.struct("a", "b", F.coalesce("score", F.lit(vocabulary.unknown_score)).alias("score")).alias("edge"))
    )
    none = "named_struct('score', double('-infinity'), 'starts', 0L)"
    first = f"transform(sequence(0, array_max(edges.b)), i -> if(i = 0, named_struct('score', 0D, 'starts', 0L), {none}))"
    better = "i = e.b AND s[e.a].score + e.score > x.score"
    path = "named_struct('score', s[e.a].score + e.score, 'starts', s[e.a].starts | shiftleft(1L, e.a))"
    fold = f"aggregate(sort_array(edges), {first}, (s, e) -> transform(s, (x, i) -> if({better}, {path}, x)), s -> element_at(s, -1).starts)"
    return edges.groupBy("key").agg(F.collect_list("edge").alias("edges")).select("key", F.expr(fold).alias("borders"))


@lru_cache(maxsize=65_536)
def _cuts(borders: int) -> list[slice]:
    """The pieces between the bits of ``borders``; many words are cut alike."""
    at = [i for i in range(borders.bit_length()) if borders >> i & 1]
    return list(map(slice, at, at[1:]))


def _encoded(texts: list[str], codes: PieceCodes, borders: HashArrays, known: dict[str, bytes], older: dict[str, bytes]) -> list[np.ndarray]:
    """The ids of each text; words of ``older`` texts come back to the ``known`` ones when they are met again."""
    words = [(WORD.findall(f" {t}") if "  " in t or t[0] == " " else t.split(" ")) if t else [] for t in texts]
    names = set(chain.from_iterable(words)).difference(known)
    known.update([(n, older[n]) for n in names if n in older])
    names = list(names.difference(known))
    new = [SPACE + n.replace(" ", SPACE) for n in names]
    found = borders.find(np.array([xxhash.xxh64_intdigest(w, 42) for w in new], np.uint64).view(np.int64), "borders") if new else ((), ())
    for name, w, there, bits in zip(names, new, *(x.tolist() for x in found) if new else found):
        if len(w) > LONGEST:
            pieces = codes.vocabulary.split(w)
        elif there:
            end = 1 << len(w)
            pieces = [w[c] for c in _cuts(bits & (end - 1) | end)]
        else:
            pieces = list(w)
        known[name] = codes.of(pieces)
    return [np.frombuffer(b"".join(map(known.__getitem__, ws)), np.int32) for ws in words]


def _decoded(ids: np.ndarray, pieces: np.ndarray) -> str:
    """The text of piece ids, without the space put first; the last of ``pieces`` is empty and stands for ids of none."""
    known = np.where((ids >= 0) & (ids < len(pieces)), ids, len(pieces) - 1)
    return b"".join(pieces[known])[1:].decode("utf-8", "replace")


def _piece_table(vocabulary: Vocabulary) -> np.ndarray:
    table = np.full(max(vocabulary.pieces, default=0) + 2, b"", object)
    for i, piece in vocabulary.pieces.items():
        table[i] = piece
    return table


def piece_encoder(texts: DataFrame, vocabulary: Vocabulary, check: bool = False):
    """A function of a text column that gives the ids of its pieces, for the texts in ``texts (text)``.

    They are those that the SentencePiece library gives for the model.  NULL and empty
    texts have none.  With ``check`` it gives a struct of ``piece_ids`` and ``restored``,
    whether decoding them in the same worker gave the text back, but for marks of spaces.
    """
    borders = hash_arrays(word_borders(texts, vocabulary), {"borders": "int64"}, "word-borders")
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, _piece_table(vocabulary)))

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bytes] = {}
        older: dict[str, bytes] = {}
        vocabulary, pieces = shared.value
        codes = PieceCodes(vocabulary)
        for b in batches:
            out, back = [np.zeros(0, np.int32)], []
            for i in range(0, len(b), SLICE):
                if len(known) > CACHED:
                    known, older = {}, known
                part = b.slice(i, SLICE).to_pylist()
                ids = _encoded(part, codes, borders, known, older)
                out += ids
                back += [_decoded(x, pieces) == t if check else None for x, t in zip(ids, part)]
            ends = np.cumsum([len(x) for x in out], dtype=np.int32)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, np.concatenate(out)), pa.array(back, pa.bool_())], ["piece_ids", "restored"])

    return lambda text: encode(plain(text)) if check else encode(plain(text))["piece_ids"]


def piece_decoder(vocabulary: Vocabulary, texts: DataFrame):
    """A function of a column of piece ids that gives the text back.

    It is the encoded text, but for the marks of spaces that the text had itself: they
    come back as spaces.  Ids of no piece are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_piece_table(vocabulary))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        none = np.zeros(0, np.int64)
        return pd.Series([_decoded(none if x is None else x, shared.value) for x in ids], dtype=object)

    return decode
