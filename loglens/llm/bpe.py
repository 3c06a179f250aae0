"""Encode texts by byte-pair encoding with a vocabulary of the tokenizers library, and decode them.

Words are merged many at a time.  Each has a segment tree over its adjacent pairs, whose root
gives the pair to merge next: the leftmost of those that come first in the list of merges.  A
merge changes at most three pairs, and so three paths from a leaf to the root.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Texts and leaves of trees that a worker handles at a time, and words that it remembers.
SLICE, LEAVES, CACHED = 200, 1 << 20, 500_000
NO_PAIR = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Vocabulary:
    """A tokenizer file: BPE over the bytes of words that a pattern finds, with a mark at the end of each word."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            settings = json.load(f)
        model, split = settings["model"], settings["pre_tokenizer"].get("pretokenizers", [{}])[0]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or split.get("behavior") != "Removed" or settings["decoder"]:
            raise ValueError(f"{tokenizer_file} isn't a BPE vocabulary with marked ends of words")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        # What finds the words of a text; the library needs no tokens for that.
        self.rules = json.dumps(settings | {"added_tokens": [], "pre_tokenizer": split, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        characters = _byte_characters()
        # The id of each byte, then those of bytes at the end of a word.
        self.byte_ids = np.array([ids[c] for c in characters] + [ids[c + end] for c in characters])
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]])
        self.size = max(self.tokens) + 1
        codes = pairs[:, 0] * self.size + pairs[:, 1]
        self.ranks = np.argsort(codes)
        self.pairs, self.merged = codes[self.ranks], pairs[:, 2]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The places of pairs in the list of merges; ``NO_PAIR`` for those that aren't in it."""
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where(self.pairs[at] == code, self.ranks[at], NO_PAIR)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The token ids of each word as little-endian 32-bit numbers; no word is empty."""
    lengths = np.array([len(w) for w in words])
    sizes = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
    found = [b""] * len(words)
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        step = max(1, LEAVES // size)
        for i in range(0, len(same), step):
            part = same[i : i + step]
            ids, ends = _merge_trees([words[w] for w in part], lengths[part], int(size), vocabulary)
            for w, start, end in zip(part.tolist(), [0, *ends], ends):
                found[w] = ids[4 * start : 4 * end]
    return found


def _merge_trees(words: list[bytes], lengths: np.ndarray, size: int, vocabulary: Vocabulary) -> tuple[bytes, list[int]]:
    """The packed token ids of words of at most ``size`` bytes, one after another, and how many there are up to each word's end.

    Word w has places w * size to w * size + size - 1.  A leaf of its tree is the pair that starts at a
    place: its rank and, in the lower half, the place.
    """
    n = len(words)
    base = np.arange(n) * size
    places = np.arange(size)
    used = places < lengths[:, None]
    symbols = np.zeros((n, size), np.int64)
    symbols[used] = np.frombuffer(b"".join(words), np.uint8)
    symbols[np.arange(n), lengths - 1] += 256
    ids = np.where(used, vocabulary.byte_ids[symbols], -1).ravel()
    place = np.arange(n * size)
    # Neighbours of each token; -1 if there is none.
    after = np.where(places + 1 < lengths[:, None], place.reshape(n, size) + 1, -1).ravel()
    before = np.where(places > 0, place.reshape(n, size) - 1, -1).ravel()

    def leaf(at: np.ndarray) -> np.ndarray:
        right = after[at]
        rank = np.where(right >= 0, vocabulary.rank(ids[at], ids[right]), NO_PAIR)
        return np.where(rank < NO_PAIR, rank << 32 | at % size, NO_PAIR)

    tree = np.full((n, 2 * size), NO_PAIR)
    tree[:, size:] = leaf(place).reshape(n, size)
    for level in range(size.bit_length() - 2, -1, -1):
        width = 1 << level
        tree[:, width : 2 * width] = tree[:, 2 * width : 4 * width].reshape(n, width, 2).min(axis=2)
    tree = tree.ravel()

    open_words = np.arange(n)
    while True:
        roots = tree[open_words * 2 * size + 1]
        more = roots < NO_PAIR
        open_words, roots = open_words[more], roots[more]
        if not len(open_words):
            break
        left = base[open_words] + (roots & 0xFFFFFFFF)
        right = after[left]
        ids[left], ids[right] = vocabulary.merged[roots >> 32], -1
        after[left] = after[right]
        followed = after[left] >= 0
        before[after[left][followed]] = left[followed]
        after[right] = -1
        previous = np.where(before[left] >= 0, before[left], left)
        changed = np.concatenate([left, right, previous])
        node = np.tile(open_words * 2 * size + size, 3) + changed % size
        tree[node] = np.where(ids[changed] >= 0, leaf(changed), NO_PAIR)
        root = np.tile(open_words * 2 * size, 3)
        node -= root
        while node[0] > 1:
            node >>= 1
            tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])
    kept = ids.reshape(n, size) >= 0
    return ids[kept.ravel()].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)).tolist()


class Encoder:
    """Encodes texts in one worker, which remembers what it found between spaces.

    No word spans a space, so each such part of a text has the same tokens wherever it stands.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        from tokenizers import Tokenizer

        rules = Tokenizer.from_str(vocabulary.rules)
        self.normalized, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.vocabulary = vocabulary
        special = sorted(map(re.escape, vocabulary.special), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.known: dict[str, bytes] = {}

    def _parts(self, text: str) -> list[str]:
        """What lies between the spaces and line breaks of a text, and its special tokens."""
        pieces = self.special.split(text) if self.special else [text]
        return list(chain.from_iterable([p] if i % 2 else p.replace("\n", " ").split(" ") for i, p in enumerate(pieces)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text's tokens as little-endian 32-bit numbers."""
        if len(self.known) > CACHED:
            self.known.clear()
        self.known |= {t: np.array(i, "<u4").tobytes() for t, i in self.vocabulary.special.items()}
        parts = [self._parts(t) for t in texts]
        new = {p: [w.encode() for w, _ in self.split(self.normalized(p))] for p in set(chain.from_iterable(parts)).difference(self.known)}
        words = list(set(chain.from_iterable(new.values())))
        ids = dict(zip(words, merge_words(words, self.vocabulary)))
        self.known.update((p, b"".join([ids[w] for w in ws])) for p, ws in new.items())
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


def bpe_encoder(spark: SparkSession, vocabulary: Vocabulary):
    """A function of a text column that gives the text's token ids, packed as little-endian 32-bit numbers.

    They are those that the tokenizers library gives for the file, special tokens in the text included
    and none added.  NULL and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for b in batches:
            for i in range(0, len(b), SLICE):
                texts = b.slice(i, SLICE).to_pylist()
                yield pa.array(encoder.encode([t or "" for t in texts]), pa.binary())

    return encode


def bpe_decoder(spark: SparkSession, vocabulary: Vocabulary):
    """A function of a column of packed token ids that gives their tokens, joined by spaces, as the library does.

    Such a vocabulary doesn't keep capitals or white space, so the text itself doesn't come back.  Ids of no
    token are left out; NULL gives an empty text.
    """
    shared = spark.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value
        for b in batches:
            for i in range(0, len(b), SLICE):
                packed = (np.frombuffer(x or b"", "<u4").tolist() for x in b.slice(i, SLICE).to_pylist())
                yield pa.array([" ".join([tokens[i] for i in ids if i in tokens]) for ids in packed], pa.string())

    return decode
