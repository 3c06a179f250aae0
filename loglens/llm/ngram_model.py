"""An interpolated modified Kneser-Ney language model that may outgrow any one machine.

Spark counts hashed n-grams; every level of the model is a set of sorted hash arrays
(see ``hash_arrays``), which workers map into memory to score texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.hash_arrays import HashArrays, described, write_arrays
from loglens.sources.workspace import run_dir

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
# White space is never part of a word, so these stand for the ends of a text.
START, END = xxhash.xxh64_intdigest(b" "), xxhash.xxh64_intdigest(b"\n")

SLICE, SUMMED = 500, 2_000_000  # texts hashed, and n-grams summed at a time before the shuffle
RANGE_BYTES = 8 << 20  # of text, whose n-grams one task merges
# Either packed n-grams of ``width`` words, or a file of the model; what a kind of row has no use for is empty.
EMPTY = {"kind": "ngrams", "bucket": 0, "width": 0, "words": 0, "data": b"", "file": "", "first": 0, "last": 0}
ROW_TYPE = "kind string, bucket int, width int, words int, data binary, file string, first long, last long, tally array<long>"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def hashed_tokens(texts: Iterable[str | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's tokens, after ``order`` - 1 starts, and its number of tokens.

    Tokens are the words between ASCII white space, with A-Z lower-cased, then one
    end; NULL texts have the end alone.
    """
    digest, parts, sizes = xxhash.xxh64_intdigest, [np.zeros(0, np.uint64)], []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
        own = np.full(order + len(words), START, np.uint64)
        own[order - 1 : -1] = np.fromiter(map(digest, words), np.uint64, len(words))
        own[-1] = END
        parts.append(own)
        sizes.append(len(words) + 1)
    return np.concatenate(parts), np.array(sizes, np.int64)


def with_words_before(tokens: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """The last row holds the tokens, those above it the word before each, the one before that and so on upwards."""
    at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1) * (order - 1), sizes)
    return np.stack([tokens[at - n] for n in range(order - 1, -1, -1)])


def ngrams(texts: pd.Series, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every token and the words before it, and each text's number of tokens."""
    tokens, sizes = hashed_tokens(texts, order)
    return with_words_before(tokens, sizes, order), sizes


def _contexts(grams: np.ndarray) -> list[np.ndarray]:
    """Hashes of the contexts of one word, two words and so on."""
    out = [grams[-2]] if len(grams) > 1 else []
    for words in grams[-3::-1]:
        out.append(_mixed(out[-1] * _MIX + words))
    return out


def _keys(tokens: np.ndarray, context: np.ndarray | None = None) -> np.ndarray:
    """Sorting keys of n-grams; those of one context lie near each other."""
    if context is None:
        return tokens.view(np.int64)
    top = np.uint64(0xFFFF << 48)
    return ((context & top) | (_mixed(context * _MIX + tokens) >> np.uint64(16))).view(np.int64)


def _summed(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of the distinct n-grams, these, and summed counts (without any, each row is one)."""
    keys = _keys(grams[-1], *_contexts(grams)[-1:])
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    if counts is None:
        times = np.diff(starts, append=len(order))
        sums = np.stack([times, times])
    else:
        sums = np.add.reduceat(counts[:, order], starts, axis=1) if len(starts) else counts
    return keys[starts], grams[:, order[starts]], sums


def _rows(part: pd.DataFrame, **same) -> pd.DataFrame:
    """``part`` with all columns of ``ROW_TYPE``."""
    tally = same.pop("tally", [])
    part = part.assign(**{k: v for k, v in (EMPTY | same).items() if k not in part}, tally=[tally] * len(part))
    return part[[*EMPTY, "tally"]]


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then their next bytes and so on, most of which are zero."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _whole(planes: np.ndarray, kind: type) -> np.ndarray:
    """The numbers that ``_planes`` took apart."""
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _steps(numbers: np.ndarray) -> np.ndarray:
    return np.diff(numbers, prepend=numbers.dtype.type(0))


def _packed(grams: np.ndarray, counts: np.ndarray | None, buckets: int) -> pd.DataFrame:
    """One row for each range of keys, with its n-grams and counts as compressed bytes.

    Hashes hardly compress, so each word's stands there once, and the n-grams hold its
    number.  Frequent words have small numbers; words that are equally frequent and
    n-grams come in order, with only the steps from one to the next stored.
    """
    keys, grams, counts = _summed(grams, counts)
    edges = np.searchsorted(((keys >> 48) + 32768) * buckets >> 16, np.arange(buckets + 1))
    rows = []
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        if b > a:
            codes, words = pd.factorize(grams[:, a:b].ravel())
            by = np.lexsort((words, -np.bincount(codes)))
            numbers = np.empty(len(by), np.uint32)
            numbers[by] = np.arange(len(by))
            numbers = numbers[codes].reshape(len(grams), -1)
            order = np.lexsort(numbers[::-1])
            numbers = numbers[:, order]
            numbers[0] = _steps(numbers[0])
            data = [_planes(_steps(words[by])), *map(_planes, numbers), *map(_planes, counts[:, a:b][:, order])]
            rows.append((k, len(words), zstandard.compress(b"".join(data))))
    return _rows(pd.DataFrame(rows, columns=["bucket", "words", "data"]), width=len(grams))


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = [], []
    for width, words, data in rows[["width", "words", "data"]].itertuples(index=False):
        data = np.frombuffer(zstandard.decompress(data), np.uint8)
        n = (len(data) - 8 * words) // (4 * width + 16)
        table, numbers, sums = np.split(data, [8 * words, 8 * words + 4 * width * n])
        numbers = np.stack([_whole(x, np.uint32) for x in numbers.reshape(width, -1)])
        numbers[0] = np.cumsum(numbers[0], dtype=np.uint32)
        grams.append(np.cumsum(_whole(table, np.uint64), dtype=np.uint64)[numbers])
        counts.append(np.stack([_whole(x, np.int64) for x in sums.reshape(2, -1)]))
    return np.concatenate(grams, 1), np.concatenate(counts, 1)


def _tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, how many there are, and their sum."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)] + [len(counts), int(counts.sum())]


def _discounts(tally: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more (Chen and Goodman's estimate)."""
    n1, n2, n3, n4 = (max(float(n), 0.5) for n in tally[:4])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(np.clip(k - (k + 1) * y * b / a, 0.1 * k, 0.9 * k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def word_chances(types: np.ndarray, tally: np.ndarray) -> np.ndarray:
    """Chances of words that follow ``types`` different ones; one never seen has what the others leave to one more."""
    discount, vocabulary, total = _discounts(tally), int(tally[4]), max(1, int(tally[5]))
    left = (discount[1:] @ [*tally[:2], vocabulary - tally[:2].sum()]) / total if vocabulary else 1.0
    return (types - discount[np.minimum(types, 3)]) / total + left / (vocabulary + 1)


def interpolated(p: np.ndarray, discount: np.ndarray, c: np.ndarray, total: np.ndarray, n1: np.ndarray, n2: np.ndarray, n3: np.ndarray) -> np.ndarray:
    """Chances after one more word of context, which has ``total`` n-grams; ``p`` where it was never seen."""
    mass = (c - discount[np.minimum(c, 3)]) + (discount[1] * n1 + discount[2] * n2 + discount[3] * n3) * p
    return np.where(total > 0, mass / np.maximum(total, 1), p)


def base_chances(raw: np.ndarray, tally: np.ndarray) -> np.ndarray:
    """log10 chances of single words with add-one smoothing."""
    return np.log10((raw + 1) / (int(tally[6]) + int(tally[4]) + 1))


@dataclass(frozen=True)
class NgramModel:
    """Arrays and discounts from the longest n-grams down, and the words' own."""

    order: int
    levels: tuple[tuple[HashArrays, HashArrays, np.ndarray], ...]
    words: HashArrays
    tally: np.ndarray
    n_tokens: int

    def score(self, texts: pd.Series) -> pd.DataFrame:
        """Tokens, known ones, and log10 probabilities of whole texts.

        ``base_score`` is that of single words with add-one smoothing, ``score`` the
        model's.  A token never seen has the chance that the words leave to one more.
        """
        grams, sizes = ngrams(texts, self.order)
        before = _contexts(grams)
        known, types, raw = self.words.find(grams[-1], "count", "raw")
        p = word_chances(types, self.tally)
        for context, (counts, contexts, discount) in zip(before, reversed(self.levels)):
            _, c = counts.find(_keys(grams[-1], context), "count")
            p = interpolated(p, discount, c, *contexts.find(context, "total", "n1", "n2", "n3")[1:])
        base = base_chances(raw, self.tally)
        starts = np.cumsum(sizes) - sizes
        sums = {k: np.add.reduceat(v, starts) for k, v in (("n_known", known.astype(np.int64)), ("base_score", base), ("score", np.log10(p)))}
        return pd.DataFrame({"n_tokens": sizes} | sums)


def merger(folder: str, buckets: int, width: int):
    """A function for ``applyInPandas`` that merges a range's packed n-grams of ``width`` words, and writes their part of the model.

    It returns the files' names, and the n-grams that are shorter.
    """

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        counted = rows["kind"] == "ngrams"
        packed, shorter = counted & (rows["width"] == width), counted & (rows["width"] < width)
        out = [rows[~counted]]  # files of longer n-grams are passed on
        if shorter.any():
            out.append(_packed(*_unpacked(rows[shorter]), buckets))
        if packed.any():
            keys, grams, (counts, raw) = _summed(*_unpacked(rows[packed]))
            n, bucket = len(grams), int(rows["bucket"].iloc[0])
            values = {"key": keys, "count": counts} | ({"raw": raw} if n == 1 else {})
            tally = _tally(counts) + [int(raw.sum())]
            out.append(_rows(write_arrays(folder, pd.DataFrame(values)), kind="grams", bucket=bucket, width=n, tally=tally))
            if n > 1:
                context = _contexts(grams)[-1].view(np.int64)
                by = np.argsort(context)
                context, c = context[by], counts[by]
                starts = np.flatnonzero(np.diff(context, prepend=~context[:1]))
                sums = {"total": c, "n1": c == 1, "n2": c == 2, "n3": c > 2}
                sums = {k: np.add.reduceat(v.astype(np.int64), starts) for k, v in sums.items()}
                out.append(_rows(write_arrays(folder, pd.DataFrame({"key": context[starts]} | sums)), kind="contexts", bucket=bucket, width=n))
                out.append(_packed(grams[1:], np.stack([np.ones_like(raw), raw]), buckets))
        return pd.concat(out)

    return merge


def level_files(files: list, folder: str, width: int) -> tuple[HashArrays, HashArrays, np.ndarray]:
    """The n-grams of ``width`` words, their contexts, and the sum of their tallies, from the rows that ``merger`` returned."""
    grams, contexts = ([r for r in files if (r["width"], r["kind"]) == (width, kind)] for kind in ("grams", "contexts"))
    arrays = described(folder, grams, {"count": "int64"} | ({"raw": "int64"} if width == 1 else {}))
    sums = described(folder, contexts, dict.fromkeys(("total", "n1", "n2", "n3"), "int64"))
    tallies = [r["tally"] for r in files if r["width"] == width and r["tally"]]
    return arrays, sums, np.sum([np.zeros(7, np.int64), *tallies], axis=0)


def train_ngram_model(texts: DataFrame, order: int = 2) -> NgramModel:
    """Count the n-grams of a whole ``text`` column, for contexts of up to ``order`` - 1 words.

    Tasks sum the n-grams of what they read before the shuffle, which moves packed
    arrays, by ranges of the contexts' hashes, one for every ``RANGE_BYTES`` of text (65,536
    at most).  So a frequent context costs as much as it has different followers.  Each level
    counts in how many different contexts the next shorter n-grams occur.  Only the names
    and key ranges of the model's files reach the driver, two for each range and level.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, folder = min(65536, 1 + size // RANGE_BYTES), run_dir(spark, "ngrams")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            slices = []
            for i in range(0, len(b), SLICE):
                slices.append(ngrams(b["text"].iloc[i : i + SLICE], order)[0])
                if i + SLICE >= len(b) or sum(s.shape[1] for s in slices) >= SUMMED:
                    yield _packed(np.concatenate(slices, 1), None, buckets)
                    slices = []

    rows, levels = texts.select("text").mapInPandas(count, ROW_TYPE), []
    for n in range(order, 0, -1):
        rows = rows.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(merger(folder, buckets, n), ROW_TYPE)
    files = rows.drop("data").collect()
    for n in range(order, 0, -1):
        arrays, sums, tally = level_files(files, folder, n)
        levels.append((arrays, sums, _discounts(tally)))
    return NgramModel(order, tuple(levels[:-1]), levels[-1][0], tally, int(tally[6]))


def ngram_scorer(model: NgramModel):
    """A function of a text column that gives the struct of ``NgramModel.score``."""
    shared = model  # file names and a few numbers only

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.concat([shared.score(b.iloc[i : i + SLICE]) for i in range(0, len(b), SLICE)])

    return score


def perplexity(scores: Column) -> Column:
    """Perplexity per token of a struct that ``ngram_scorer`` gave."""
    return F.pow(F.lit(10.0), -scores["score"] / scores["n_tokens"])
