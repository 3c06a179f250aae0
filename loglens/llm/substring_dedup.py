"""Remove long passages that an earlier document holds, word by word.

Windows of words are compared in buckets.  A window's bucket follows from its
minimiser, the smallest hash among its short runs of words, which neighbouring
windows mostly share; so they travel together as one string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.hash_arrays import HashArrays, hash_arrays
from loglens.llm.storage import stored

# Words in the runs that minimisers are chosen from, pieces sorted together as a
# rule, and pieces of one minimiser from which on they are dealt to several tasks.
RUN, BUCKET, HOT = 10, 20_000, 5_000

PLACE = "doc_id long, text_hash long, begin long, end long"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space, as UTF-8; NULL has none."""
    return (text or "").encode("utf-8", "replace").split()


def super_windows(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one minimiser: first window, number of windows, minimiser."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    run = min(RUN, window)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = h[: len(h) - run + 1].copy()
    for i in range(1, run):
        runs = runs * _MIX + h[i : len(h) - run + 1 + i]
    least, width, have = _mixed(runs), window - run + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return first, np.diff(np.append(first, len(least))), least[first].astype(np.int64)


def _ranks(words: list[bytes], starts: np.ndarray, window: int) -> np.ndarray:
    """A number for each window start, equal exactly for equal sequences of ``window`` words.

    Sorts runs of 1, 2, 4, ... words, each by the ranks of its halves.
    """
    rank, have = pd.factorize(np.array(words, object))[0].astype(np.int64), 1
    while have < window:
        step = min(have, window - have)
        rank = np.unique((rank[:-step] << 32) | rank[step:], return_inverse=True)[1]
        have += step
    return rank[starts]


def _first_holders(pieces: pd.DataFrame, window: int) -> pd.DataFrame:
    """Runs of windows in ``pieces`` that start in a document with a smaller id, too.

    Of a minimiser dealt to several tasks, each window's first holder here comes back
    with the window's hashes instead, to be compared with those found elsewhere.
    """
    words, piece, position = [], [], []
    for i, text in enumerate(pieces["piece"]):
        own = text.encode().split(b" ")
        position.append(len(words) + np.arange(len(own) - window + 1))
        piece.append(np.full(len(position[-1]), i))
        words += own
    at, piece = np.concatenate(position), np.concatenate(piece)
    rank = _ranks(words, at, window)
    doc = pieces["doc_id"].to_numpy()[piece]
    first = np.full(rank.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, rank, doc)
    begin = pieces["first"].to_numpy()[piece] + at - at[np.searchsorted(piece, piece)]
    later = first[rank] < doc
    text_hash = pieces["text_hash"].to_numpy()[piece]
    edge = np.flatnonzero(later & ~np.concatenate(([False], later[:-1] & (piece[1:] == piece[:-1]))))
    last = np.flatnonzero(later & ~np.concatenate((later[1:] & (piece[1:] == piece[:-1]), [False])))
    runs = pd.DataFrame({"doc_id": doc[edge], "text_hash": text_hash[edge], "begin": begin[edge], "end": begin[last] + window, "h1": 0, "h2": 0})
    open_ = np.flatnonzero(~later & pieces["salted"].to_numpy()[piece])
    texts = [b" ".join(words[a : a + window]) for a in at[open_]]
    hashes = [(xxhash.xxh64_intdigest(t) - 2**63, xxhash.xxh64_intdigest(t, 1) - 2**63) for t in texts]
    held = pd.DataFrame(hashes, columns=["h1", "h2"], dtype="int64").assign(doc_id=doc[open_], text_hash=text_hash[open_], begin=begin[open_], end=-1)
    return pd.concat([runs, held[runs.columns]]).astype("int64")


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word ranges ``(doc_id, text_hash, begin, end)`` covered by windows that an earlier document holds.

    A window is ``window`` consecutive words; the earlier document is any with a
    smaller ``doc_id``.  Ranges may touch or overlap.  Rows without a ``doc_id``
    hold nothing and lose nothing; rows that share one count as one document, and ``text_hash``
    tells their texts apart.

    First only minimisers and ids are shuffled.  Those that two documents share are
    written as a sorted array, which tells workers on a second reading what strings
    need comparing at all.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def minimisers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [super_windows(words_of(t), window)[2] for t in b["text"]]
            yield pd.DataFrame({"key": np.concatenate(found), "doc_id": np.repeat(b["doc_id"], [len(f) for f in found])})

    seen = texts.mapInPandas(minimisers, "key long, doc_id long").groupBy("key")
    shared = seen.agg(F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = stored(shared.select("key", F.least("n", F.lit(2**31 - 1)).cast("int").alias("n")), "minimisers")
    known = hash_arrays(shared, {"n": "int32"}, "shared-minimisers")
    buckets = 1 + int((shared.agg(F.sum("n")).first()[0] or 0) // BUCKET)

    pieces = texts.mapInPandas(_piece_maker(known, window, buckets), "bucket long, salted boolean, doc_id long, text_hash long, first long, piece string")
    compared = pieces.groupBy("bucket").applyInPandas(lambda p: _first_holders(p, window), PLACE + ", h1 long, h2 long")
    compared = stored(compared, "compared-windows")

    held = compared.where("end < 0")
    first = held.groupBy("h1", "h2").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("b")).where("holder < b").drop("b")
    across = held.join(first, ["h1", "h2"]).where("holder < doc_id").select("doc_id", "text_hash", "begin", (F.col("begin") + window).alias("end"))
    return compared.where("end >= 0").select("doc_id", "text_hash", "begin", "end").unionByName(across)


def _piece_maker(known: HashArrays, window: int, buckets: int):
    """Cut documents into strings of windows that may occur elsewhere, each with its bucket."""

    def of_rows(rows: pd.DataFrame) -> pd.DataFrame:
        found = [super_windows(words_of(t), window) for t in rows["text"]]
        row = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
        first, count, key = (np.concatenate(x) for x in zip(*found))
        there, n = known.find(key, "n")
        row, first, count, key, n = row[there], first[there], count[there], key[there], n[there]
        strings: list[str] = []
        for i in np.unique(row):
            words = words_of(rows["text"].iloc[i])
            strings += [b" ".join(words[a : a + c + window - 1]).decode() for a, c in zip(first[row == i], count[row == i])]
        # A hot minimiser's documents spread over as many buckets as it would fill.
        doc_id = rows["doc_id"].to_numpy(np.int64)[row]
        deal = np.where(n > HOT, _mixed(doc_id.view(np.uint64) * _MIX) % (1 + n // HOT).astype(np.uint64), 0).astype(np.int64)
        bucket = (_mixed(key.view(np.uint64)) % np.uint64(buckets)).astype(np.int64) + deal * buckets
        text_hash = rows["text_hash"].to_numpy()[row]
        return pd.DataFrame({"bucket": bucket, "salted": n > HOT, "doc_id": doc_id, "text_hash": text_hash, "first": first, "piece": strings})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i in range(0, len(b), 500):
                yield of_rows(b.iloc[i : i + 500])

    return pieces


def _without(text: str | None, ranges: np.ndarray | None) -> tuple[int, int, str]:
    """Words in a text and inside ``ranges``, and those outside joined by single spaces."""
    words = kept = words_of(text)
    if ranges is not None:
        edge = np.zeros(len(words) + 1, np.int64)
        for r in ranges:
            edge[r["begin"]] += 1
            edge[r["end"]] -= 1
        kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` plus the struct ``passages``: ``n_words``, ``n_removed`` and the ``kept`` text (see ``repeated_passages``)."""

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def passages(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_without, texts, ranges), columns=["n_words", "n_removed", "kept"])

    ranges = repeated_passages(docs, window).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    same = (F.col("d.doc_id") == F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_hash"))
    joined = docs.alias("d").join(ranges.alias("r"), same, "left")
    return joined.select("d.*", passages(F.col("d.text"), F.col("r.ranges")).alias("passages"))
