"""Find passages of benchmark items in documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_NORMAL = bytes(c if c in _KEPT or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

HIT_TYPE = "n_words long, n_hit long, spans array<struct<start:int,end:int>>, items array<string>"


def normalised(text: str | None) -> str:
    """The words of ``text`` with A-Z lower-cased, each between single spaces."""
    words = (text or "").encode("utf-8", "replace").translate(_NORMAL).split()
    return " " + " ".join(w.decode() for w in words) + " " if words else " "


def windows_of(text: str | None, size: int) -> list[str]:
    """All runs of ``size`` words; a shorter text is one window, none without words."""
    words = normalised(text).split(" ")[1:-1]
    return [" " + " ".join(words[i : i + size]) + " " for i in range(max(1, len(words) - size + 1))] if words else []


def words_hit(norm: str, found: list[tuple]) -> np.ndarray:
    """Whether each word of a normalised text lies inside one of the passages found."""
    # Word i of the normalised text stands between spaces i and i + 1.
    spaces = np.flatnonzero(np.frombuffer(norm.encode("utf-32-le"), np.uint32) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in found])
    edge = np.zeros(len(spaces), np.int64)
    np.add.at(edge, ends - [n for _, (n, _) in found], 1)
    np.add.at(edge, ends, -1)
    return np.cumsum(edge[:-1]) > 0


def spans_of(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Where the runs of words hit stand in the original text."""
    change = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    words = [m.span() for m in WORD.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in zip(change[::2], change[1::2])]


def scan(texts: pd.Series, automata: Iterable[ahocorasick.Automaton]) -> list[tuple[int, int, list, list]]:
    """Each text's word count, words hit, their spans in the original text and the items found.

    All texts are searched with one automaton before the next one is taken.
    """
    n_words, hits, items = [0] * len(texts), [None] * len(texts), [set() for _ in texts]
    for automaton in automata:
        for i, text in enumerate(texts):
            norm = normalised(text)
            n_words[i] = norm.count(" ") - 1 if len(norm) > 1 else 0
            found = list(automaton.iter(norm)) if len(automaton) else []
            if found:
                hit = words_hit(norm, found)
                hits[i] = hit if hits[i] is None else hits[i] | hit
                items[i].update(item for _, (_, ids) in found for item in ids)
    return [(n, 0, [], []) if h is None else (n, int(h.sum()), spans_of(t, h), sorted(ids)) for t, n, h, ids in zip(texts, n_words, hits, items)]


def passage_finder(items: DataFrame, window: int = 13, slice_items: int = 100_000) -> Callable[[Column], Column]:
    """A function of a text column that finds passages of ``items (item_id, text)``.

    It gives a struct of ``HIT_TYPE``: the document's words, how many of them lie
    inside an occurrence of any ``window`` consecutive words of an item (of all
    its words, if it has fewer), the character spans of those words in the
    original text, and the ids of the items found.  NULL and word-less texts have
    no words and no hits, and items without words are never found.  Passages of items
    without an id count like all others, but add nothing to the ids.

    Every text is scanned whole and once per automaton, each built once per batch of texts.  One automaton holds up to
    about ``slice_items`` items; a larger item table is split over several, which
    workers build one at a time, so that their memory stays bounded.
    """
    spark = items.sparkSession
    items = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_slices = max(1, -(-items.count() // slice_items))
    slices = []
    for k in range(n_slices):
        patterns: dict[str, set[str]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_slices)) == k).toLocalIterator():
            for w in windows_of(row["text"], window):
                patterns.setdefault(w, set()).update([] if row["item_id"] is None else [row["item_id"]])
        slices.append(spark.sparkContext.broadcast(patterns))

    def build(patterns: dict[str, set[str]]) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for w, ids in patterns.items():
            automaton.add_word(w, (w.count(" ") - 1, tuple(ids)))
        automaton.make_automaton()
        return automaton

    @F.pandas_udf(HIT_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        only = [build(slices[0].value)] if len(slices) == 1 else None
        for texts in batches:
            rows = scan(texts, only if only is not None else (build(s.value) for s in slices))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return find


def is_contaminated(hits: Column) -> Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * 20 >= hits["n_words"])
