"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.storage import stored

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# Fingerprints in one index, as a rule and at most, and rows in a leaf and nodes in a node of it.
GROUP, MOST, LEAF, FANOUT = 4096, 16384, 64, 8


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed number; 0 without words.

    Words stand between ASCII white space, with A-Z lower-cased; a text of fewer
    than ``shingle`` words has one shingle.  A bit is set if it is set in more than
    half of the shingles' XXH64 values (seed 42), repeats included.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes).tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), LEAF * 1024):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i : i + LEAF * 1024], ends[i : i + LEAF * 1024])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends)).view("<i8")[0])


def fingerprint_of(text: Column, shingle: int = 4) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in Gray order, in which neighbours differ in few bits."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_groups(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct code the index of its group; groups are linked by codes that differ little.

    Codes in Gray order form leaves, and leaves form upper nodes.  A node keeps the
    bits that all codes below it share.  Two nodes whose shared bits already differ
    in more than ``max_bits`` places are passed over with all that is below them, and
    so are nodes whose codes are in one group by now.
    """
    order = np.argsort(gray_rank(codes))
    codes = codes[order]
    group = np.arange(len(codes))
    levels, size = [], LEAF
    while not levels or size < len(codes) * FANOUT:
        starts = np.arange(0, len(codes), size)
        every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
        levels.append((size, starts, every, ~(every ^ some)))
        size *= FANOUT
    pad = -len(codes) % LEAF
    leaves = np.concatenate([codes, np.repeat(codes[-1:], pad)]).reshape(-1, LEAF)

    while True:
        a, b = (x.ravel() for x in np.indices((len(levels[-1][1]),) * 2))
        for depth in range(len(levels) - 1, -1, -1):
            _, starts, shared, mask = levels[depth]
            low, high = np.minimum.reduceat(group, starts), np.maximum.reduceat(group, starts)
            near = np.bitwise_count((shared[a] ^ shared[b]) & mask[a] & mask[b]) <= max_bits
            keep = (a <= b) & near & ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
            a, b = a[keep], b[keep]
            if depth:
                below = len(levels[depth - 1][1])
                i, j = (x.ravel() for x in np.indices((FANOUT, FANOUT)))
                a, b = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
                inside = (a < below) & (b < below)
                a, b = a[inside], b[inside]
        padded = np.concatenate([group, np.repeat(group[-1:], pad)])
        least, by_leaf = padded.copy().reshape(-1, LEAF), padded.reshape(-1, LEAF)
        for i in range(0, len(a), 256):
            x, y = a[i : i + 256], b[i : i + 256]
            linked = np.bitwise_count(leaves[x][:, :, None] ^ leaves[y][:, None, :]) <= max_bits
            np.minimum.at(least, x, np.where(linked, by_leaf[y][:, None, :], len(codes)).min(2))
            np.minimum.at(least, y, np.where(linked, by_leaf[x][:, :, None], len(codes)).min(1))
        least = least.ravel()[: len(codes)]
        # Whole groups follow their smallest link, then links of links.
        root = np.arange(len(codes))
        np.minimum.at(root, group, least)
        while (root[root] != root).any():
            root = root[root]
        if (root[group] == group).all():
            out = np.empty_like(group)
            out[order] = order[group]
            return out
        group = root[group]


def _keys(code: Column, rows: int, max_bits: int) -> Column:
    """Parts of a code of which two codes within ``max_bits`` share one at least.

    Of ``max_bits`` + c blocks of bits, codes that differ in ``max_bits`` places
    share c.  c and the bits used grow with the number of codes, so that an index
    holds about GROUP of them.
    """
    want = max(0, int(rows // GROUP).bit_length())
    if not want:
        return F.array(F.struct(F.lit(0).alias("part"), F.lit(0).cast("long").alias("bits")))
    c = 1
    while c < 4 and c * (64 // (max_bits + c)) < want:
        c += 1
    n = max_bits + c
    blocks = [range(i * 64 // n, (i + 1) * 64 // n) for i in range(n)]
    masks = [sum(1 << bit for bit in [b for block in some for b in block][:want]) for some in combinations(blocks, c)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("part"), code.bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(signed)])


def link_fingerprints(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``codes (code, node)`` that join all near codes.

    Not all near pairs are returned, but enough of them to connect every group.  A
    part shared by more than MOST codes is cut into pieces, and each pair of pieces is
    searched on its own.
    """
    parts = codes.select("code", "node", F.inline(_keys(F.col("code"), codes.count(), max_bits)))
    pieces = parts.groupBy("part", "bits").agg(F.ceil(F.count("*") / MOST).cast("int").alias("pieces"), F.count("*").alias("n"))
    parts = parts.join(pieces.where("n > 1").drop("n"), ["part", "bits"])
    mine = F.pmod(F.xxhash64("code"), F.col("pieces")).cast("int")
    paired = parts.withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)"))).withColumn("mine", mine)
    paired = paired.select("part", "bits", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "code", "node")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        node = rows["node"].to_numpy()
        root = node[near_groups(rows["code"].to_numpy().view(np.uint64), max_bits)]
        return pd.DataFrame({"a": node, "b": root})[node != root]

    return paired.groupBy("part", "bits", "low", "high").applyInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included.  Texts without words have fingerprint 0 and are linked like any other.
    Rows without a ``doc_id`` get the component of their fingerprint, which is NULL if
    only such rows have it.
    """
    prints = stored(docs.select("doc_id", fingerprint_of(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    codes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    codes = stored(codes.withColumnRenamed("fingerprint", "code"), "distinct-fingerprints")
    component = connected_components(link_fingerprints(codes, max_bits))
    of_code = codes.join(component, "node", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(of_code, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
