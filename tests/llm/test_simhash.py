"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from corpus import SCHEMA, WHITE, made_up_documents
from loglens.llm import simhash
from loglens.llm.simhash import near_duplicate_groups


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for w in WHITE:
        lower = lower.replace(w, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, max_bits):
    group = list(range(len(codes)))
    for i, x in enumerate(codes):
        for j in range(i):
            if (x ^ codes[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_same_as_all_pairs(spark):
    rows = sorted(made_up_documents(), key=lambda r: r[0])
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = plain_groups(prints, 4)
    out = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in out) == [
        (r[0], p, rows[g][0]) for r, p, g in zip(rows, prints, group)
    ]


def made_up_codes(n, seed=1):
    """Random codes, and a dense cluster in which most codes have many near ones."""
    rng = random.Random(seed)
    centre, codes = rng.getrandbits(64), set()
    while len(codes) < n:
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
        codes.add(centre ^ flips if rng.random() < 0.5 else rng.getrandbits(64))
    return list(codes)


def test_index_finds_the_groups_of_all_pairs():
    for n in (1, 2, 63, 700):
        codes = made_up_codes(n)
        found = simhash.near_groups(np.array(codes, np.uint64), 4)
        expected = plain_groups(codes, 4)
        assert len({*zip(found, expected)}) == len(set(expected)) == len(set(found))


def test_small_indexes_and_cut_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 2)
    monkeypatch.setattr(simhash, "MOST", 40)
    codes = made_up_codes(500)
    signed = [(c - 2**64 if c >> 63 else c, i) for i, c in enumerate(codes)]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "code long, node long"))
    found = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == plain_groups(codes, 4)


def test_rows_without_id_and_no_rows(spark):
    rows = [(None, "a b", None, None, None, None), (None, "c d", None, None, None, None), (4, "a b", None, None, None, None), (4, "a b", None, None, None, None)]
    out = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in out if r["component_id"]) == [("4", 4), ("4", 4), ("None", 4)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
