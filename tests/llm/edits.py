"""Repairs of conversations found by trying every list of edits."""

from __future__ import annotations

import hashlib
from functools import lru_cache

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: tuple) -> tuple[int, str, tuple]:
    """Cost, edits and repaired ``(role, text)`` turns, by trying every list of edits."""

    @lru_cache(maxsize=None)
    def rest(i: int, last: str, inserts: int) -> tuple:
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        add = lambda cost, edit, then, said=(): found.append((cost + then[0], edit + then[1], said + then[2])) if then else None
        if inserts < 3:
            for role in set("ua") & set(NEXT[last]):
                add(5, "I", rest(i, role, inserts + 1), (({"u": "user", "a": "assistant"}[role], ""),))
        if i < len(turns):
            role, text, fault = turns[i]
            add(2, "D", rest(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                if role[0] in NEXT[last]:
                    add(late, "K", rest(i + 1, role[0], 0), ((role, text),))
                for new in set("ua") & set(NEXT[last]):
                    add(1 + late, "R", rest(i + 1, new, 0), (({"u": "user", "a": "assistant"}[new], text),))
        return min(found, default=None)

    return rest(0, "", 0)


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        fault = "blank" if not text.strip(" \t\n\x0b\f\r") else "duplicate" if (role, text) in seen else None
        fault = fault or (None if text.rstrip(" \t\n\x0b\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, said = cheapest(tuple(turns))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    count = lambda fault: sum(f == fault for *_, f in turns)
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, digest
