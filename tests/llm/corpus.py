"""Small documents with the odd cases that every corpus operator must handle."""

from __future__ import annotations

import random

WHITE = " \t\n\x0b\x0c\r"


def made_up_documents(seed: int = 7, n: int = 60) -> list[tuple]:
    """Invented ``(doc_id, text, lang, source, n_chars, _extra)`` rows.

    They hold NULLs in every column, empty and very long texts, repeated rows,
    exact and near copies, passages and lines that many documents share, and a
    column whose name operators might use themselves.
    """
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Éa", "日本", "ta-ta", "x1"] + ["".join(rng.choices("abcdeo", k=rng.randint(2, 7))) for _ in range(150)]
    words = lambda k: rng.choices(vocabulary, k=k)
    passage, line = " ".join(words(80)), "  A Line that MANY documents hold\t"
    texts = [None, "", " ", "\n", "one", "\n\n", "same same same", line, passage]
    long_text = " ".join(words(6000))
    texts += [long_text, long_text + " end", "x" * 5000]
    for i in range(n):
        body = words(rng.randint(1, 150))
        if i % 3 == 0:
            body[len(body) // 2 : len(body) // 2] = passage.split()
        for _ in range(rng.randint(0, 4)):
            body.insert(rng.randrange(len(body) + 1), "\n")
        text = " ".join(body)
        texts.append(text + "\n" + line.lower() if i % 2 else text)
    texts += texts[-8:] + [t + " more" for t in texts[-4:]]
    rows = [(i * 3 + 1, t, rng.choice(["en", None]), "hot" if i % 3 else f"s{i}", len(t or ""), "clash") for i, t in enumerate(texts)]
    rows.append((10_001, "no metadata here", None, None, None, None))
    rng.shuffle(rows)
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string"
