"""A text quality classifier: logistic regression over hashed word n-grams.

Training follows the regularised leader (FTRL-proximal): one pass over bounded,
labelled examples, with a learning rate per weight and an L1 penalty that keeps
most weights at zero.  Scoring is a sparse dot product per text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words and runs of symbols; both say something about how clean a text is.
TOKEN = re.compile(r"\w+|[^\w\s]+")
BITS = 20
_REPEAT = np.uint64(0x9E3779B97F4A7C15)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of a whole text, with values of length 1.

    A word followed by itself counts as one feature shared by all words, so
    that stuttering texts are known by it.  NULL and empty texts have none.
    """
    known: dict[str, int] = {}
    hashes = []
    for token in TOKEN.findall((text or "").lower()):
        h = known.get(token)
        if h is None:
            h = known[token] = xxhash.xxh64_intdigest(token)
        hashes.append(h)
    words = np.array(hashes, np.uint64)
    same = words[1:] == words[:-1]
    pairs = np.where(same, _REPEAT, words[:-1] * np.uint64(31) + words[1:] * _REPEAT)
    slots = (np.concatenate([words, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
    index, counts = np.unique(slots, return_counts=True)
    return index, counts / max(1.0, float(np.sqrt((counts.astype(np.float64) ** 2).sum())))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train_ftrl(
    examples: Iterator[tuple[str | None, int]], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> np.ndarray:
    """Weights after one FTRL-proximal pass; the last one is the bias."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for text, label in examples:
        index, value = features(text)
        index, value = np.append(index, 2**BITS), np.append(value, 1.0)
        w = weights(index)
        g = (sigmoid(w @ value) - label) * value
        z[index] += g - (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / alpha * w
        n[index] += g * g
    return weights(np.arange(2**BITS + 1)).astype(np.float32)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_examples: int = 30_000) -> np.ndarray:
    """Learn ``quality`` (0 or 1) in ``labels (doc_id, quality)`` from the texts in ``docs (doc_id, text)``.

    At most ``max_examples`` labels are used, those with the smallest hash of
    their ``doc_id``: training is sequential, so one task reads them in that
    order and returns the weights (4 MB).  Rows without a label or id are left out.
    Only ids are shuffled to choose the examples, whose texts are then fetched.
    Without any row, every text scores one half.
    """
    docs, known = docs.select("doc_id", "text"), labels.where("quality in (0, 1)").select("doc_id", "quality")
    rows = docs.select("doc_id").join(known, "doc_id").withColumn("turn", F.xxhash64("doc_id"))
    chosen = rows.orderBy("turn", "quality").limit(max_examples).distinct()
    ordered = docs.join(F.broadcast(chosen), "doc_id").select("turn", "text", "quality").repartition(1).sortWithinPartitions("turn", "text")

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = ((t, y) for b in batches for t, y in zip(b["text"], b["quality"]))
        yield pd.DataFrame({"weights": [train_ftrl(examples).tobytes()]})

    found = ordered.mapInPandas(train, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else np.zeros(2**BITS + 1, np.float32)


def quality_scorer(docs: DataFrame, labels: DataFrame, max_examples: int = 30_000) -> Callable[[Column], Column]:
    """A function of a text column that gives the chance (0 to 1) that its quality is 1, as ``labels`` marks ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(train_quality_model(docs, labels, max_examples))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = shared.value
        return pd.Series([sigmoid(w[i] @ v + w[-1]) for i, v in map(features, texts)], dtype="float64")

    return score
