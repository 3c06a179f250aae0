"""Approximate nearest neighbours by counting collisions on single projections.

The index is a set of blocks in the shared folder: vectors, and their order along random
directions.  Tasks take batches of queries and go through the blocks one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.hash_arrays import map_file, write_files
from loglens.sources.workspace import run_dir

# Projections, and half the width of a window on one, in units of the search radius.
PROJECTIONS, WIDTH = 64, 1.0
# Chance that a vector within the radius falls into a window: P(|N(0, 1)| < WIDTH).
CHANCE = 0.6827
# A vector this often in the query's windows is compared; one within the radius is at
# least so often in about 90 cases out of 100, and nearer ones more often.
THRESHOLD = int(CHANCE * PROJECTIONS - 1.3 * (CHANCE * (1 - CHANCE) * PROJECTIONS) ** 0.5)
GROWTH = 1.1  # of the radius from one round to the next
FILES = {"ids": "int64", "order": "int32", "along": "float32"}


def _directions(dims: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((dims + 1, PROJECTIONS))


def index_files(ids: np.ndarray, vectors: np.ndarray, longest: float) -> dict[str, np.ndarray]:
    """The arrays of one block: vectors by id, and their places sorted along every direction.

    To make large inner products small distances, vectors are scaled to length 1 at
    most and get one more component that fills them up to it.
    """
    by = np.argsort(ids, kind="stable")
    ids, vectors = ids[by], vectors[by]
    scaled = vectors.astype(np.float64) / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
    along = (np.column_stack([scaled, rest]) @ _directions(vectors.shape[1])).astype(np.float32).T
    return {"ids": ids, "vectors": vectors, "order": np.argsort(along, axis=1).astype(np.int32), "along": np.sort(along, axis=1)}


class ProjectionIndex:
    """One block, searched for one query after the other."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, along: np.ndarray, longest: float) -> None:
        self.ids, self.vectors = ids, vectors.reshape(len(ids), -1)
        self.order, self.along = order.reshape(PROJECTIONS, -1), along.reshape(PROJECTIONS, -1)
        self.directions = _directions(self.vectors.shape[1])[:-1]
        self.longest, self.radius, self.compared = longest, 0.5, 0

    def search(self, query: np.ndarray, k: int, own: int, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest vectors found, but for those with the id ``own``.

        ``best`` holds the largest products found elsewhere; what can't be among the ``k``
        largest together with them may be left out.  Windows round the query's projections
        widen with the radius.  It stops when ``k`` products are as large as any beyond the
        radius, so any larger one has most likely been found as well; past the largest
        distance there is, all vectors are compared.
        """
        length = np.sqrt(query @ query)
        centre = (query / length) @ self.directions
        n, radius = len(self.ids), self.radius / GROWTH
        if len(best) >= k:  # a little more than the distance of the last of them
            radius = max(0.01, 1.01 * np.sqrt(max(0.0, 2 - 2 * best.min() / (length * self.longest))))
        low = high = None
        unit = (query / length).astype(self.vectors.dtype)
        hits, found, scores = np.zeros(n, np.int32), np.zeros(0, np.int64), np.zeros(0)
        fresh = np.ones(n, bool)
        fresh[slice(*np.searchsorted(self.ids, (own, own + 1)))] = False
        while True:
            if radius > 2:
                new = np.flatnonzero(fresh)
            else:
                edges = np.column_stack([centre - WIDTH * radius, centre + WIDTH * radius]).astype(np.float32)
                start, end = np.array([s.searchsorted(e) for s, e in zip(self.along, edges)]).T
                if low is None:
                    low = high = start
                parts = [x for o, a, b, c, d in zip(self.order, low, high, start, end) for x in (o[c:a], o[b:d])]
                hits += np.bincount(np.concatenate(parts, dtype=np.intp), minlength=n)
                low, high = start, end
                new = np.flatnonzero(fresh & (hits >= THRESHOLD))
            fresh[new] = False
            self.compared += len(new)
            new = new[self._promising(new, unit, np.append(best, scores) / length, k)]
            # Summed row by row: a matrix product may add copies of one vector in different orders.
            found, scores = np.append(found, new), np.append(scores, (self.vectors[new] * query).sum(axis=1))
            together = np.append(best, scores)
            last = np.partition(together, -k)[-k] if len(together) >= k else -np.inf
            found, scores = found[scores >= last], scores[scores >= last]
            if radius > 2 or last >= (1 - radius**2 / 2) * length * self.longest:
                if len(best) < k:
                    self.radius = radius
                return self.ids[found], scores
            radius *= GROWTH

    def _promising(self, new: np.ndarray, unit: np.ndarray, known: np.ndarray, k: int) -> np.ndarray:
        """Which of the vectors ``new`` can be among the ``k`` nearest, by products rounded like the vectors.

        These are quick to compute; only what lies within their largest error is left for exact ones.
        """
        rough = self.vectors[new] @ unit
        together = np.append(known, rough)
        if len(together) <= k:
            return np.ones(len(new), bool)
        kind = np.finfo(unit.dtype)
        error = (len(unit) + 4) * (float(kind.eps) * self.longest + float(kind.tiny))
        return rough >= np.partition(together, -k)[-k] - 2 * error


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not zero and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 20_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each of ``queries``: ``(query_id, rank, vec_id, score)``.

    Both have ``vec_id`` and ``embedding``.  Nearest is the largest inner product, in double
    precision; ties go to the smaller ``vec_id``.  Rows with the query's own id, NULL, zero or
    non-finite vectors take no part; vectors of different lengths do not meet.  Equal queries
    count once.

    Every block of about ``block`` vectors is indexed once.  Copies of one vector share a block,
    so they are found or missed together; only those with the ``k`` + 1 smallest ids can be
    among the results, and only they are indexed.
    """
    spark = vectors.sparkSession
    single = vectors.schema["embedding"].dataType.elementType.typeName() == "float"
    kind, width = ("float32", "array<float>") if single else ("float64", "array<double>")
    rows = usable(vectors).select("vec_id", F.col("embedding").cast(width).alias("embedding"))
    asked = usable(queries).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).distinct()
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n, longest = rows.agg(F.count("*"), F.max(norm)).first()
    blocks, folder = 1 + n // block, run_dir(spark, "neighbours")
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    rows = rows.select("vec_id", "embedding", F.size("embedding").alias("dims"), F.pmod(F.xxhash64("embedding"), F.lit(blocks)).alias("b"))

    def write(part: pd.DataFrame) -> pd.DataFrame:
        files = index_files(part["vec_id"].to_numpy(), np.stack(part["embedding"]), longest)
        return pd.DataFrame({"file": [write_files(folder, files)], "dims": [part["dims"].iloc[0]]})

    files = sorted(map(tuple, rows.groupBy("dims", "b").applyInPandas(write, "file string, dims int").collect()))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {i: (np.zeros(0, np.int64), np.zeros(0)) for i in range(len(batch))}
            for file, dims in files:
                own = [(i, q, x) for i, (q, x) in enumerate(zip(batch["vec_id"], batch["embedding"])) if len(x) == dims]
                if own:
                    arrays = {c: map_file(folder, f"{file}.{c}", t) for c, t in (FILES | {"vectors": kind}).items()}
                    index = ProjectionIndex(**arrays, longest=longest)
                for i, query_id, x in own:
                    ids, scores = map(np.append, found[i], index.search(x, k, query_id, found[i][1]))
                    nearest = np.lexsort((ids, -scores))[:k]
                    found[i] = ids[nearest], scores[nearest]
            for i, (ids, scores) in found.items():
                yield pd.DataFrame({"query_id": batch["vec_id"].iloc[i], "rank": np.arange(1, len(ids) + 1), "vec_id": ids, "score": scores})

    # Few bytes, but much work: adaptive execution would put them into too few tasks.
    asked = asked.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "vec_id")
    return asked.mapInPandas(search, "query_id long, rank int, vec_id long, score double")
