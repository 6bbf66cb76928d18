"""Exact nearest vectors by inner product, with vector approximations read first."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one block on either side of the search; bounds a task's memory.
BLOCK_ROWS = 16_384
#: Cells along each dimension.
CELLS = 256
#: Queries whose bounds are held at a time.
_QUERIES = 256


class ApproximationFile:
    """Each vector's cell, one byte a dimension, beside the exact vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(axis=0).astype(np.float64)
        self.width = np.maximum((vectors.max(axis=0) - self.low) / CELLS, 1e-9)
        self.cells = np.minimum((vectors - self.low) / self.width, CELLS - 1).astype(np.uint8)

    def best_possible(self, queries: np.ndarray) -> np.ndarray:
        """No vector of a cell has a larger inner product with the query: the cell's middle plus half its extent."""
        q = queries.astype(np.float64)
        middle = (q * self.width) @ self.cells.T.astype(np.float64) + (q @ (self.low + self.width / 2))[:, None]
        reach = np.abs(q) @ self.width / 2
        return middle + reach[:, None] * (1 + 1e-9) + 1e-6 * np.abs(middle) + 1

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
        """The ``k`` largest inner products of each query as (query, position, score), ties to smaller ids.

        Exact vectors are read in the order of their bounds until no bound reaches the k-th score.
        ``own`` holds the id that each query must not find.
        """
        found = []
        for start in range(0, len(queries), _QUERIES):
            bounds = self.best_possible(queries[start:start + _QUERIES])
            for i, bound in enumerate(bounds, start):
                bound[ids == own[i]] = -np.inf
                read, at = 0, np.empty(0, np.int64)
                scores, step = np.empty(0, np.int64), 4 * k
                while read < len(bound):
                    step = min(step, len(bound) - read)
                    # the next `step` by bound; those read before are marked
                    new = np.argpartition(-bound, step - 1)[:step]
                    new = new[bound[new] > -np.inf]
                    if not len(new):
                        break
                    at = np.append(at, new)
                    scores = np.append(scores, self.vectors[new] @ queries[i])
                    bound[new] = -np.inf
                    best = np.lexsort((ids[at], -scores))[:k]
                    at, scores, read, step = at[best], scores[best], read + step, 4 * step
                    if len(at) == k and bound.max() < scores[-1]:
                        break
                found.append((np.full(len(at), i), at, scores))
        return [np.concatenate(x) for x in zip(*found)]


def quantize(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``id`` and ``v``: each component x as the whole number floor(scale * x), computed in double precision.

    Left out: null vectors and those with a null or non-finite component.
    """
    x = F.col(vector_col)
    fit = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return (vectors.filter(fit)
            .select(F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v")))


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each query's ``k`` candidates with the largest inner product: ``query_id, rank, vec_id, score``.

    Both sides have the columns ``id`` (long) and ``v`` (array of long); a query does not find its own id,
    and vectors of another length are no candidates. Both sides are dealt at random into blocks, and every
    block of queries meets every block of candidates in a task of its own, so memory depends on neither
    table's size. Each such task searches its block's approximation file; the best of all blocks are then merged.
    Scores must fit in 64 bits.
    """
    blocks = {"q": -(-queries.count() // block_rows) or 1, "c": -(-candidates.count() // block_rows) or 1}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "v"), F.lit(blocks[own])).cast("int").alias(own)
        meets = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other)
        return df.select("id", "v", F.size("v").alias("d"), block).select("*", meets).groupBy("q", "c", "d")

    def search(asked: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or among.empty or not among["d"].iloc[0]:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, own = among["id"].to_numpy(), asked["id"].to_numpy()
        file = ApproximationFile(np.stack(among["v"].to_numpy()))
        query, at, score = file.search(np.stack(asked["v"].to_numpy()), ids, own, k)
        return pd.DataFrame({"query_id": own[query], "vec_id": ids[at], "score": score})

    found = (dealt(queries, "q", "c").cogroup(dealt(candidates, "c", "q"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
