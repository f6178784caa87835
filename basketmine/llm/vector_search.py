"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and
its deviation from the mean. By the Cauchy-Schwarz inequality these bound the
inner product from above, which is the same as bounding the distance of the two
vectors from below. Bounds are taken over ever finer segments; a pair that
can't reach a query's k-th best score so far is dropped, and survivors are
scored exactly.

Queries are searched in blocks of bounded size against all items, one pass over
the items for each block. A task returns its k best for each query, so the
final ranking sees k rows per query and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Segments per vector, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Queries broadcast at once.
QUERY_BLOCK = 20_000
#: Queries and items compared at once inside a task, which bounds its memory.
TILE = 2048
#: Below this share of surviving pairs, pairs are worked on one by one instead of as whole matrices.
SPARSE = 0.05


def to_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components: zeros fill up shorter ones, surplus components are cut."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v[:width]
    return out


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each segment; their inner products bound those of the vectors."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    length = np.diff(edges)
    sums = np.add.reduceat(vectors, edges[:-1], axis=1)
    squares = np.add.reduceat(vectors**2, edges[:-1], axis=1)
    return np.hstack([sums / np.sqrt(length), np.sqrt(np.maximum(0, squares - sums**2 / length))])


def products(a: np.ndarray, b: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Inner products of the surviving pairs, in the order of ``np.nonzero(alive)``."""
    if alive.mean() > SPARSE:
        return (a @ b.T)[alive]
    i, j = np.nonzero(alive)
    return np.einsum("ij,ij->i", a[i], b[j])


class Best:
    """The k best items found so far for each query of a tile."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, k: int):
        self.keys, self.vectors, self.k = keys, vectors, k
        self.levels = [statistics(vectors, n) for n in RESOLUTIONS]
        self.least = np.full(len(keys), -np.inf)
        self.query, self.item, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, keys: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray]) -> None:
        alive = self.keys[:, None] != keys[None, :]
        for own, other in zip(self.levels, levels):
            bound = products(own, other, alive)
            i, j = np.nonzero(alive)
            low = bound + 1e-9 * (1 + np.abs(bound)) < self.least[i]
            alive[i[low], j[low]] = False
        i, j = np.nonzero(alive)
        score = products(self.vectors, vectors, alive)
        keep = score >= self.least[i]
        query, item = np.concatenate([self.query, i[keep]]), np.concatenate([self.item, keys[j[keep]]])
        score = np.concatenate([self.score, score[keep]])
        order = np.lexsort((item, -score, query))
        query, item, score = query[order], item[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.item, self.score = (x[rank < self.k] for x in (query, item, score))
        full = query[rank == self.k - 1]
        self.least[full] = score[rank == self.k - 1]


def search_block(items: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The k best items of each task for each of ``queries``, which are broadcast."""
    width = max((len(v) for v in queries["vector"]), default=0)
    shared = items.sparkSession.sparkContext.broadcast((queries["key"].to_numpy(np.int64), to_matrix(queries["vector"], width)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, vectors = shared.value
        best = [Best(keys[i:i + TILE], vectors[i:i + TILE], k) for i in range(0, len(keys), TILE)] if width else []
        for batch in batches:
            for i in range(0, len(batch), TILE):
                part = batch.iloc[i:i + TILE]
                own = to_matrix(part["vector"], width)
                levels = [statistics(own, n) for n in RESOLUTIONS] if width else []
                for b in best:
                    b.add(part["key"].to_numpy(np.int64), own, levels)
        for b in best:
            yield pd.DataFrame({"query": b.keys[b.query], "item": b.item, "score": b.score})

    return items.mapInPandas(search, "query bigint, item bigint, score double")


def top_k(queries: DataFrame, items: DataFrame, *, key: str, vector: str, k: int) -> DataFrame:
    """(query_id, rank, key, score): for each query the k items of highest inner product, ties to the smaller key.

    An item with the query's own key is left out. Vectors that are null or hold
    null or non-finite components take no part, nor do null keys. Shorter
    vectors count as filled up with zeros. Fewer than k items give fewer rows.
    Of queries that share a key one counts.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite & (F.size(vector) > 0)).select(
            F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))

    items, found, block = usable(items), None, []
    for row in usable(queries).dropDuplicates(["key"]).toLocalIterator():
        block.append((row.key, row.vector))
        if len(block) == QUERY_BLOCK:
            part, block = search_block(items, pd.DataFrame(block, columns=["key", "vector"]), k), []
            found = part if found is None else found.union(part)
    if block or found is None:
        part = search_block(items, pd.DataFrame(block, columns=["key", "vector"]), k)
        found = part if found is None else found.union(part)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("item").alias(key), "score")
