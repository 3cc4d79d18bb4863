"""Approximate nearest neighbours by counting hash collisions.

Each vector is projected on random lines, and each line keeps its vectors in sorted order. A
query opens a window around its own place on every line; a vector that lies in the windows of
many lines is probably near. Windows are widened step by step over the same sorted orders
(virtual rehashing) until enough vectors have passed the collision threshold, and those are
compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.sources.tables import read_table

LINES = 128
THRESHOLD = 0.65  # share of the lines on which a vector must lie in the query's window
SAMPLE = 128  # vectors of a block from which the first window of a query is estimated
WIDENING = 1.1
VERIFIED_SHARE = 0.2  # of a block's vectors, at least, before the search may stop
BLOCK = 8192  # vectors, and queries, that one task compares at a time
LENGTH_RATIO = 1.25  # vectors searched together differ in length by no more than this
TOGETHER = 32  # queries searched at the same time
SEED = 7


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not zero, and only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """Sorted projections of a block of vectors, searched for the largest inner products.

    Vectors get one more component that brings all to the same length; then the largest inner
    product is the least distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        squares = (vectors * vectors).sum(axis=1)
        self._length = np.sqrt(squares.max())
        missing = np.sqrt(np.maximum(squares.max() - squares, 0))
        self._lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, LINES))
        projected = np.column_stack([vectors, missing]) @ self._lines
        order = np.argsort(projected, axis=0)
        self._sorted = np.take_along_axis(projected, order, axis=0).T.copy()
        self._ranks = np.argsort(order, axis=0).T.astype("uint16", order="C")
        self._sample = projected[:: max(1, len(projected) // SAMPLE)]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, up to ``k`` of the block's ids and their scores, best first."""
        scaled = queries * (self._length / np.sqrt((queries * queries).sum(axis=1, keepdims=True)))
        centres = scaled @ self._lines[:-1]
        for first in range(0, len(ids), TOGETHER):
            part = slice(first, first + TOGETHER)
            for own, query, near in zip(ids[part], queries[part], self._candidates(centres[part], k)):
                near = near[self._ids[near] != own]
                scores = np.einsum("ij,j->i", self._vectors[near], query)
                if len(near) > k:
                    good = scores >= np.partition(scores, -k)[-k]  # with all ties of the last place
                    near, scores = near[good], scores[good]
                best = np.lexsort((self._ids[near], -scores))[:k]
                yield self._ids[near][best], scores[best]

    def _candidates(self, centres: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the vectors over the threshold, in the first windows that find enough."""
        everything = np.arange(len(self._ids))
        wanted = max(10 * k, int(VERIFIED_SHARE * len(everything)))
        found = [everything] * len(centres)
        if len(everything) <= wanted:
            return found
        waiting = np.arange(len(centres))
        half = np.array([self._first_window(centre) for centre in centres])
        while len(waiting):
            enough = self._collisions(centres[waiting], half[waiting]) >= THRESHOLD * LINES
            done = enough.sum(axis=1) >= wanted
            for query, near in zip(waiting[done], enough[done]):
                found[query] = np.flatnonzero(near)
            waiting = waiting[~done]
            half *= WIDENING
        return found

    def _first_window(self, centre: np.ndarray) -> float:
        """Half a width at which ``VERIFIED_SHARE`` of the vectors probably pass the threshold.

        Where so many vectors equal the query, that would be 0, which no widening changes, so it
        is the least distance of another one.
        """
        needed = int(np.ceil(THRESHOLD * LINES)) - 1
        widths = np.partition(np.abs(self._sample - centre), needed, axis=1)[:, needed]
        apart = widths[widths > 0]
        least = apart.min() if len(apart) else np.ptp(self._sorted) + 1
        return max(WIDENING * np.quantile(widths, VERIFIED_SHARE), least)

    def _collisions(self, centres: np.ndarray, half: np.ndarray) -> np.ndarray:
        """On how many lines each vector lies within ``half`` of each query.

        The window on a line is a range of its sorted order, so ranks tell who lies in it.
        """
        count = np.zeros((len(centres), len(self._ids)), dtype="uint8")
        above, inside = np.empty(count.shape, dtype="uint16"), np.empty(count.shape, dtype=bool)
        for line, ranks, centre in zip(self._sorted, self._ranks, centres.T):
            low = line.searchsorted(centre - half).astype("uint16")[:, None]
            high = line.searchsorted(centre + half, "right").astype("uint16")[:, None]
            np.subtract(ranks, low, out=above)  # unsigned: ranks below ``low`` wrap around
            np.less(above, high - low, out=inside)
            count += inside.view("uint8")
        return count


def search_by_length(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As :meth:`CollisionIndex.search`, with an index for each group of vectors of similar length.

    Short vectors brought to the length of a much longer one would all look equally far away.
    """
    groups = np.rint(np.log(np.linalg.norm(vectors, axis=1)) / np.log(LENGTH_RATIO))
    alike = [groups == group for group in np.unique(groups)]
    searches = [CollisionIndex(ids[rows], vectors[rows]).search(query_ids, queries, k) for rows in alike]
    for found in zip(*searches):
        near, scores = map(np.concatenate, zip(*found))
        best = np.lexsort((near, -scores))[:k]
        yield near[best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` nearest vectors found.

    Both tables have ``vec_id`` and ``embedding``. Nearness is the inner product in double
    precision; ties go to the smaller ``vec_id``. A query is not compared with vectors of its
    own id, nor with vectors of another dimension. Vectors that are null, zero or not finite
    take no part, nor do rows without an id. Rows that share a ``vec_id`` are one vector or query.

    Vectors and queries are dealt into blocks by a hash of their ids, and every block of
    queries meets every block of vectors. Each meeting returns at most ``k`` rows a query.
    """
    kept = [
        table.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("size")
        )
        for table in (vectors, queries)
    ]
    blocks = [max(1, -(-table.count() // BLOCK)) for table in (vectors, queries)]
    hashed = F.xxhash64("vec_id")
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    own = [F.pmod(hashed, F.lit(n)).cast("int") for n in blocks]
    meetings = ["block", "query_block", "size"]
    candidates = kept[0].withColumn("block", own[0]).withColumn("query_block", every[1])
    asked = kept[1].withColumn("query_block", own[1]).withColumn("block", every[0])

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Ids and vectors; rows that repeat an id are in the same block, and one of them stays."""
        flat = table.column("embedding").combine_chunks().flatten().to_numpy()
        ids, rows = np.unique(table.column("vec_id").to_numpy(), return_index=True)
        return ids, flat.reshape(table.num_rows, -1)[rows]

    def meet(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and queries.num_rows:
            ids, wanted = matrix(queries)
            for own_id, (near, scores) in zip(ids, search_by_length(*matrix(block), ids, wanted, k)):
                found.append((np.full(len(near), own_id), near, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.groupBy(*meetings)
        .cogroup(asked.groupBy(*meetings))
        .applyInArrow(meet, "query_id bigint, vec_id bigint, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``, by id."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
