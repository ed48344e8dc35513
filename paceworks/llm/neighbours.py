"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A vantage-point tree halves its vectors by their distance to one of them.  By
the triangle inequality, a query that is far enough on one side of the dividing
distance has no neighbour on the other side.  In high dimensions few queries
are that far, so the inequality is relaxed: the distance to the other side is
multiplied by a factor before it is compared.  Factor 1 gives exact results; a
larger one skips more and may miss some.

Vectors are spread over shards by a hash, and every shard answers every query.
Copies of a vector meet in the tree as one, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceworks.llm.vectors import as_matrix

#: A shard of n vectors in all has this many times the square root of n, so that shards grow in size and in number.
SHARD_GROWTH = 16
#: The largest shard that a task should hold.
SHARD_ROWS = 1 << 18
LEAF_ROWS = 256
#: Queries that a tree answers together.
QUERY_BLOCK = 512
#: Bounds of distances are compared with a margin for their rounding.
ROUNDING = 1e-9

SHARD_COLUMNS = "shard int, is_query boolean, id bigint, vector array<float>"


class VantageTree:
    """The distinct rows of a matrix in a vantage-point tree, with the ids of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        _, first, group = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
        # Rows are numbered by their smallest id, so that ties can be broken by number.
        rank = np.argsort(np.argsort(first))
        self._points = vectors[order][np.sort(first)].astype(float)
        copies = rank[group.ravel()]
        self._ids = ids[order][np.argsort(copies, kind="stable")]
        self._starts = np.concatenate([[0], np.cumsum(np.bincount(copies, minlength=len(first)))])
        self._squares = (self._points ** 2).sum(1)
        self._root = self._split(np.arange(len(first)))

    def _split(self, rows: np.ndarray) -> tuple:
        """A node: its rows if few, else a vantage point, the reach of the near half, the start of the far one, and both."""
        if len(rows) <= LEAF_ROWS:
            return (np.sort(rows),)
        # A point at the edge tells the others apart better than one in the middle.
        start = self._points[rows[0]]
        vantage = self._points[rows[((self._points[rows] - start) ** 2).sum(1).argmax()]]
        distance = np.sqrt(((self._points[rows] - vantage) ** 2).sum(1))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        near, far = order[:half], order[half:]
        return vantage, distance[near[-1]], distance[far[0]], self._split(rows[near]), self._split(rows[far])

    def search(self, queries: np.ndarray, count: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """Distance and number of the ``count`` nearest distinct rows of each query; unfilled places are infinite."""
        found = np.full((len(queries), count), np.inf), np.full((len(queries), count), len(self._points))
        self._visit(self._root, queries, np.arange(len(queries)), found, relaxation)
        return found

    def _visit(self, node: tuple, queries: np.ndarray, active: np.ndarray, found: tuple[np.ndarray, np.ndarray],
               relaxation: float) -> None:
        if not len(active):
            return
        if len(node) == 1:
            self._compare(node[0], queries, active, found)
            return
        vantage, reach, start, near, far = node
        distance = np.sqrt(((queries[active] - vantage) ** 2).sum(1))
        inside = distance - reach < start - distance
        self._visit(near, queries, active[inside], found, relaxation)
        self._visit(far, queries, active[~inside], found, relaxation)
        for other, gap, here in ((far, start - distance, inside), (near, distance - reach, ~inside)):
            open_ = here & (gap * relaxation <= found[0][active, -1] * (1 + ROUNDING) + ROUNDING)
            self._visit(other, queries, active[open_], found, relaxation)

    def _compare(self, rows: np.ndarray, queries: np.ndarray, active: np.ndarray,
                 found: tuple[np.ndarray, np.ndarray]) -> None:
        """Merge a leaf's rows into what the active queries have found."""
        best, number = found
        some = queries[active]
        rough = (some ** 2).sum(1)[:, None] - 2 * some @ self._points[rows].T + self._squares[rows]
        margin = ROUNDING * (1 + (some ** 2).sum(1) + self._squares[rows].max())
        count = min(best.shape[1], len(rows))
        limit = np.minimum(best[active, -1] ** 2, np.partition(rough, count - 1, axis=1)[:, count - 1]
                           if count == best.shape[1] else np.inf)
        query, row = np.nonzero(rough <= (limit + margin)[:, None])
        if not len(query):
            return
        exact = np.sqrt(((some[query] - self._points[rows[row]]) ** 2).sum(1))
        hit, width = np.unique(query), best.shape[1]
        owner = np.concatenate([query, np.repeat(hit, width)])
        distances = np.concatenate([exact, best[active[hit]].ravel()])
        numbers = np.concatenate([rows[row], number[active[hit]].ravel()])
        order = np.lexsort((numbers, distances, owner))
        starts = np.searchsorted(owner[order], hit)
        chosen = order[starts[:, None] + np.arange(width)]
        best[active[hit]], number[active[hit]] = distances[chosen], numbers[chosen]

    def neighbours(self, ids: np.ndarray, queries: np.ndarray, count: int, relaxation: float
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, neighbour id and distance of the ``count`` nearest rows of each query but the one with its id."""
        asked, group = np.unique(queries, axis=0, return_inverse=True)
        distance, number = self.search(asked.astype(float), count + 1, relaxation)
        rows: tuple[list, list, list] = [], [], []
        for query, at in zip(ids.tolist(), group.ravel().tolist()):
            left = count
            for far, one in zip(distance[at].tolist(), number[at].tolist()):
                if far == math.inf or not left:
                    break
                start = self._starts[one]
                same = self._ids[start:min(self._starts[one + 1], start + left + 1)]
                same = same[same != query][:left]
                left -= len(same)
                rows[0].append(np.full(len(same), query))
                rows[1].append(same)
                rows[2].append(np.full(len(same), far))
        return tuple(np.concatenate(part) if part else np.zeros(0) for part in rows)


def _answers(count: int, relaxation: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search rows sorted by shard, the shard's vectors before its queries."""

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            shards, asking = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asking.astype(int)) != 0)) + 1
            for low, high in zip([0, *changes.tolist()], [*changes.tolist(), len(shards)]):
                if low == high:
                    continue
                if shards[low] != shard:
                    shard, held, tree = shards[low], [], None
                some = batch.slice(low, high - low)
                ids, vectors = some.column("id").to_numpy(), some.column("vector")
                if not asking[low]:
                    held.append((ids, as_matrix(vectors).astype(np.float32)))
                    continue
                if held:
                    tree, held = VantageTree(*(np.concatenate(part) for part in zip(*held))), []
                for start in range(0, len(ids) if tree else 0, QUERY_BLOCK):
                    query, found, score = tree.neighbours(
                        ids[start:start + QUERY_BLOCK], as_matrix(vectors.slice(start, QUERY_BLOCK)), count, relaxation)
                    yield pa.record_batch({"query_id": pa.array(query.astype(np.int64)),
                                           "id": pa.array(found.astype(np.int64)), "score": pa.array(score.astype(float))})

    return answers


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int, relaxation: float = 1.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``count`` nearest vectors of each query.

    Both tables have ``id`` and ``vector`` (equally long arrays of finite
    floats).  ``score`` is the Euclidean distance; ties go to the smaller id.
    A vector with the query's own id is never its neighbour.  With fewer
    vectors, all are returned; without any, nothing is.  Repeated rows of one
    id count as vectors of their own.  Of queries that share an id, the one with
    the smallest vector is answered.
    """
    total = vectors.count()
    size = min(SHARD_ROWS, math.ceil(SHARD_GROWTH * math.sqrt(total)) or 1)
    shards = max(1, math.ceil(total / size))
    placed = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                            F.lit(False).alias("is_query"), "id", "vector")
    once = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = once.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.lit(True).alias("is_query"), "id", "vector")
    found = (placed.unionByName(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "is_query")
             .mapInArrow(_answers(count, relaxation), "query_id bigint, id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "id", "score"))
