"""Centroid clustering whose bounds follow the geometry of moving centroids.

Every vector keeps a lower bound of its distance to all centroids but its own.
When centroids move, the bound must be loosened by as much as any of them may
have come nearer.  That is rarely the whole distance a centroid moved: the
members of a cluster lie in a sphere, and a centroid that moves sideways or
away from the sphere hardly comes nearer to it.  A vector whose own centroid is
nearer than the loosened bound keeps its cluster unseen; all others are compared
with every centroid.  Components are whole numbers, so all distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceworks.llm.vectors import as_matrix, floor_means, squared_distances
from paceworks.session import shared_dir

#: Bounds are square roots. A vector only counts as settled if it is so by more than their rounding.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Clustering:
    """``members`` (the id, ``cluster`` and squared ``distance`` of each vector), centroids, and distance sums."""

    members: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def bound_loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much another centroid may have come nearer to a member of each cluster, at most.

    ``radius`` is that of a sphere around each old centroid that holds its
    cluster.  Take the plane through the sphere's center and the line on which
    a centroid moved.  Along that line the distance to a point falls by no more
    than the cosine of the angle under which the point was seen from the old
    place, so the smallest such angle in the sphere gives the bound.  It is
    negative if every centroid moved away.
    """
    moves = after - before
    drift = np.sqrt((moves ** 2).sum(1))
    gap = np.sqrt(np.maximum(squared_distances(before, before), 0))
    along = before @ moves.T - (before * moves).sum(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.clip(along / (gap * drift), -1, 1)
        half_sine = np.minimum(radius[:, None] * (1 + ROUNDING) / gap, 1)
    half_cosine = np.sqrt(1 - half_sine ** 2)
    tilted = cosine * half_cosine + np.sqrt(1 - cosine ** 2) * half_sine
    nearer = drift * np.where((half_sine < 1) & (cosine < half_cosine), tilted, 1)
    nearer = np.where(drift > 0, nearer, 0.0)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(1)


def _nearest(centroids: np.ndarray, loosening: np.ndarray) -> Callable[[Column, Column], Column]:
    """The nearest centroid of each vector, given its last cluster and bound."""

    @F.arrow_udf("struct<cluster: int, distance: bigint, others: double>")
    def assign(vectors: pa.Array, last: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        cluster = last.field("cluster").to_numpy().copy()
        others = last.field("others").to_numpy() - loosening[cluster]
        distance = ((points - centroids[cluster]) ** 2).sum(1)
        unsure = np.flatnonzero(~(np.sqrt(distance) * (1 + ROUNDING) < others))
        if len(unsure):
            scanned = squared_distances(points[unsure], centroids)
            rows, nearest = np.arange(len(unsure)), scanned.argmin(1)
            cluster[unsure], distance[unsure] = nearest, scanned[rows, nearest]
            scanned[rows, nearest] = np.inf
            others[unsure] = np.sqrt(scanned.min(1)) * (1 - ROUNDING)
        return pa.StructArray.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64)), pa.array(others)],
            ["cluster", "distance", "others"])

    return assign


def cluster_vectors(vectors: DataFrame, id_column: str, clusters: int, rounds: int, seed: int = 0) -> Clustering:
    """Cluster the ``components`` (equally long arrays of whole numbers) of all rows.

    The first centroids are the vectors whose id has the smallest SHA-256 after
    the seed.  Each round assigns every vector to the nearest centroid (ties to
    the smaller number) and moves each centroid to the mean of its members,
    rounded down; one without members stays.  A last assignment follows.
    With fewer vectors than ``clusters`` there are as many centroids as vectors,
    and without vectors the result is empty.  Repeated rows are clustered alike.

    A round reads what the last one left on the executors' disks.  It has no
    shuffle but that of one row per cluster and task, so a lost executor costs
    its own partitions' rounds and no more.
    """
    shared_dir(vectors.sparkSession)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    first = [row[0] for row in vectors.select("components", place.alias("_place"))
             .orderBy("_place", "components").limit(clusters).collect()]
    if not first:
        empty = vectors.select(id_column, F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return Clustering(empty.limit(0), [], [])
    centroids, loosening = np.array(first, float), np.zeros(len(first))
    unknown = F.struct(F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"),
                       F.lit(-float("inf")).alias("others"))
    state, kept = vectors.select(id_column, "components", unknown.alias("near")), None
    sums = F.array(*[F.sum(F.get("components", F.lit(at))) for at in range(centroids.shape[1])])
    for turn in range(rounds + 1):
        state = state.withColumn("near", _nearest(centroids, loosening)(F.col("components"), F.col("near")))
        state.persist(StorageLevel.DISK_ONLY)
        totals = {row["cluster"]: row for row in state.groupBy("near.cluster").agg(
            F.count("*").alias("members"), F.max("near.distance").alias("farthest"),
            F.try_sum("near.distance").alias("inertia"), sums.alias("sums")).collect()}
        if kept is not None:
            kept.unpersist()
        kept = state
        if turn < rounds:
            moved, radius = centroids.copy(), np.zeros(len(first))
            for cluster, row in totals.items():
                moved[cluster] = floor_means(row["sums"], row["members"])
                radius[cluster] = np.sqrt(row["farthest"])
            loosening, centroids = bound_loosening(centroids, moved, radius), moved
    members = state.select(id_column, "near.cluster", "near.distance").checkpoint()
    state.unpersist()
    return Clustering(members, centroids.astype(int).tolist(),
                      [totals[at]["inertia"] if at in totals else 0 for at in range(len(first))])
