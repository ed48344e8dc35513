"""Compression of vectors to short codes, with codebooks trained where their members live.

A vector is cut into equal parts, and each part is coded as the number of the
nearest entry of its position's codebook.  For training, every part is a row
that lives with the other parts of its entry: rows are partitioned by position,
entry and a salt that spreads popular entries.  An entry's owners add up their
resident parts, the entry moves to the mean, and the owners look for each
resident's nearest entry anew.  Only parts whose entry changed go through the
next shuffle; all others stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceworks.llm.vectors import as_matrix, floor_means, squared_distances

#: Codes have two hexadecimal digits for each part.
MAX_ENTRIES = 256


def _nearest_entry(codebooks: np.ndarray) -> Callable[[Column, Column], Column]:
    """The nearest entry of the codebook at a part's position; ties go to the smaller number."""

    @F.arrow_udf("int")
    def nearest(positions: pa.Array, parts: pa.Array) -> pa.Array:
        position, part = positions.to_numpy(), as_matrix(parts)
        entry = np.zeros(len(part), np.int32)
        for at in np.unique(position):
            here = np.flatnonzero(position == at)
            entry[here] = squared_distances(part[here], codebooks[at]).argmin(1)
        return pa.array(entry)

    return nearest


def _at_owners(parts: DataFrame) -> DataFrame:
    """Send every part to an owner of its entry."""
    width = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(width, "position", "entry", "salt")


def _moved_entries(owned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moved to the mean of its parts; an entry without parts stays."""
    sums = F.array(*[F.sum(F.get("part", F.lit(at))) for at in range(codebooks.shape[2])])
    moved = codebooks.copy()
    for row in owned.groupBy("position", "entry").agg(F.count("*").alias("members"), sums.alias("sums")).collect():
        moved[row["position"], row["entry"]] = floor_means(row["sums"], row["members"])
    return moved


def train_codebooks(vectors: DataFrame, id_column: str, positions: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (position, entry, component) for the ``components`` (arrays of whole numbers) of all rows.

    The length of the vectors must be a multiple of ``positions``.  Codebooks
    start as the parts of the vectors with the smallest ids.  With fewer
    vectors than ``entries`` they have as many entries as there are vectors,
    so without vectors they are empty.
    """
    if entries > MAX_ENTRIES:
        raise ValueError(f"a codebook holds {MAX_ENTRIES} entries at most")
    first = [row[0] for row in vectors.orderBy(id_column, "components").select("components").limit(entries).collect()]
    if not first:
        return np.zeros((positions, 0, 0))
    codebooks = np.array(first, float).reshape(len(first), positions, -1).transpose(1, 0, 2)
    width = codebooks.shape[2]
    # Even if all parts of a position had one entry, its salts would spread them over the position's share of tasks.
    salts = math.ceil(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) / positions)
    cut = F.array(*[F.slice("components", at * width + 1, width) for at in range(positions)])
    parts = vectors.select(F.pmod(F.xxhash64(id_column), F.lit(salts)).cast("int").alias("salt"),
                           F.posexplode(cut).alias("position", "part"))
    owned = _at_owners(parts.withColumn("entry", _nearest_entry(codebooks)(F.col("position"), F.col("part"))))
    owned = owned.persist(StorageLevel.DISK_ONLY)
    stored = [owned]
    for turn in range(rounds):
        codebooks = _moved_entries(owned, codebooks)
        while len(stored) > 1:
            stored.pop(0).unpersist()
        if turn + 1 < rounds:
            told = owned.withColumn("next", _nearest_entry(codebooks)(F.col("position"), F.col("part")))
            told = told.persist(StorageLevel.DISK_ONLY)
            stored.append(told)
            staying = told.where(F.col("next") == F.col("entry")).drop("next")
            leaving = told.where(F.col("next") != F.col("entry")).withColumn("entry", F.col("next")).drop("next")
            owned = staying.unionByName(_at_owners(leaving))
    for table in stored:
        table.unpersist()
    return codebooks


def vector_code(components: Column, codebooks: np.ndarray) -> Column:
    """``code`` (two hexadecimal digits for each part) and ``error`` (squared distance to the coded vector)."""
    positions, _, width = codebooks.shape

    @F.arrow_udf("struct<code: string, error: bigint>")
    def coded(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        codes, error = np.zeros((len(points), positions), np.uint8), np.zeros(len(points))
        for at in range(positions):
            distances = squared_distances(points[:, at * width:(at + 1) * width], codebooks[at])
            codes[:, at] = distances.argmin(1)
            error += distances.min(1)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error.astype(np.int64))],
            ["code", "error"])

    return coded(components)


def decode_vectors(codes: list[str], codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, one in each row."""
    entries = np.array([list(bytes.fromhex(code)) for code in codes], int).reshape(len(codes), len(codebooks))
    return np.concatenate([book[entries[:, at]] for at, book in enumerate(codebooks)], axis=1)
