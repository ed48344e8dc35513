"""Helpers for operators on embedding vectors: which vectors count, whole-number components, distances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole-number components stay within this bound, so that squared distances of up to 500 of them are exact in
#: double precision. A component beyond it counts as the bound.
LARGEST = 1 << 21


def is_usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has exactly ``dimensions`` components, none of them NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == dimensions) & finite


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, as integers."""
    return F.transform(vector, lambda x: F.floor(
        F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int"))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every point to every center; exact for whole-number components."""
    return (points ** 2).sum(1)[:, None] - 2 * points @ centers.T + (centers ** 2).sum(1)


def floor_means(sums: Sequence[int], count: int) -> list[int]:
    """The componentwise mean of whole numbers, rounded down exactly."""
    return [total // count for total in sums]
