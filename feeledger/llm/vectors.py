"""Vectors as integer points inside Spark tasks, and sums that tasks hand over."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest size of a component after scaling; squared distances of 64 of them still fit in a long.
LARGEST = 1 << 27


def whole(vector: Column, length: int | None = None) -> Column:
    """True for a vector without null or non-finite components, of this length if one is given."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.size(vector) > 0 if length is None else F.size(vector) == length
    return F.coalesce(finite & fits, F.lit(False))


def scaled(components: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component as an integer."""
    values = np.floor(components.astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST // scale}")
    return values.astype(np.int64)


def points(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """One row of scaled components for each of the whole vectors of an Arrow list column."""
    return scaled(column.flatten().to_numpy(zero_copy_only=False), scale).reshape(-1, length)


def lists(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as an Arrow list."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def total(parts: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum of the long arrays of all tasks, place by place; ``size`` bounds what the driver gets."""
    sums = np.zeros(size, np.int64)
    for place, value in parts.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = value
    return sums
