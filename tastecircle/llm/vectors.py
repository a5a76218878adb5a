"""Columns of vectors: which rows are usable, and their values as a numpy matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is set and holds neither null nor NaN nor infinity."""
    return rows.where(F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def same_length(rows: DataFrame, column: str) -> tuple[DataFrame, int, int]:
    """The rows with vectors of the most common length (of several, the greatest), with that length and their number."""
    best = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, count = (best["size"], best["count"]) if best else (0, 0)
    return rows.where(F.size(column) == size), size, count


def matrix(column: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """One row for each vector, every entry multiplied by scale and rounded down to a whole number."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
