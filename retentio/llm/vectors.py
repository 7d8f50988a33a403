"""Embedding columns: which vectors can be compared, and their transfer to NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_comparable(vector: str) -> Column:
    """Whether a vector has a direction: components present, all finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow list column without nulls, all lists of one length, as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by the largest component first, so none overflows."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True) if len(matrix) else matrix
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True) if len(matrix) else matrix
