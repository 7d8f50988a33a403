"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first rounded to whole steps, so that their covariance can be computed without any
rounding. The bits of a block of rows are regrouped into planes, one for each dimension and bit,
in which a machine word holds 64 rows. The cross-product of two dimensions is then the number of
rows that two planes share, counted word by word and weighted by the value of the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Codes of larger vectors stay at this bound, so that differences fit into 64 bits.
LARGEST_CODE = 2.0 ** 62


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learned: row count, sum of the codes of each dimension, unit
    directions (one a column) with their variances, and the variance of all dimensions together."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    steps: int


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def codes(column: pa.Array, steps: int, width: int = 0) -> np.ndarray:
    """Vectors in whole steps of ``1 / steps``, rounded down. Entries that a vector lacks are zero."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = np.zeros((len(column), max(width, lengths.max(initial=0))))
    values[np.arange(values.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(values * steps), -LARGEST_CODE, LARGEST_CODE).astype(np.int64)


def cross_products(block: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of a block of whole numbers, as Python integers: entry (i, j) is
    the sum of column i times column j. Column 0 of the result stands for a constant 1, so it
    holds the row count and the sums of the columns."""
    rows, width = block.shape
    low = block.min(axis=0)
    shifted = (block - low).view(np.uint64)
    bits = int(shifted.max(initial=0)).bit_length()
    planes = np.zeros((bits, width, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> np.uint64(bit)).astype(np.uint8) & 1, axis=0)
        planes[bit, :, :len(packed)] = packed.T
    planes = planes.view(np.uint64)

    shared = np.zeros((2 * bits, width, width), np.int64)  # by the weight of the two bits together
    for bit in range(bits):
        for column in range(width):
            common = np.bitwise_count(planes[bit, column] & planes[bit:]).sum(axis=2, dtype=np.int64)
            shared[2 * bit:bit + bits, column] += common
            shared[2 * bit + 1:bit + bits, :, column] += common[1:]
    products = sum((counts.astype(object) << weight for weight, counts in enumerate(shared)), np.zeros((width, width), object))
    sums = sum((np.bitwise_count(plane).sum(axis=1, dtype=np.int64).astype(object) << bit
                for bit, plane in enumerate(planes)), np.zeros(width, object))

    low = low.astype(object)
    result = np.empty((width + 1, width + 1), object)
    result[0, 0] = rows
    result[0, 1:] = result[1:, 0] = sums + rows * low
    result[1:, 1:] = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return result


def fit_whitening(embeddings: DataFrame, components: int = 32, steps: int = 64, vector: str = "embedding") -> Whitening:
    """Learn the ``components`` directions of largest variance from all vectors.

    Every entry is taken in whole steps of ``1 / steps``; counts, sums and cross-products are
    exact integers up to 38 digits. Vectors that are null or hold null or non-finite entries take
    no part; repeated rows count each time. Shorter vectors are filled up with zeros. Directions
    without variance are left out, so there can be fewer than ``components``, and none for a
    table that is empty or holds one distinct vector.

    Each task sends one number per pair of dimensions, whatever its number of rows; the driver
    gets one per pair and decomposes a matrix of dimensions x dimensions.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            if batch.num_rows:
                part = cross_products(codes(batch.column(0), steps))
                if len(part) < len(total):
                    total, part = part, total
                part[:len(total), :len(total)] += total
                total = part
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    cells = (
        embeddings.where(is_finite(vector)).select(vector)
        .mapInArrow(sums, "i int, j int, total decimal(38,0)")
        .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    )
    size = max((cell.j for cell in cells), default=0) + 1
    products = np.zeros((size, size), object)
    for cell in cells:
        products[cell.i, cell.j] = products[cell.j, cell.i] = int(cell.total)
    rows, column_sums = products[0, 0], products[0, 1:]
    if not rows or size == 1:
        return Whitening(rows, column_sums, np.zeros((size - 1, 0)), np.zeros(0), 0.0, steps)

    covariance = ((rows * products[1:, 1:] - np.outer(column_sums, column_sums)) / rows ** 2).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * len(variances) * np.finfo(np.float64).eps]
    return Whitening(rows, column_sums, directions[:, order], variances[order], float(np.trace(covariance)), steps)


def whiten(embeddings: DataFrame, model: Whitening, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Project vectors onto the learned directions: ``key``, ``deviation`` and ``whitened``.

    ``whitened`` is the centred vector along each direction, divided by the standard deviation
    there. ``deviation`` is the squared distance from the mean, in steps and times the squared row
    count of the fit, which makes it a whole number; it is null beyond 38 digits. Vectors that
    are null or hold null or non-finite entries are dropped; repeated rows stay.
    """
    scaled = model.directions / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = codes(batch.column(1), model.steps, len(model.sums))[:, :len(model.sums)]
            reach = model.rows * int(np.abs(block).max(initial=0)) + max(map(abs, model.sums), default=0)
            # Machine integers where no square can overflow, else Python's.
            exact = np.int64 if block.shape[1] * reach ** 2 < 2 ** 63 else object
            centred = block.astype(exact) * model.rows - model.sums.astype(exact)
            whitened = (centred / max(model.rows, 1)).astype(np.float64) @ scaled
            deviation = [Decimal(int(d)) if d < 10 ** 38 else None for d in (centred * centred).sum(axis=1)]
            offsets = np.arange(len(block) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))], [key, "deviation", "whitened"])

    kind = embeddings.schema[key].dataType.simpleString()
    return embeddings.where(is_finite(vector)).select(key, vector).mapInArrow(
        project, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of whitened vectors is from the identity: the largest absolute
    entry of their difference, over all rows; null without rows or components."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                values = np.hstack([np.ones((len(values), 1)), values])
                total = total + values.T @ values
        i, j = np.triu_indices(len(total) if np.ndim(total) else 0)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array(total[i, j] if len(i) else [], pa.float64())], ["i", "j", "total"])

    cells = {(c.i, c.j): c.total for c in whitened.select("whitened").mapInArrow(sums, "i int, j int, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    return max((abs(total / cells[0, 0] - cells[0, i] * cells[0, j] / cells[0, 0] ** 2 - (i == j))
                for (i, j), total in cells.items() if i), default=None)
