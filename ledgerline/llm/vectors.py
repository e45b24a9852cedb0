"""Embedding vectors as vectors of whole numbers, on which sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this size are taken at it, so that sums over 256 of their products fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(rows: DataFrame, column: str, scale: int, size: int | None = None) -> DataFrame:
    """``rows`` with ``vector``, the components of ``column`` times ``scale`` rounded down to integers.

    Rows whose vector is NULL or has a NULL or non-finite component are left out, and with ``size``
    those of any other number of components too.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = rows.where(F.col(column).isNotNull() & finite)
    if size is not None:
        kept = kept.where(F.size(column) == size)

    def whole(x: F.Column) -> F.Column:
        scaled = x.cast("double") * F.lit(float(scale))
        return F.floor(F.greatest(F.least(scaled, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")

    return kept.withColumn("vector", F.transform(column, whole))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal size as the rows of an integer matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1 if rows else 0)
