"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column, dimensions: int | None = None) -> Column:
    """Whether ``vector`` is an array of finite numbers, without NULL, and has ``dimensions``."""
    right = F.size(vector) > 0 if dimensions is None else F.size(vector) == dimensions
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(right & finite, F.lit(False))


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles for each vector; all must have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 0))
