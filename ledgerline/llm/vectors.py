"""Embedding vectors as whole numbers, so that sums and scores are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_point(vector: Column | str, scale: int) -> Column:
    """floor(``scale`` * x) of each component, as longs.

    NULL for a vector that is NULL or empty, has a NULL or non-finite component, or is
    so large that an inner product of two such vectors may not fit in a long."""
    col = F.col(vector) if isinstance(vector, str) else vector
    largest = F.lit(2.0 ** 31.5) / F.sqrt(F.size(col)) / scale
    usable = (F.size(col) > 0) & F.forall(col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < largest - 1))
    return F.when(usable, F.transform(col, lambda v: F.floor(v.cast("double") * scale)))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column whose values have equal lengths, as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
