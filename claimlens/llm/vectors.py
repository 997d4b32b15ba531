"""Vectors in array columns: which rows are usable, and their matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is there, has components, and none that is null, NaN or infinite."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return rows.where((F.size(vector_col) > 0) & whole)


def dimensions(rows: DataFrame, vector_col: str) -> tuple[int, int]:
    """The greatest length of a vector, and how many rows have it."""
    found = rows.groupBy(F.size(vector_col).alias("d")).count().agg(F.max(F.struct("d", "count")).alias("top")).first().top
    return (found["d"], found["count"]) if found else (0, 0)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, without nulls, as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
