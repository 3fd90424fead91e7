"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, forall, lit

from carbontally.functions.numbers import is_finite


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite components."""
    return coalesce(forall(vector, lambda component: is_finite(component)), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix. Requires one or more valid vectors of equal length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), len(vectors[0]))
    )
