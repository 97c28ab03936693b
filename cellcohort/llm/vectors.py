"""Helpers for embedding columns and for converting them to NumPy matrices within a task."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, when


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-null and every element is a finite number."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def deduplicate_vectors(embeddings: DataFrame, element_type: str) -> DataFrame:
    """Return each non-null ``vec_id`` once, as ``id``, with its minimum finite ``vector`` or null."""
    vector = col("embedding").cast(f"array<{element_type}>")
    return (
        embeddings.dropna(subset="vec_id")
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(when(is_finite(vector), vector)).alias("vector"))
    )


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(vectors), max(lengths.max(initial=0), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero rows are left unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)
