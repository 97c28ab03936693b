"""Deterministic, bounded-size sampling for fitting classifiers and codebooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

# Oversample before applying the limit so the result rarely falls short of the requested size.
OVERSAMPLING_FACTOR = 1.25


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most ``size`` rows, independently of partitioning. Scans ``df`` twice."""
    uniform = hash_uniform(*keys)
    return (
        df.where(uniform < OVERSAMPLING_FACTOR * size / max(df.count(), 1))
        .orderBy(uniform)
        .limit(size)
    )
