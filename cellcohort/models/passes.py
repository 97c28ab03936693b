"""Distributed sums of matrix products, for models with too many terms for aggregate expressions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert numeric columns to a float64 matrix with one row per record. Nulls become NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
    ).T


def sum_over_rows(
    df: DataFrame, shape: tuple[int, ...], batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over all row batches. Spark merges the per-partition sums element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((batch_fn(as_matrix(batch)) for batch in batches), np.zeros(shape))
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, total double")
    totals = np.zeros(shape)
    for flat_index, total in partial_sums_df.groupBy("cell").sum("total").collect():
        totals.flat[flat_index] = total
    return totals
