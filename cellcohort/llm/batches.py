"""Helpers for sending size-bounded Arrow batches and broadcast models to Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
_RESULTS_PER_BATCH = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch can exceed this limit by one row, so leave headroom for it to fit in a single slice.
_BATCH_BYTES = SLICE_BYTES * 7 // 8

Batches = Iterator[pa.RecordBatch]
Value = TypeVar("Value")


def broadcast_per_worker(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a bounded-size object with its code and return a getter for it.

    Each Python worker deserializes the object only once.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value["packed"])
        return broadcast.value["value"]

    return get_value


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at about one slice, unless it is already configured.

    With Spark's 64 MB default, every running task holds several off-heap copies of a large batch.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices that hold at most ``max_bytes`` of text plus one row."""
    for batch in filter(len, batches):
        texts = [
            column
            for column in batch.columns
            if column.type in ("string", "large_string")
        ]
        row_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in texts
        )
        boundaries = np.flatnonzero(np.diff(np.cumsum(row_bytes) // max_bytes)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch[start:stop]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group, with output schema ``ddl``. The caller must bound group sizes.

    Keys must be non-null integers. Unlike ``applyInArrow``, many small groups share one transfer.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def split_by_key(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield tuple(key_values[start]), batch[start:stop]

    def process_partition(batches: Batches) -> Batches:
        results, buffered_bytes = [], 0
        for _, chunks in groupby(split_by_key(batches), key=itemgetter(0)):
            group = pa.concat_batches([chunk for _, chunk in chunks])
            results.append(pa.record_batch(list(func(group)), schema=schema))
            buffered_bytes += results[-1].get_total_buffer_size()
            if buffered_bytes >= SLICE_BYTES or len(results) == _RESULTS_PER_BATCH:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    partitioned = (
        limit_arrow_batch_size(df).repartition(*keys).sortWithinPartitions(*keys)
    )
    return partitioned.mapInArrow(process_partition, ddl)
