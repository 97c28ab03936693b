"""Stateful deduplication of streaming rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit the first occurrence of each distinct row, however late its duplicates arrive.

    Spark's stateful deduplication shuffles every duplicate to the task that holds the row's state.
    Each Arrow batch is therefore deduplicated before the shuffle, to limit skew from a hot row.
    State is never evicted, so it stores a 32-byte SHA-256 digest instead of the full row.
    """
    digest = unhex(sha2(to_json(struct(*df.columns), _LOSSLESS_JSON_OPTIONS), 256))
    hashed_df = df.mapInArrow(_deduplicate_batches, df.schema).withColumn(
        "row_digest", digest
    )
    return hashed_df.dropDuplicates(["row_digest"]).drop("row_digest")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
