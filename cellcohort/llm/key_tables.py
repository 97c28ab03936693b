"""Count keys in texts, such as words or byte n-grams, and sum their values from a lookup table.

The lookup table can be any size. A bounded number of its most frequent rows are broadcast, which
resolves nearly all occurrences map-side. Rare keys go through a shuffle join, so sums are exact.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, log2

from cellcohort.llm.batches import Batches, limit_arrow_batch_size, slice_text_batches
from cellcohort.llm.ragged import run_start_mask, row_sums
from cellcohort.workspace import materialize

# Limit per-task memory to about 50 MB for the broadcast rows and 100 MB for partial counts.
MAX_FREQUENT_KEYS = 750_000
_TALLY_ROWS = 1_500_000

# Maps texts to a flat array of 64-bit keys and each text's offsets into that array.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(docs: DataFrame, extract: KeyExtractor) -> DataFrame:
    """Return each ``key`` in the texts with its ``count``, pre-aggregating before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        buffered: list[pa.RecordBatch] = []
        for batch in slice_text_batches(batches):
            keys, counts = np.unique(
                extract(batch["text"])[0].view(np.int64), return_counts=True
            )
            buffered.append(pa.record_batch({"key": keys, "count": counts}))
            if sum(map(len, buffered)) > _TALLY_ROWS:
                buffered = [_merge_key_counts(buffered)]
                if len(buffered[0]) > _TALLY_ROWS // 2:
                    yield buffered.pop()
        if buffered:
            yield _merge_key_counts(buffered)

    texts = limit_arrow_batch_size(docs).select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_key_values(
    docs: DataFrame,
    extract: KeyExtractor,
    table: DataFrame,
    score_unknown_keys: Callable[[DataFrame], DataFrame] | None = None,
    frequent_rows: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Sum the lookup values of each document's keys.

    Returns one row per ``doc_id`` with the number of ``texts``, ``keys`` and ``known`` keys, and
    the ``total`` of their values.

    ``table`` is a materialized table of ``key``, ``count`` and ``value``. Missing keys contribute
    0, unless ``score_unknown_keys`` is given to map a DataFrame of them to ``key`` and ``value``.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_values(table, frequent_rows)
    )
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    partial_sums = materialize(
        limit_arrow_batch_size(texts).mapInArrow(
            partial(_sum_frequent_values, extract, frequent),
            "doc_id long, keys long, known long, total double,"
            " rare array<struct<key: long, times: long>>",
        )
    )
    rare_keys = partial_sums.select("doc_id", inline("rare"))
    values = table.select("key", "value", lit(1).alias("is_known"))
    if score_unknown_keys:
        unknown_keys = (
            rare_keys.select("key").distinct().join(table, "key", "left_anti")
        )
        values = values.unionByName(
            materialize(score_unknown_keys(unknown_keys)).withColumn("is_known", lit(0))
        )
    rare_sums = rare_keys.join(values, "key").select(
        "doc_id",
        (col("times") * col("is_known")).alias("known"),
        (col("times") * col("value")).alias("total"),
    )
    return (
        partial_sums.drop("rare")
        .withColumn("texts", lit(1))
        .unionByName(rare_sums, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "keys", "known", "total")))
    )


def _merge_key_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Sum counts by key. Each batch is already sorted by key, so the stable sort only merges."""
    keys, counts = (
        column.to_numpy() for column in pa.concat_batches(partial_counts).columns
    )
    order = keys.argsort(kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order], np.zeros(1, int)))
    sums = np.add.reduceat(counts[order], run_starts)
    return pa.record_batch({"key": keys[order[run_starts]], "count": sums})


def _collect_frequent_values(table: DataFrame, limit: int) -> pd.Series:
    """Collect values by key, using the lowest count threshold that keeps at most ``limit`` rows."""
    count_bucket = floor(4 * log2("count"))
    histogram = table.groupBy(count_bucket.alias("level")).count().collect()
    threshold = -1
    for row in sorted(histogram, reverse=True):
        limit -= row["count"]
        if limit < 0:
            threshold = row["level"]
            break
    rows = table.where(count_bucket > threshold).select("key", "value").toArrow()
    return pd.Series(rows["value"].to_numpy(), rows["key"].to_numpy())


def _sum_frequent_values(
    extract: KeyExtractor, frequent: Broadcast, batches: Batches
) -> Batches:
    # get_indexer returns -1 for a missing key, which selects the appended zero.
    index = frequent.value.index
    values = np.append(frequent.value.to_numpy(), 0.0)
    for batch in slice_text_batches(batches):
        keys, bounds = extract(batch["text"])
        keys = keys.view(np.int64)
        value_indices = index.get_indexer(keys)
        miss_indices = np.flatnonzero(value_indices < 0)
        rows = np.searchsorted(bounds, miss_indices, side="right") - 1
        misses = pa.table({"row": rows, "key": keys[miss_indices]}).group_by(
            ["row", "key"], False
        )
        rare_counts = misses.aggregate([([], "count_all")]).sort_by("row")
        rare_columns = [rare_counts[name].to_numpy() for name in ("key", "count_all")]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "keys": np.diff(bounds),
                "known": np.diff(bounds) - np.bincount(rows, minlength=len(batch)),
                "total": row_sums(values[value_indices], bounds),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(
                        rare_counts["row"].to_numpy(), np.arange(len(batch) + 1)
                    ),
                    pa.StructArray.from_arrays(rare_columns, names=["key", "times"]),
                ),
            }
        )
