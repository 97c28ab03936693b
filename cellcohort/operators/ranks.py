"""Exact ranks and running totals within groups of any size.

A window over a whole group runs in one task, and there may be only five groups. To increase
parallelism, the sort column is split into *buckets*: consecutive ranges with similar row counts.
Windows run per group and bucket, then add an offset from the preceding buckets. The boundaries are
approximate but only affect load balancing: every row is ranked and the results are exact.

These functions scan their input more than once, so pass a materialized DataFrame. Group keys must
not be null.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

BUCKET_COLUMN = "slice"
BUCKETS_PER_PARTITION = 4
SAMPLES_PER_BUCKET = 200


def bucket_count(df: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def sample_bucket_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Estimate bucket boundaries from a random sample, as Spark does for a sort.

    A sketch of all values that is accurate enough for thousands of buckets takes megabytes per
    input task, and a single task would have to merge them all.
    """
    num_buckets = bucket_count(df)
    fraction = min(SAMPLES_PER_BUCKET * num_buckets / max(df.count(), 1), 1.0)
    sampled = df.select(value_col).sample(fraction, seed=0)
    levels = [i / num_buckets for i in range(1, num_buckets)]
    return [
        boundary + 0.0
        for boundary in sampled.approxQuantile(value_col, levels, 0.1 / num_buckets)
    ] or [0.0]


def _assign_buckets(
    df: DataFrame, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    # Adding 0.0 converts -0.0 to 0.0; the bucket search would otherwise treat them as distinct.
    normalized = df.dropna(subset=value_col).withColumn(value_col, col(value_col) + 0.0)
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=BUCKET_COLUMN
    ).transform(normalized)
    return bucketed.withColumn(BUCKET_COLUMN, floor(BUCKET_COLUMN))


def bucket_by_value(
    df: DataFrame, value_col: str, boundaries: Sequence[float] = ()
) -> DataFrame:
    """Assign range buckets by ``value_col``, dropping nulls. Equal values share a bucket.

    Steps over the same values can reuse ``boundaries`` from :func:`sample_bucket_boundaries`.
    """
    return _assign_buckets(
        df, value_col, boundaries or sample_bucket_boundaries(df, value_col)
    )


def bucket_with_salting(df: DataFrame, value_col: str, row_id: Column) -> DataFrame:
    """Like :func:`bucket_by_value`, but salt each hot value across as many buckets as it fills."""
    boundaries = sample_bucket_boundaries(df, value_col)
    hot_values = {
        boundary: count for boundary, count in Counter(boundaries).items() if count > 1
    }
    salt_counts = map_from_arrays(
        lit(list(hot_values)).cast("array<double>"),
        lit(list(hot_values.values())).cast("array<int>"),
    )
    # A boundary is the minimum of its range, so its salted buckets sort before the range's other rows.
    hot_salt = pmod(xxhash64(row_id), try_element_at(salt_counts, value_col))
    salt = coalesce(hot_salt, lit(len(boundaries)))
    bucketed = _assign_buckets(df, value_col, boundaries)
    return bucketed.withColumn(
        BUCKET_COLUMN, col(BUCKET_COLUMN) * (len(boundaries) + 1) + salt
    )


def bucket_offsets(
    bucketed: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum each measure per group and bucket: within the bucket (``_inside``), over the preceding
    buckets (``_before``) and over the whole group (``_total``)."""
    group_window = Window.partitionBy(*keys)
    sums = [
        F.sum(measure).alias(f"{name}_inside") for name, measure in measures.items()
    ]
    offsets = {}
    for name in measures:
        bucket_sum = col(f"{name}_inside")
        offsets[f"{name}_before"] = (
            F.sum(bucket_sum).over(group_window.orderBy(BUCKET_COLUMN)) - bucket_sum
        )
        offsets[f"{name}_total"] = F.sum(bucket_sum).over(group_window)
    return bucketed.groupBy(*keys, BUCKET_COLUMN).agg(*sums).withColumns(offsets)


def running_totals(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    with_ties: bool = False,
    **measures: Column,
) -> DataFrame:
    """Add each measure's running sum and group ``_total``, for groups of any size.

    Rows are ordered by bucket, then by ``order_by``. The sum includes the current row and, if
    ``with_ties`` is set, all rows tied with it. The offsets are joined on the window's partition
    keys, so the rows are shuffled only once.
    """
    bucket_keys = [*keys, BUCKET_COLUMN]
    window = Window.partitionBy(bucket_keys).orderBy(*order_by)
    frame = window.rangeBetween if with_ties else window.rowsBetween
    running_window = frame(Window.unboundedPreceding, Window.currentRow)
    return (
        bucketed.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .join(bucket_offsets(bucketed, keys, **measures), bucket_keys)
        .select(
            *bucketed.columns,
            *((col(name) + col(f"{name}_before")).alias(name) for name in measures),
            *(f"{name}_total" for name in measures),
        )
    )


def with_row_number(
    bucketed: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group size ``n``."""
    numbered = running_totals(bucketed, keys, order_by, position=lit(1))
    return numbered.withColumnRenamed("position_total", "n")


def with_suffix_min(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum ``value`` over a group's current and following rows as ``output_col``."""
    following_rows = Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(desc(order_by))
    following_buckets = (
        Window.partitionBy(*keys)
        .orderBy(desc(BUCKET_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_min = F.min(F.min(value)).over(following_buckets)
    bucket_suffix_mins = bucketed.groupBy(*keys, BUCKET_COLUMN).agg(
        following_min.alias("beyond")
    )
    return (
        bucketed.withColumn(output_col, F.min(value).over(following_rows))
        .join(bucket_suffix_mins, [*keys, BUCKET_COLUMN])
        .select(*bucketed.columns, least(output_col, "beyond").alias(output_col))
    )
