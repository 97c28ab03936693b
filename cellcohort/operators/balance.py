"""Partition sizing and skew detection to bound the rows per task. Neither affects results."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from cellcohort.workspace import prepare_lookup

ROWS_PER_TASK = 1_000_000
CROWD_ROWS = 20_000

_SAMPLES_PER_HOT_KEY = 50


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that bounds rows per task and uses all cores unless the input is tiny."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(10 * rows / ROWS_PER_TASK)
    )
    return max(math.ceil(rows / ROWS_PER_TASK), parallelism, 1)


def flag_hot_keys(rows: DataFrame, column: str) -> DataFrame:
    """Add ``is_crowded``, true for keys estimated by sampling to have ``CROWD_ROWS`` or more."""
    fraction = min(_SAMPLES_PER_HOT_KEY / CROWD_ROWS, 1.0)
    sampled_keys = rows.select(col(column).alias("crowd")).sample(fraction, seed=0)
    key_counts = sampled_keys.groupBy("crowd").agg(count("*").alias("probes"))
    hot_keys = prepare_lookup(key_counts.where(col("probes") >= fraction * CROWD_ROWS))
    joined = rows.join(hot_keys, col(column).eqNullSafe(col("crowd")), "left")
    return joined.select(*rows.columns, isnotnull("probes").alias("is_crowded"))
