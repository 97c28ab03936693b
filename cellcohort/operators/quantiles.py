"""Exact quantiles of groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. Here a counting pass finds
the buckets (see :mod:`.ranks`) containing the target positions, and only those buckets are sorted.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from cellcohort.operators.ranks import BUCKET_COLUMN, bucket_by_value, bucket_offsets
from cellcohort.workspace import prepare_lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FIVE_NUMBER_SUMMARY = {"min": 0.0, **QUARTILES, "max": 1.0}

# Maps (probability, n) to the quantile's 1-based position among n sorted values.
PositionRule = Callable[[Column, Column], Column]


def linear(probability: Column, n: Column) -> Column:
    """Return the linear quantile position, as used by NumPy and Spark's ``percentile``."""
    return (n - 1) * probability + 1


def hazen(probability: Column, n: Column) -> Column:
    """Return the Hazen quantile position, as used by interactive box plots."""
    return least(greatest(n * probability + 0.5, lit(1.0)), n.cast("double"))


def quantile_rows(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Collection[float],
    value_col: str = "percentage",
    rule: PositionRule = linear,
) -> DataFrame:
    """Return one row per non-empty group and ``probability``, with the group size ``n``, the
    ``quantile``, and the observed values ``lower`` and ``upper`` it is interpolated between.

    Bucketing is skipped if ``df`` already has ``BUCKET_COLUMN``.
    """
    bucket_keys = [*keys, BUCKET_COLUMN]
    position = col("position")

    def covers_position(offset: Column, size: Column) -> Column:
        return (offset < ceil(position)) & (floor(position) <= offset + size)

    bucketed = df if BUCKET_COLUMN in df.columns else bucket_by_value(df, value_col)
    target_buckets = prepare_lookup(
        bucket_offsets(bucketed, keys, n=lit(1))
        .withColumn("probability", explode(lit(list(probabilities))))
        .withColumn("position", rule(col("probability"), col("n_total")))
        .where(covers_position(col("n_before"), col("n_inside")))
    )
    preceding_count = F.sum("ties").over(
        Window.partitionBy(bucket_keys).orderBy(value_col)
    ) - col("ties")
    neighbours = (
        bucketed.join(target_buckets, bucket_keys, "left_semi")
        .groupBy(*bucket_keys, value_col)
        .agg(count("*").alias("ties"))
        .withColumn("smaller", preceding_count)
        .join(target_buckets, bucket_keys)
        .where(covers_position(col("n_before") + col("smaller"), col("ties")))
    )
    return _interpolate(
        neighbours.withColumnRenamed("n_total", "n"), keys, value_col, position
    )


def quantile_rows_from_ordered(
    ordered: DataFrame,
    keys: Sequence[str],
    probabilities: Collection[float],
    value_col: str = "percentage",
) -> DataFrame:
    """Compute :func:`quantile_rows` in one scan, using existing ``position`` and ``n`` columns."""
    n, probability = col("n"), col("probability")

    def is_neighbour(level: Column) -> Column:
        return F.abs(col("position") - linear(level, n)) < 1

    neighbours = (
        ordered.where(
            reduce(or_, (is_neighbour(lit(level)) for level in probabilities))
        )
        .withColumn("probability", explode(lit(list(probabilities))))
        .where(is_neighbour(probability))
    )
    return _interpolate(neighbours, keys, value_col, linear(probability, n))


def _interpolate(
    neighbours: DataFrame, keys: Sequence[str], value_col: str, position: Column
) -> DataFrame:
    lower, upper = F.min(value_col), F.max(value_col)
    return neighbours.groupBy(*keys, "probability").agg(
        F.max("n").alias("n"),
        (lower + (upper - lower) * F.max(position - floor(position))).alias("quantile"),
        lower.alias("lower"),
        upper.alias("upper"),
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    value_col: str = "percentage",
    rule: PositionRule = linear,
) -> DataFrame:
    """Return one row per non-empty group, with its size ``n`` and a column per named quantile."""
    return pivot_quantiles(
        quantile_rows(df, keys, probabilities.values(), value_col, rule),
        keys,
        probabilities,
    )


def pivot_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Pivot the output of :func:`quantile_rows` to the wide format of :func:`quantiles`."""
    columns = [
        F.max(when(col("probability") == probability, col("quantile"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return df.groupBy(*keys).agg(F.max("n").alias("n"), *columns)
