"""Single-pass approximate aggregates with bounded error. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    grouping,
    isnotnull,
    least,
    lit,
    pandas_udf,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)
from pyspark.sql.types import DoubleType

from cellcohort.operators.quantiles import QUARTILES
from cellcohort.operators.reshape import to_long
from cellcohort.operators.summaries import RESPONSE_ARMS
from cellcohort.schemas import POPULATIONS

# A distinct-count sketch retains 2^13 hashes. It is exact up to that many IDs, with 1.1% error above.
DISTINCT_SKETCH_BITS = 13


def approximate_quartiles(
    wide_df: DataFrame,
    keys: Sequence[str],
    populations: Sequence[str] = POPULATIONS,
    rank_error: float = 0.004,
) -> DataFrame:
    """Estimate quartiles per non-empty group and population, with exact count, min and max.

    Spark falls back to sort-based aggregation for sketches with many groups, so the input is
    aggregated in wide format.
    """

    def summarize(name: str) -> Column:
        estimates = percentile_approx(
            name, list(QUARTILES.values()), round(1 / rank_error)
        )
        return struct(
            count(name).alias("n"),
            F.min(name).alias("min"),
            *(
                estimates[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
            F.max(name).alias("max"),
        )

    summaries = wide_df.groupBy(*keys).agg(
        *(summarize(name).alias(name) for name in populations)
    )
    long_df = to_long(summaries, keys, "summary", populations)
    return long_df.select(*keys, "population", "summary.*").where(col("n") > 0)


def approximate_cohort_sizes(sheet: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count rows and estimate distinct samples and subjects for every combination of filters.

    A null dimension means any value. Sketches are built at the finest grain and merged by the
    cube, so sheet rows are not duplicated for each grouping set.
    """
    ids = {"samples": "sample", "subjects": "subject"}
    # Prefix the IDs because the sketch ignores empty strings.
    sketches = [
        theta_sketch_agg(concat(lit("#"), column), DISTINCT_SKETCH_BITS).alias(name)
        for name, column in ids.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(name)
        for name in ids
    ]
    is_selectable = reduce(
        and_, (isnotnull(name) | (grouping(name) == 1) for name in dimensions)
    )
    return (
        sheet.groupBy(*dimensions)
        .agg(count("*").alias("sheet_rows"), *sketches)
        .cube(*dimensions)
        .agg(
            F.sum("sheet_rows").alias("sheet_rows"),
            *estimates,
            is_selectable.alias("selectable"),
        )
        .where("selectable")
        .drop("selectable")
    )


def approximate_roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "percentage",
    max_error: float = 0.004,
) -> DataFrame:
    """Estimate ``roc_auc`` within ``max_error`` for each group that has both response arms.

    Arm sizes are exact. Each arm is approximated by evenly spaced quantiles. Their spacing and the
    sketch's rank error each shift the arm's CDF by at most ``max_error / 4``, regardless of the
    scale of the values, and the AUC error is bounded by the sum of both arms' shifts.
    """
    num_quantiles = round(2 / max_error)
    levels = lit((np.arange(num_quantiles) + 0.5) / num_quantiles)
    pos_values, neg_values = (
        when(col("response") == arm, col(value_col)) for arm in RESPONSE_ARMS
    )
    return (
        df.groupBy(*keys)
        .agg(
            count(pos_values).alias("positives"),
            count(neg_values).alias("negatives"),
            percentile_approx(pos_values, levels, 2 * num_quantiles).alias("yes"),
            percentile_approx(neg_values, levels, 2 * num_quantiles).alias("no"),
        )
        .where(least("positives", "negatives") > 0)
        .select(
            *keys, "positives", "negatives", _pairwise_auc("yes", "no").alias("roc_auc")
        )
    )


@pandas_udf(DoubleType())
def _pairwise_auc(positives: pd.Series, negatives: pd.Series) -> pd.Series:
    def compute_auc(positive: np.ndarray, negative: np.ndarray) -> float:
        doubled_ranks = negative.searchsorted(positive, "left") + negative.searchsorted(
            positive, "right"
        )
        return doubled_ranks.mean() / (2 * len(negative))

    return pd.Series(map(compute_auc, positives, negatives), dtype=float)
