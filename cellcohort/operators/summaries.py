"""Per-group summary statistics and effect sizes between the two response arms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, var_samp, when

from cellcohort.functions.numbers import percentage, round_half_even
from cellcohort.operators.cohorts import NON_RESPONDER, RESPONDER
from cellcohort.operators.quantiles import quantile_rows
from cellcohort.schemas import INTEGER, POPULATIONS
from cellcohort.workspace import create_parameter_table

RESPONSE_ARMS = (RESPONDER, NON_RESPONDER)


def compute_summary_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "percentage",
    medians: DataFrame | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, exact median, min and max per group, to three decimals.

    ``medians`` is an optional precomputed result of :func:`~.quantiles.quantile_rows` at 0.5.
    """
    if medians is None:
        medians = quantile_rows(df, keys, [0.5], value_col)
    stats = df.groupBy(*keys).agg(
        count(value_col).alias("count"),
        avg(value_col).alias("mean"),
        stddev_samp(value_col).alias("std"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    medians = medians.withColumn("median", (col("lower") + col("upper")) / 2)
    rounded_cols = [
        round_half_even(col(name), 3).alias(name)
        for name in ("mean", "std", "median", "min", "max")
    ]
    return stats.join(medians, list(keys), "left").select(*keys, "count", *rounded_cols)


def compute_arm_moments(
    df: DataFrame, keys: Sequence[str], value_col: str = "percentage"
) -> DataFrame:
    """Compute ``n_``, ``mean_`` and sample ``variance_`` of the ``yes`` and ``no`` arms per group.

    A constant arm gets a variance of exactly 0, with no floating-point error. Uses a single
    aggregation, so it also supports streaming DataFrames.
    """
    agg_exprs = []
    for arm in RESPONSE_ARMS:
        x = when(col("response") == arm, col(value_col))
        variance = when(F.min(x) == F.max(x), 0.0).otherwise(var_samp(x))
        agg_exprs += [
            count(x).alias(f"n_{arm}"),
            avg(x).alias(f"mean_{arm}"),
            variance.alias(f"variance_{arm}"),
        ]
    return df.groupBy(*keys).agg(*agg_exprs)


def effect_size_columns(
    responder_mean: Column, non_responder_mean: Column
) -> list[Column]:
    """Return the mean difference as ``absolute_diff`` (in points) and ``percent_change``."""
    mean_diff = responder_mean - non_responder_mean
    return [
        round_half_even(mean_diff, 3).alias("absolute_diff"),
        round_half_even(percentage(mean_diff, non_responder_mean), 2).alias(
            "percent_change"
        ),
    ]


def effect_sizes(
    df: DataFrame, keys: Sequence[str], value_col: str = "percentage"
) -> DataFrame:
    """Compute arm sizes, arm means and the mean difference for each group with non-null values."""
    effect_cols = effect_size_columns(col("mean_yes"), col("mean_no"))
    moments = compute_arm_moments(df.dropna(subset=value_col), keys, value_col)
    return moments.select(*keys, "n_yes", "n_no", "mean_yes", "mean_no", *effect_cols)


def build_effect_size_report(
    df: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return one row of effect sizes per population, with mean columns named by response."""
    return fill_missing_populations(
        effect_sizes(df, ["population"]), populations
    ).select(
        "population",
        col("mean_no").alias(NON_RESPONDER),
        col("mean_yes").alias(RESPONDER),
        "absolute_diff",
        "percent_change",
    )


def fill_missing_populations(
    results: DataFrame, populations: Sequence[str] = POPULATIONS, **fill_values: object
) -> DataFrame:
    """Add a row per missing population, with zero counts and nulls or ``fill_values`` elsewhere."""
    populations_df = create_parameter_table(
        results.sparkSession, zip(populations), "population string"
    )
    count_defaults = {
        field.name: 0 for field in results.schema if field.dataType == INTEGER
    }
    return populations_df.join(results, "population", "left").fillna(
        count_defaults | fill_values
    )
