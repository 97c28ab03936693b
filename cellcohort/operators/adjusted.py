"""Responder comparisons adjusted for samples that share a project or a subject."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from cellcohort.functions.probability import normal_upper_tail
from cellcohort.operators.cohorts import NON_RESPONDER, RESPONDER
from cellcohort.operators.inference import rank_sums, sweep_arms
from cellcohort.operators.summaries import RESPONSE_ARMS
from cellcohort.workspace import prepare_lookup, materialize


def stratified_rank_test(
    values: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    value: str = "percentage",
) -> DataFrame:
    """Compare the arms' ranks with the van Elteren (1960) test, controlling for ``strata``.

    Only strata with both arms and more than one distinct value are used. ``win_share`` is the
    weighted fraction of their pairs in which the responder ranks higher.
    """
    u = col("u")
    pairs = col("n_yes").cast("double") * col("n_no")
    weight = 1 / (col("n_yes") + col("n_no") + 1)
    z = F.sum(weight * (u - pairs / 2)) / sqrt(F.sum(weight**2 * col("u_variance")))
    return (
        rank_sums(sweep_arms(values, [*keys, *strata], value), [*keys, *strata])
        .where((pairs > 0) & (col("distinct_values") > 1))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("strata"),
            *(F.sum(f"n_{arm}").alias(f"n_{arm}") for arm in RESPONSE_ARMS),
            (F.sum(weight * u) / F.sum(weight * pairs)).alias("win_share"),
            z.alias("z"),
        )
        .withColumn("p_value", 2 * normal_upper_tail(F.abs("z")))
    )


def difference_intervals(
    values: DataFrame,
    keys: Sequence[str],
    value: str = "percentage",
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the arms' ``difference`` in sample means and its interval, ``low`` to ``high``.

    The ``std_error`` is cluster-robust, clustered by subject (Liang and Zeger, 1986). It needs many
    subjects to be reliable. Groups with fewer than two subjects in either arm are dropped.
    """
    keys = list(keys)
    arm_values = {
        arm: when(col("response") == arm, col(value)) for arm in RESPONSE_ARMS
    }
    subject_totals = materialize(
        values.where(col("response").isin(*RESPONSE_ARMS))
        .dropna(subset=[value, "subject"])
        .groupBy(*keys, "subject")
        .agg(
            *(F.count(x).alias(f"n_{arm}") for arm, x in arm_values.items()),
            *(
                zeroifnull(F.sum(x)).alias(f"sum_{arm}")
                for arm, x in arm_values.items()
            ),
        )
        .drop("subject")
    )
    arm_stats = subject_totals.groupBy(keys).agg(
        least(*(count_if(col(f"n_{arm}") > 0) for arm in RESPONSE_ARMS)).alias(
            "fewest_subjects"
        ),
        *(F.sum(f"n_{arm}").alias(f"size_{arm}") for arm in RESPONSE_ARMS),
        *(
            try_divide(F.sum(f"sum_{a}"), F.sum(f"n_{a}")).alias(f"mean_{a}")
            for a in RESPONSE_ARMS
        ),
    )

    def compute_influence(arm: str) -> Column:
        """Return the influence of the subject's samples on the arm's mean."""
        residual_sum = col(f"sum_{arm}") - col(f"n_{arm}") * col(f"mean_{arm}")
        return residual_sum / col(f"size_{arm}")

    count = F.count("*")
    sum_squares = F.sum(
        (compute_influence(RESPONDER) - compute_influence(NON_RESPONDER)) ** 2
    )
    margin = col("std_error") * NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        subject_totals.join(
            prepare_lookup(arm_stats.where(col("fewest_subjects") > 1)), keys
        )
        .groupBy(keys)
        .agg(
            count.alias("subjects"),
            F.max(col("mean_yes") - col("mean_no")).alias("difference"),
            sqrt(sum_squares * count / (count - 1)).alias("std_error"),
        )
        .withColumns(
            {"low": col("difference") - margin, "high": col("difference") + margin}
        )
    )
