"""Hypothesis tests and false discovery rate control, for any number of groups in one job.

The two-sample tests compare the ``response`` arms ``yes`` and ``no``. P-values are two-sided or
upper-tailed, following each test's convention. Where a test is undefined, its results are null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cellcohort.functions.numbers import evaluate_polynomial
from cellcohort.functions.probability import (
    chi_square_upper_tail,
    exact_rank_sum_two_sided,
    f1_upper_tail,
    normal_upper_tail,
    student_two_sided,
    with_normal_quantile,
)
from cellcohort.functions.text import verdict
from cellcohort.operators.cohorts import RESPONDER
from cellcohort.operators.metrics import (
    concordant_pairs,
    sweep_thresholds,
    count_labels_by_score,
    tie_term,
)
from cellcohort.operators.quantiles import quantile_rows
from cellcohort.operators.ranks import (
    with_suffix_min,
    with_row_number,
    bucket_with_salting,
)
from cellcohort.operators.summaries import RESPONSE_ARMS, compute_arm_moments
from cellcohort.workspace import prepare_lookup, materialize

ALPHA = 0.05
MAX_EXACT_RANK_SUM_ARM_SIZE = 8
INSUFFICIENT_DATA = "Insufficient data"

# Shapiro-Wilk polynomial coefficients from Royston (1995), Remark AS R94, in ascending degree:
# corrections to the two outermost weights in 1/sqrt(n), then the mean and log standard deviation
# of the normalised statistic, in n for n <= 11 and in ln(n) otherwise.
_OUTER_WEIGHT = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_BOUND = (-2.273, 0.459)
_SMALL_MEAN = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_DEVIATION = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_DEVIATION = (-0.4803, -0.082676, 0.0030302)
_CALIBRATED_SIZES = (3, 5000)


def with_welch_test(moments: DataFrame) -> DataFrame:
    """Add Welch's ``t``, ``df`` and ``p_value`` to :func:`~.summaries.compute_arm_moments`."""
    n_yes, n_no = col("n_yes"), col("n_no")
    se2_yes = try_divide("variance_yes", n_yes)
    se2_no = try_divide("variance_no", n_no)
    se2_diff = when((least(n_yes, n_no) > 1) & (se2_yes + se2_no > 0), se2_yes + se2_no)
    dof_denominator = try_divide(se2_yes * se2_yes, n_yes - 1) + try_divide(
        se2_no * se2_no, n_no - 1
    )
    statistics = {
        "t": try_divide(col("mean_yes") - col("mean_no"), sqrt(se2_diff)),
        "df": try_divide(se2_diff * se2_diff, dof_denominator),
    }
    p_value = student_two_sided(col("t"), col("df"))
    return moments.withColumns(statistics).withColumn("p_value", p_value)


def welch_t_test(
    values: DataFrame, keys: Sequence[str], value: str = "percentage"
) -> DataFrame:
    """Run Welch's t-test on the arms' means. ``t`` is positive if the responder mean is larger."""
    results = with_welch_test(compute_arm_moments(values, keys, value))
    return results.select(
        *keys, "n_yes", "n_no", "mean_yes", "mean_no", "t", "df", "p_value"
    )


def levene_test(
    values: DataFrame,
    keys: Sequence[str],
    value: str = "percentage",
    alpha: float = ALPHA,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Run Levene's test for equal variances (Brown-Forsythe variant, centred on exact medians).

    Pass ``medians`` to reuse the arms' precomputed :func:`~.quantiles.quantile_rows` at 0.5.
    """
    arm_keys = [*keys, "response"]
    values = values.where(col("response").isin(*RESPONSE_ARMS)).dropna(subset=value)
    x, lower, upper = map(col, (value, "lower", "upper"))
    # Measure from the two middle values so that both are exactly equidistant from the median.
    distance = greatest(lower - x, x - upper) + (upper - lower) / 2
    if medians is None:
        medians = quantile_rows(values, arm_keys, [0.5], value)
    distances = values.join(prepare_lookup(medians), arm_keys).withColumn(
        "distance", distance
    )

    n_yes = col("n_yes").cast("double")
    n_no = col("n_no").cast("double")
    dof = n_yes + n_no - 2
    ss_between = n_yes * n_no / (n_yes + n_no) * (col("mean_yes") - col("mean_no")) ** 2
    ss_within = (n_yes - 1) * col("variance_yes") + (n_no - 1) * col("variance_no")
    outcome = verdict(col("p_value"), alpha, "Equal Variance", "Unequal Variance")
    return (
        compute_arm_moments(distances, keys, "distance")
        .select(
            *keys, "n_yes", "n_no", try_divide(dof * ss_between, ss_within).alias("w")
        )
        .withColumn("p_value", f1_upper_tail(col("w"), dof))
        .withColumn("verdict", coalesce(outcome, lit(INSUFFICIENT_DATA)))
    )


def sweep_arms(
    values: DataFrame,
    keys: Sequence[str],
    value: str = "percentage",
    written: bool = False,
) -> DataFrame:
    """Run :func:`~.metrics.sweep_thresholds` on both arms, with responders as the positives."""
    labelled = values.where(col("response").isin(*RESPONSE_ARMS))
    label_counts = count_labels_by_score(
        labelled, keys, value, col("response") == RESPONDER, written
    )
    return sweep_thresholds(label_counts, keys)


def arm_indicators() -> dict[str, Column]:
    """Return a 0/1 indicator per arm, whose running totals :func:`sweep_from_ordered` requires."""
    return {arm: col("response").eqNullSafe(arm).cast("int") for arm in RESPONSE_ARMS}


def sweep_from_ordered(
    ordered: DataFrame, keys: Sequence[str], value: str = "percentage"
) -> DataFrame:
    """Compute :func:`sweep_arms` from ascending running totals of :func:`arm_indicators`.

    Reusing the existing order avoids a sort.
    """
    aggregates = []
    for arm, name, prefix in zip(
        RESPONSE_ARMS, ("positives", "negatives"), ("true", "false")
    ):
        tied = count_if(col("response") == arm)
        total = F.max(f"{arm}_total")
        at_or_above = (total - F.max(arm) + tied).alias(f"{prefix}_positives")
        aggregates += [tied.alias(f"tied_{name}"), total.alias(name), at_or_above]
    labelled = ordered.where(col("response").isin(*RESPONSE_ARMS))
    return labelled.groupBy(*keys, col(value).alias("threshold")).agg(*aggregates)


def rank_sums(swept: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a threshold sweep per group into arm sizes and means, ``distinct_values``, the
    responders' Mann-Whitney ``u``, and its ``u_variance`` under the null hypothesis."""

    def weighted_mean(weight: str) -> Column:
        return try_divide(F.sum(col(weight) * col("threshold")), F.sum(weight))

    n_yes = col("n_yes").cast("double")
    n_no = col("n_no")
    n = n_yes + n_no
    variance = n_yes * n_no / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    return (
        swept.groupBy(*keys)
        .agg(
            F.max("positives").alias("n_yes"),
            F.max("negatives").alias("n_no"),
            weighted_mean("tied_positives").alias("mean_yes"),
            weighted_mean("tied_negatives").alias("mean_no"),
            concordant_pairs().alias("u"),
            count("*").alias("distinct_values"),
            tie_term(),
        )
        .withColumn("u_variance", variance)
    )


def mann_whitney_u(
    values: DataFrame,
    keys: Sequence[str],
    value: str = "percentage",
    swept: DataFrame | None = None,
) -> DataFrame:
    """Run the Mann-Whitney U test. ``u`` counts the pairs in which the responder ranks higher.

    The ``method`` is ``exact`` if there are no ties and an arm has at most eight values. Otherwise
    it is ``asymptotic``: a normal approximation with tie and continuity corrections. Pass ``swept``
    to reuse a precomputed :func:`sweep_arms` of the values.
    """
    rank_stats = rank_sums(
        sweep_arms(values, keys, value) if swept is None else swept, keys
    )
    u, n_yes, n_no, n_distinct = map(col, ("u", "n_yes", "n_no", "distinct_values"))
    n = (n_yes + n_no).cast("double")
    pairs = n_yes.cast("double") * n_no
    use_exact = (n_distinct == n) & (least(n_yes, n_no) <= MAX_EXACT_RANK_SUM_ARM_SIZE)
    method = when(
        (pairs > 0) & (n_distinct > 1), when(use_exact, "exact").otherwise("asymptotic")
    )
    z = try_divide(F.abs(u - pairs / 2) - 0.5, sqrt("u_variance"))
    p_value = when(
        col("method") == "asymptotic", least(2 * normal_upper_tail(z), lit(1.0))
    ).otherwise(
        exact_rank_sum_two_sided(when(col("method") == "exact", u), n_yes, n_no)
    )
    return rank_stats.withColumn("method", method).select(
        *keys,
        "n_yes",
        "n_no",
        "mean_yes",
        "mean_no",
        "u",
        p_value.alias("p_value"),
        "method",
    )


def independence_test(df: DataFrame, group: str) -> DataFrame:
    """Test whether response is independent of the low-cardinality ``group`` column.

    Returns one row, or none if there are no responses, with Pearson's ``chi_square`` test (no
    continuity correction) and ``cramers_v``, the strength of association from 0 to 1.
    """
    n = col("n")
    n_yes = col("yes")
    global_window = Window.partitionBy()
    pooled_rate = F.sum(n_yes).over(global_window) / F.sum(n).over(global_window)
    chi_square = col("chi_square")
    return (
        df.where(col("response").isin(*RESPONSE_ARMS))
        .groupBy(group)
        .agg(count("*").alias("n"), count_if(col("response") == RESPONDER).alias("yes"))
        .withColumn(
            "term",
            try_divide(
                (n_yes - n * pooled_rate) ** 2, n * pooled_rate * (1 - pooled_rate)
            ),
        )
        .agg(
            F.sum(n).alias("n"),
            (count("*") - 1).alias("df"),
            when(count("*") > 1, F.sum("term")).alias("chi_square"),
        )
        .dropna(subset="n")
        .withColumn("p_value", chi_square_upper_tail(chi_square, col("df")))
        .withColumn("cramers_v", sqrt(chi_square / n))
    )


def shapiro_wilk(
    ordered: DataFrame,
    keys: Sequence[str],
    value: str = "percentage",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each group's :func:`~.distributions.ordered_values`.

    All weights but the outer four are proportional to the normal scores, so one aggregation gives
    the statistic ``w``. The p-value is ``calibrated`` for 3 to 5,000 values only.
    """
    x, position, n, side, score = map(col, (value, "position", "n", "side", "score"))
    depth = least(position, n + 1 - position)
    sums = (
        with_normal_quantile(ordered, (depth - 0.375) / (n + 0.25), "score")
        .withColumns({"score": -score, "side": signum(2 * position - n - 1)})
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            when(F.min(x) < F.max(x), var_pop(x) * count("*")).alias("squares"),
            F.sum(score * score).alias("score_squares"),
            F.sum(score * side * x).alias("scored"),
            *(F.max(when(depth == k, score)).alias(f"score_{k}") for k in (1, 2)),
            *(F.sum(when(depth == k, side * x)).alias(f"range_{k}") for k in (1, 2)),
        )
    )
    return (
        _with_shapiro_statistic(sums)
        .select(*keys, "n", "w")
        .withColumn("p_value", _shapiro_p_value(col("w"), n))
        .withColumn("verdict", verdict(col("p_value"), alpha, "Normal", "Non-Normal"))
        .withColumn("calibrated", n.between(*_CALIBRATED_SIZES))
    )


def _with_shapiro_statistic(sums: DataFrame) -> DataFrame:
    n, score_squares, range_1, range_2 = map(
        col, ("n", "score_squares", "range_1", "range_2")
    )

    def compute_weight(score: Column, correction: Sequence[float]) -> Column:
        return try_divide(score, sqrt(score_squares)) + evaluate_polynomial(
            1 / sqrt(n), correction
        )

    # For n <= 5, only the outermost pair has a corrected weight.
    has_second_weight = (n > 5).cast("int")
    score_1 = col("score_1")
    score_2 = col("score_2") * has_second_weight
    weights = {
        "weight_1": when(n == 3, math.sqrt(0.5)).when(
            n > 3, compute_weight(score_1, _OUTER_WEIGHT)
        ),
        "weight_2": compute_weight(score_2, _SECOND_WEIGHT) * has_second_weight,
    }
    weight_1, weight_2 = map(col, weights)
    inner_weight = 1 - 2 * weight_1**2 - 2 * weight_2**2
    inner_squares = score_squares - 2 * score_1**2 - 2 * score_2**2
    inner_scale = when(n > 3, sqrt(try_divide(inner_weight, inner_squares))).otherwise(
        0.0
    )
    inner_sum = (col("scored") - score_1 * range_1 - score_2 * range_2) * inner_scale
    w = try_divide(
        (inner_sum + weight_1 * range_1 + weight_2 * range_2) ** 2, "squares"
    )
    clamped_w = when(col("w") > 1, 1.0).otherwise(col("w"))
    return sums.withColumns(weights).withColumn("w", w).withColumn("w", clamped_w)


def _shapiro_p_value(w: Column, n: Column) -> Column:
    def standardise(
        y: Column,
        x: Column,
        mean_coeffs: Sequence[float],
        log_std_coeffs: Sequence[float],
    ):
        return (y - evaluate_polynomial(x, mean_coeffs)) * exp(
            -evaluate_polynomial(x, log_std_coeffs)
        )

    y = log1p(-w)
    y_small_n = -log(evaluate_polynomial(n, _SMALL_BOUND) - y)
    z = when(
        n <= 11, standardise(y_small_n, n, _SMALL_MEAN, _SMALL_LOG_DEVIATION)
    ).otherwise(standardise(y, log(n), _LARGE_MEAN, _LARGE_LOG_DEVIATION))
    exact_p_value = when(w <= 0.75, 0.0).otherwise(6 / math.pi * asin(sqrt(w)) - 2)
    return when(w == 1, 1.0).when(n == 3, exact_p_value).otherwise(normal_upper_tail(z))


def with_q_values(
    tests: DataFrame,
    family: Sequence[str] = (),
    p_col: str = "p_value",
    q_col: str = "q_value",
) -> DataFrame:
    """Add Benjamini-Hochberg q-values over the non-null p-values of each ``family``.

    Each family is sorted in a single task, which is fine for one test per population. For a family
    that grows with the data, use :func:`with_pooled_q_values`.
    """
    family_window = Window.partitionBy(*family)
    desc_window = family_window.orderBy(desc_nulls_last(p_col))
    num_tests = count(p_col).over(family_window)
    rank = num_tests + 1 - F.rank().over(desc_window)
    scaled = tests.withColumn(q_col, col(p_col) * try_divide(num_tests, rank))
    return scaled.withColumn(
        q_col, when(isnotnull(p_col), F.min(q_col).over(desc_window))
    )


def with_pooled_q_values(
    tests: DataFrame, p_col: str = "p_value", q_col: str = "q_value"
) -> DataFrame:
    """Add Benjamini-Hochberg q-values over one family of any size, dropping null p-values."""
    bucketed = bucket_with_salting(materialize(tests), p_col, struct(*tests.columns))
    ranked = materialize(with_row_number(bucketed, [], [p_col]))
    scaled = col(p_col) * (col("n") / col("position"))
    return with_suffix_min(ranked, [], "position", scaled, q_col).select(
        *tests.columns, q_col
    )


def compare_responses(
    values: DataFrame,
    family: Sequence[str] = (),
    alpha: float = ALPHA,
    swept: DataFrame | None = None,
) -> DataFrame:
    """Run Mann-Whitney and Welch tests per ``family`` and population, FDR-adjusted per family.

    ``values`` is scanned several times, so pass a materialized DataFrame.
    """
    keys = [*family, "population"]
    swept = sweep_arms(values, keys, written=True) if swept is None else swept
    welch = welch_t_test(values, keys).select(
        *keys, col("p_value").alias("welch_p_value")
    )
    mann_whitney = mann_whitney_u(values, keys, swept=swept)
    tests = welch.join(
        mann_whitney.select(*keys, col("p_value").alias("mw_p_value")), keys, "left"
    )
    for test in ("mw", "welch"):
        tests = with_q_values(tests, family, f"{test}_p_value", f"{test}_q_value")
    significant = (col("mw_q_value") < alpha).alias("significant_mw_fdr")
    return tests.select(
        *keys, "mw_p_value", "mw_q_value", significant, "welch_p_value", "welch_q_value"
    )
