"""Longitudinal analysis of subjects from the start of treatment through follow-up visits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    sqrt,
    struct,
    when,
)

from cellcohort.functions.numbers import percentage, round_half_even, zero_if_negligible
from cellcohort.functions.probability import (
    exact_signed_rank_two_sided,
    normal_upper_tail,
)
from cellcohort.operators.frequencies import long_frequencies
from cellcohort.operators.metrics import (
    concordant_pairs,
    sweep_thresholds,
    count_labels_by_score,
    tie_term,
)
from cellcohort.operators.reshape import to_long
from cellcohort.schemas import POPULATIONS, TIME_COLUMN
from cellcohort.workspace import prepare_lookup, materialize

# A subject recorded with two responses is tracked separately for each response.
SUBJECT_KEYS = ("subject", "response")
MAX_EXACT_SIGNED_RANK_SIZE = 50


def change_from_baseline(samples: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Compare each follow-up percentage with the subject's time 0 mean for the same sample type.

    Baselines are averaged before the join to avoid fan-out for subjects with many baseline samples.
    """
    time = col(TIME_COLUMN)
    visit_columns = ["subject_id", "sample_type", TIME_COLUMN]
    series_keys = ["subject_id", "sample_type", "population"]
    visits = samples.dropna(subset=visit_columns).where(time >= 0)
    frequencies = long_frequencies(cell_counts.join(visits, "sample_id"), visit_columns)
    percentages = materialize(
        frequencies.dropna(subset="percentage").drop("count", "total_count")
    )
    baselines = (
        percentages.where(time == 0)
        .groupBy(series_keys)
        .agg(
            count("*").alias("baseline_samples"),
            avg("percentage").alias("baseline_percentage"),
        )
    )
    change = zero_if_negligible(col("percentage") - col("baseline_percentage"), 1e-9)
    return (
        percentages.where(time > 0)
        .join(prepare_lookup(baselines), series_keys)
        .select(
            col("sample").alias("sample_id"),
            "population",
            "subject_id",
            time,
            "baseline_samples",
            "baseline_percentage",
            "percentage",
            change.alias("change"),
        )
    )


def visit_means(samples: DataFrame) -> DataFrame:
    """Average the sample percentages per subject and visit, from time 0 onward.

    Aggregating before any join reduces a subject with many samples to a few rows.
    """
    visits = (
        samples.dropna(subset=SUBJECT_KEYS)
        .where(col(TIME_COLUMN) >= 0)
        .groupBy(*SUBJECT_KEYS, TIME_COLUMN)
    )
    return materialize(visits.agg(*(avg(name).alias(name) for name in POPULATIONS)))


def with_baseline(visits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return follow-up visits with the subject's time 0 ``columns`` in a ``baseline`` struct."""
    baselines = visits.where(col(TIME_COLUMN) == 0).select(
        *SUBJECT_KEYS, struct(*columns).alias("baseline")
    )
    return visits.where(col(TIME_COLUMN) > 0).join(baselines, list(SUBJECT_KEYS))


def visit_changes(visits: DataFrame) -> DataFrame:
    """Compute each follow-up's ``change`` per population, rounded so equal changes tie exactly."""
    changes = {
        name: round_half_even(col(name) - col("baseline")[name], 9)
        for name in POPULATIONS
    }
    paired = with_baseline(visits, POPULATIONS)
    return to_long(paired.withColumns(changes), ["response", TIME_COLUMN], "change")


def signed_rank_test(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a two-sided signed-rank test (Wilcoxon, 1945) per group, excluding zero changes.

    ``rises`` and ``falls`` count the positive and negative changes. ``w`` sums the mid-ranks of the
    positive changes, ranked by magnitude. The p-value ``method`` is ``exact`` for up to 50 changes,
    even with ties, and otherwise ``asymptotic`` (normal approximation with a tie correction).
    """
    change, w = col("change"), col("w")
    nonzero = changes.where(change != 0).withColumn("size", F.abs(change))
    group_size = col("positives") + col("negatives")
    ties = col("tied_positives") + col("tied_negatives")
    doubled_rank = (
        2 * (group_size - col("true_positives") - col("false_positives")) + ties + 1
    )
    ranks = when(
        group_size <= MAX_EXACT_SIGNED_RANK_SIZE,
        array_repeat(doubled_rank, ties.cast("int")),
    )

    n_positive = F.max("positives")
    n = (col("rises") + col("falls")).cast("double")
    variance = n * (n + 1) * (2 * n + 1) / 24 - col("tie_term") / 48
    p_value = coalesce(
        exact_signed_rank_two_sided(w, "ranks"), 2 * normal_upper_tail(F.abs("z"))
    )
    return (
        sweep_thresholds(count_labels_by_score(nonzero, keys, "size", change > 0), keys)
        .groupBy(*keys)
        .agg(
            n_positive.alias("rises"),
            F.max("negatives").alias("falls"),
            (concordant_pairs() + n_positive / 2 * (n_positive + 1)).alias("w"),
            tie_term(),
            flatten(collect_list(ranks)).alias("ranks"),
        )
        .withColumn("z", (w - n * (n + 1) / 4) / sqrt(variance))
        .withColumn("p_value", p_value)
        .withColumn(
            "method",
            when(n <= MAX_EXACT_SIGNED_RANK_SIZE, "exact").otherwise("asymptotic"),
        )
        .drop("tie_term", "ranks")
    )


def transitions(visits: DataFrame, state: str) -> DataFrame:
    """Count ``subjects`` per response, time and ``from_<state>``/``to_<state>`` transition, with
    their percentage ``share`` of those who had the same baseline state."""
    origin_keys = ["response", TIME_COLUMN, f"from_{state}"]
    origin_total = F.sum("subjects").over(Window.partitionBy(origin_keys))
    return (
        with_baseline(visits, [state])
        .withColumn(f"from_{state}", col("baseline")[state])
        .groupBy(*origin_keys, col(state).alias(f"to_{state}"))
        .agg(count("*").alias("subjects"))
        .withColumn("share", percentage("subjects", origin_total))
    )
