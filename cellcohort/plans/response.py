"""Compare cell frequencies between responders and non-responders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellcohort.operators import distributions, inference, summaries
from cellcohort.operators.cohorts import TRIAL, Trial
from cellcohort.operators.frequencies import SavedFrequencies, materialize_cohort_values
from cellcohort.operators.quantiles import (
    FIVE_NUMBER_SUMMARY,
    QUARTILES,
    pivot_quantiles,
    quantile_rows,
    quantile_rows_from_ordered,
)
from cellcohort.operators.summaries import fill_missing_populations
from cellcohort.schemas import POPULATIONS
from cellcohort.sources.outputs import OutputFolder
from cellcohort.workspace import run_concurrently, materialize, scratch_scope

POPULATION_KEYS = ("population",)
POPULATION_RESPONSE_KEYS = ("population", "response")


def build_normality_report(
    ordered: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    results = inference.shapiro_wilk(ordered, POPULATION_KEYS)
    return fill_missing_populations(results, populations, calibrated=False)


def build_equal_variance_report(
    values: DataFrame,
    medians: DataFrame | None = None,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    results = inference.levene_test(values, POPULATION_KEYS, medians=medians)
    return fill_missing_populations(
        results, populations, verdict=inference.INSUFFICIENT_DATA
    )


def save_effect_sizes(
    values: DataFrame, outputs: OutputFolder, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    effect_sizes = summaries.build_effect_size_report(values, populations)
    return outputs.report("effect_sizes", effect_sizes, *POPULATION_KEYS)


@scratch_scope()
def analyse_response(
    sheet: DataFrame,
    output_dir: str,
    saved: SavedFrequencies | None = None,
    trial: Trial = TRIAL,
    populations: Sequence[str] = POPULATIONS,
) -> OutputFolder:
    """Run descriptive statistics, assumption checks and hypothesis tests on the analysis cohort,
    using the sheet and the optional ``saved`` frequencies.

    CSV reports: ``summary_statistics``, ``normality``, ``equal_variance``, ``effect_sizes`` and
    ``test_report``. Assumption checks are informational; both hypothesis tests always run. Parquet
    tables for charts: ``histogram``, ``density``, ``normal_qq``, ``boxes`` and ``box_outliers``.
    """
    values = materialize_cohort_values(
        sheet,
        trial.analysis,
        "sample",
        "response",
        saved=saved,
        populations=populations,
    )
    spark = sheet.sparkSession
    outputs = OutputFolder(output_dir)
    arm_flags = inference.arm_indicators()
    # Partition and sort the cohort once, then reuse it for all ranks, quantiles and bins.
    ordered, densities, _ = run_concurrently(
        spark,
        lambda: materialize(
            distributions.ordered_values(values, POPULATION_KEYS, **arm_flags)
        ),
        lambda: materialize(distributions.kernel_density(values, POPULATION_KEYS)),
        lambda: save_effect_sizes(values, outputs, populations),
    )
    run_concurrently(
        spark,
        lambda: _save_arm_summaries(values, ordered, outputs, populations),
        lambda: _save_distributions(ordered, densities, outputs),
        lambda: _save_test_report(ordered, outputs, populations),
        lambda: outputs.report(
            "normality", build_normality_report(ordered, populations), *POPULATION_KEYS
        ),
        lambda: outputs.parquet(
            "normal_qq", distributions.normal_qq(ordered, POPULATION_KEYS)
        ),
    )
    return outputs


def _save_distributions(
    ordered: DataFrame, densities: DataFrame, outputs: OutputFolder
) -> None:
    quantiles = quantile_rows_from_ordered(
        ordered, POPULATION_KEYS, FIVE_NUMBER_SUMMARY.values()
    )
    five_number_summary = pivot_quantiles(
        quantiles, POPULATION_KEYS, FIVE_NUMBER_SUMMARY
    )
    bins = distributions.histogram(
        ordered, POPULATION_KEYS, five_numbers=five_number_summary
    )
    bins = outputs.parquet("histogram", bins)
    outputs.parquet(
        "density", distributions.over_histogram(densities, bins, POPULATION_KEYS)
    )


def _save_arm_summaries(
    values: DataFrame,
    ordered: DataFrame,
    outputs: OutputFolder,
    populations: Sequence[str],
) -> None:
    """Write summary statistics, variance tests and box plot data, computing quartiles only once."""
    quantiles = materialize(
        quantile_rows(ordered, POPULATION_RESPONSE_KEYS, QUARTILES.values())
    )
    medians = quantiles.where(col("probability") == QUARTILES["median"])
    summary = summaries.compute_summary_stats(
        values, POPULATION_RESPONSE_KEYS, medians=medians
    )

    def save_variance_tests() -> None:
        results = build_equal_variance_report(values, medians, populations)
        outputs.report("equal_variance", results, *POPULATION_KEYS)

    def save_boxplot_stats() -> None:
        quartiles = pivot_quantiles(quantiles, POPULATION_RESPONSE_KEYS, QUARTILES)
        values_with_fences = distributions.with_fences(
            values, POPULATION_RESPONSE_KEYS, quartiles=quartiles
        )
        outputs.parquet(
            "boxes",
            distributions.box_summary(values_with_fences, POPULATION_RESPONSE_KEYS),
        )
        outputs.parquet(
            "box_outliers",
            distributions.box_outliers(values_with_fences, POPULATION_RESPONSE_KEYS),
        )

    run_concurrently(
        values.sparkSession,
        save_boxplot_stats,
        save_variance_tests,
        lambda: outputs.report(
            "summary_statistics", summary, *POPULATION_RESPONSE_KEYS
        ),
    )


def _save_test_report(
    ordered: DataFrame, outputs: OutputFolder, populations: Sequence[str]
) -> None:
    results = inference.compare_responses(
        ordered, swept=inference.sweep_from_ordered(ordered, POPULATION_KEYS)
    )
    outputs.report(
        "test_report", fill_missing_populations(results, populations), *POPULATION_KEYS
    )
