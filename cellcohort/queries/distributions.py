"""Summary statistics and chart data for population frequency distributions."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators import distributions, summaries
from cellcohort.operators.cohorts import ALL_SAMPLES, TRIAL, Trial
from cellcohort.operators.frequencies import (
    cohort_percentages,
    materialize_cohort_values,
)
from cellcohort.operators.sketches import approximate_quartiles
from cellcohort.plans.dashboard import DASHBOARD_COHORT, SELECTION_COLUMNS
from cellcohort.plans.response import (
    POPULATION_RESPONSE_KEYS,
    POPULATION_KEYS,
    build_normality_report,
)
from cellcohort.sources.tables import read_sheet
from cellcohort.workspace import materialize


def _read_analysis_values(
    spark: SparkSession, data_dir: str, trial: Trial, *extra_cols: str
) -> DataFrame:
    return materialize_cohort_values(
        read_sheet(spark, data_dir), trial.analysis, *extra_cols
    )


def _read_ordered_values(spark: SparkSession, data_dir: str, trial: Trial) -> DataFrame:
    return distributions.ordered_values(
        _read_analysis_values(spark, data_dir, trial, "sample"), POPULATION_KEYS
    )


def describe_groups(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute count, mean, standard deviation, median and range per population and response."""
    return summaries.compute_summary_stats(
        _read_analysis_values(spark, data_dir, trial, "response"),
        POPULATION_RESPONSE_KEYS,
    )


def percentage_histogram(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Build an equal-width histogram per population, choosing the bin count from the data."""
    return distributions.histogram(
        _read_analysis_values(spark, data_dir, trial), POPULATION_KEYS
    )


def kernel_density(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute a kernel density estimate of each population's frequencies."""
    return distributions.kernel_density(
        _read_analysis_values(spark, data_dir, trial), POPULATION_KEYS
    )


def histogram_overlay(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Scale the density curves to samples per bin for plotting over the histograms."""
    values = _read_analysis_values(spark, data_dir, trial)
    curves = distributions.kernel_density(values, POPULATION_KEYS)
    return distributions.over_histogram(
        curves, distributions.histogram(values, POPULATION_KEYS), POPULATION_KEYS
    )


def normal_qq(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Compute normal Q-Q plot points and the fitted line for each population's frequencies."""
    return distributions.normal_qq(
        materialize(_read_ordered_values(spark, data_dir, trial)), POPULATION_KEYS
    )


def shapiro_wilk(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each population's frequencies, pooling responses."""
    return build_normality_report(_read_ordered_values(spark, data_dir, trial))


def box_summary(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per population and response."""
    values = _read_analysis_values(spark, data_dir, trial, "response")
    return distributions.box_summary(
        distributions.with_fences(values, POPULATION_RESPONSE_KEYS),
        POPULATION_RESPONSE_KEYS,
    )


def box_outliers(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Return samples with a frequency outside the IQR bounds for its population and response."""
    values = _read_analysis_values(spark, data_dir, trial, "sample", "response")
    return distributions.box_outliers(
        distributions.with_fences(values, POPULATION_RESPONSE_KEYS),
        POPULATION_RESPONSE_KEYS,
    )


def approx_project_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per project and population to help detect batch effects."""
    samples = cohort_percentages(
        read_sheet(spark, data_dir), ALL_SAMPLES.with_known("project")
    )
    return approximate_quartiles(samples, ["project"])


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate density curves to chart precision per condition, treatment and population."""
    values = materialize_cohort_values(
        read_sheet(spark, data_dir), DASHBOARD_COHORT, *SELECTION_COLUMNS
    )
    keys = [*SELECTION_COLUMNS, "population"]
    return distributions.kernel_density(
        values, keys, series=distributions.CHART_PRECISION
    )
