"""Cohort queries over the store, and dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators import enrolment
from cellcohort.operators.cohorts import TRIAL, Cohort, Trial
from cellcohort.operators.integrity import consistent_samples
from cellcohort.operators.reshape import described_counts
from cellcohort.operators.sketches import approximate_cohort_sizes
from cellcohort.plans.dashboard import refresh_dashboard
from cellcohort.schemas import COHORT_DEFINITIONS
from cellcohort.sources.store import Store
from cellcohort.sources.tables import read_sheet, read_table
from cellcohort.workspace import scratch_dir

FILTER_DIMENSIONS = ("condition", "treatment", "sample_type", "response", "sex")

_BASELINE_MEAN_COUNTS_SQL = """
    SELECT population, response, sex, count(cell_count) AS n, avg(cell_count) AS mean_count
    FROM {subjects} JOIN {samples} USING (subject_id) JOIN {cell_counts} USING (sample_id)
    WHERE condition = :condition AND treatment = :treatment
      AND sample_type = :sample_type AND time_from_treatment_start = 0
    GROUP BY ALL
"""


def _read_store_and_definitions(
    spark: SparkSession, data_dir: str
) -> tuple[Store, DataFrame]:
    return Store.open(spark, data_dir), read_table(spark, data_dir, COHORT_DEFINITIONS)


def cohort_filter(
    spark: SparkSession, data_dir: str, cohort: Cohort = TRIAL.analysis
) -> DataFrame:
    """Return a cohort's non-conflicting sheet rows, which are the exact input to its analyses."""
    return consistent_samples(read_sheet(spark, data_dir), cohort)


def cohort_counts(
    spark: SparkSession, data_dir: str, cohort: Cohort = TRIAL.baseline
) -> DataFrame:
    """Return a cohort's stored cell counts with sample and subject attributes."""
    return described_counts(Store.open(spark, data_dir)).where(cohort.predicate())


def baseline_cohort(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Return the trial's stored baseline (start of treatment) samples with subject attributes."""
    return enrolment.cohort_samples(Store.open(spark, data_dir), trial.baseline)


def baseline_cohort_report(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Report baseline sample counts by project, subject counts by response and by sex, and
    B cell counts for male responders."""
    return enrolment.baseline_report(Store.open(spark, data_dir), trial)


def baseline_mean_counts(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute the mean baseline cell count by population, response and sex using Spark SQL."""
    return Store.open(spark, data_dir).sql(_BASELINE_MEAN_COUNTS_SQL, **vars(trial))


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored samples of each saved cohort with subject attributes."""
    return enrolment.saved_cohort_samples(*_read_store_and_definitions(spark, data_dir))


def cohort_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by project, and subjects by response and by sex, for each saved cohort."""
    return enrolment.saved_cohort_breakdowns(
        *_read_store_and_definitions(spark, data_dir)
    )


def cohort_average_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raw cell count per population for each saved cohort."""
    return enrolment.saved_cohort_mean_counts(
        *_read_store_and_definitions(spark, data_dir)
    )


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sheet's sample and subject counts for every combination of cohort filters."""
    return approximate_cohort_sizes(read_sheet(spark, data_dir), FILTER_DIMENSIONS)


def dashboard_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condition and treatment filter options with their display labels."""
    return enrolment.filter_options(read_sheet(spark, data_dir))


def dashboard_digest(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Return the four-line baseline cohort summary shown on the dashboard."""
    return enrolment.baseline_digest(Store.open(spark, data_dir), trial)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return box plot statistics for every condition and treatment."""
    sheet = read_sheet(spark, data_dir)
    store = Store.open(spark, data_dir)
    return refresh_dashboard(sheet, store, scratch_dir(spark, "dashboard"))["boxes"]
