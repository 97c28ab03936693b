"""Precompute the dashboard tables for every filter selection."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators.cohorts import PBMC_SAMPLES, TRIAL, Trial
from cellcohort.operators.distributions import box_summary, with_fences
from cellcohort.operators.enrolment import baseline_digest, filter_options
from cellcohort.operators.frequencies import materialize_cohort_values
from cellcohort.operators.quantiles import hazen
from cellcohort.sources.outputs import OutputFolder
from cellcohort.sources.store import Store
from cellcohort.workspace import run_concurrently, scratch_scope

SELECTION_COLUMNS = ("condition", "treatment")
DASHBOARD_COHORT = PBMC_SAMPLES.with_known(*SELECTION_COLUMNS, "response")


@scratch_scope()
def refresh_dashboard(
    sheet: DataFrame,
    store: Store,
    output_dir: str,
    saved: DataFrame | None = None,
    trial: Trial = TRIAL,
) -> OutputFolder:
    """Write ``boxes`` for all selections, the filter ``options`` and the baseline ``digest``.

    Box plot statistics are computed from the sheet and the optional ``saved`` frequency table.
    The digest is computed from the store.
    """
    outputs = OutputFolder(output_dir)

    def compute_boxplot_stats() -> DataFrame:
        keys = [*SELECTION_COLUMNS, "population", "response"]
        cohort = DASHBOARD_COHORT.where(sample_type=trial.sample_type)
        values = materialize_cohort_values(
            sheet, cohort, *SELECTION_COLUMNS, "response", saved=saved
        )
        return box_summary(with_fences(values, keys, rule=hazen), keys).orderBy(keys)

    run_concurrently(
        sheet.sparkSession,
        lambda: outputs.parquet("boxes", compute_boxplot_stats()),
        lambda: outputs.parquet("options", filter_options(sheet, SELECTION_COLUMNS)),
        lambda: outputs.parquet("digest", baseline_digest(store, trial)),
    )
    return outputs


def read_boxplot_stats(
    spark: SparkSession, dashboard_dir: str, condition: str, treatment: str
) -> DataFrame:
    """Read the precomputed box plot statistics for one selection; empty if it has no data."""
    boxplot_stats = spark.read.parquet(OutputFolder(dashboard_dir).path("boxes"))
    return boxplot_stats.where(Trial(condition, treatment).treated.predicate())
