"""PCA and immune subtype clustering queries for the analysis cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellcohort.models.pca import PrincipalComponents
from cellcohort.models.scaling import Scaler
from cellcohort.models.subtypes import Subtypes, inertia_by_count
from cellcohort.operators.cohorts import TRIAL, Trial
from cellcohort.operators.distributions import grid_counts
from cellcohort.operators.features import complete_features, stored_features
from cellcohort.operators.inference import independence_test
from cellcohort.operators.longitudinal import SUBJECT_KEYS, transitions, visit_means
from cellcohort.plans.panel import run_panel_subtypes
from cellcohort.plans.structure import build_analysis_samples, run_pca, run_subtypes
from cellcohort.schemas import CELL_COUNTS, TIME_COLUMN
from cellcohort.sources.store import Store
from cellcohort.sources.tables import read_sheet, read_table
from cellcohort.workspace import materialize, scratch_dir


def _read_analysis_samples(
    spark: SparkSession, data_dir: str, trial: Trial
) -> DataFrame:
    return build_analysis_samples(read_sheet(spark, data_dir), trial=trial)


def _assign_visit_subtypes(
    spark: SparkSession, data_dir: str, trial: Trial
) -> DataFrame:
    """Fit subtypes on the analysis samples and assign one to each subject visit."""
    sheet = read_sheet(spark, data_dir)
    samples = materialize(
        complete_features(sheet, trial.analysis, *SUBJECT_KEYS, TIME_COLUMN)
    )
    return Subtypes.fit(samples).members(visit_means(samples))


def standardize_features(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Standardize the analysis samples' five frequencies to z-scores."""
    samples = _read_analysis_samples(spark, data_dir, trial)
    return Scaler.fit(samples).transform(samples).drop("response")


def pca_scores(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Run the PCA job and return each sample's two component scores and response."""
    return run_pca(read_sheet(spark, data_dir), scratch_dir(spark, "pca"), trial=trial)[
        "scores"
    ]


def pca_variance(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Return the explained variance and population loadings of the two principal components."""
    return PrincipalComponents.fit(
        _read_analysis_samples(spark, data_dir, trial)
    ).variance_table(spark)


def pca_scatter_grid(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL, bin_width: float = 0.25
) -> DataFrame:
    """Bin the PCA scores into a 2D grid of counts so the plot scales to any number of samples."""
    samples = _read_analysis_samples(spark, data_dir, trial)
    scores = PrincipalComponents.fit(samples).scores(samples, "response")
    return grid_counts(scores, "pc1", "pc2", ["response"], bin_width)


def kmeans_subtypes(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run the subtyping job and return each sample with its subtype."""
    sheet = read_sheet(spark, data_dir)
    return run_subtypes(sheet, scratch_dir(spark, "subtypes"), trial=trial)[
        "assignments"
    ]


def panel_subtype_map(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Return each stored analysis sample's two PCA scores and subtype, using the full panel."""
    store = Store.open(spark, data_dir)
    output_dir = scratch_dir(spark, "panel")
    return run_panel_subtypes(store, output_dir, trial)["subtype_map"]


def subtype_profiles(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Return each subtype's name, size and mean frequencies."""
    return Subtypes.fit(_read_analysis_samples(spark, data_dir, trial)).profiles(spark)


def subtype_response_crosstab(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute the response distribution within each subtype."""
    samples = _read_analysis_samples(spark, data_dir, trial)
    return Subtypes.fit(samples).response_shares(samples)


def subtype_response_test(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Test baseline subtype and response for independence, counting subjects, not samples."""
    baselines = _assign_visit_subtypes(spark, data_dir, trial).where(
        col(TIME_COLUMN) == 0
    )
    return independence_test(baselines, "cluster").withColumnRenamed("n", "subjects")


def subtype_transitions(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Summarize subjects' subtype transitions during treatment, by response and time point."""
    return transitions(_assign_visit_subtypes(spark, data_dir, trial), "cluster")


def subtype_count_sweep(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL, max_k: int = 8
) -> DataFrame:
    """Compute k-means inertia for k from 1 to ``max_k``, to validate the choice of k = 3."""
    return inertia_by_count(
        _read_analysis_samples(spark, data_dir, trial), range(1, max_k + 1)
    )


def assign_stored_subtypes(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Assign stored samples to the subtypes fitted on the sheet."""
    features = stored_features(read_table(spark, data_dir, CELL_COUNTS))
    assignments = Subtypes.fit(_read_analysis_samples(spark, data_dir, trial)).place(
        features
    )
    return assignments.select("sample_id", "cluster", "cluster_name", "distance")
