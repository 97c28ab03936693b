"""Responder vs. non-responder comparisons: effect sizes, tests, screens and marker metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, row_number

from cellcohort.operators import adjusted, inference, longitudinal, metrics, summaries
from cellcohort.operators.cohorts import PBMC_SAMPLES, ALL_SAMPLES, TRIAL, Trial
from cellcohort.operators.frequencies import (
    cohort_percentages,
    cohort_values,
    stored_cohort_values,
    materialize_cohort_values,
)
from cellcohort.operators.reshape import to_long
from cellcohort.operators.sketches import approximate_roc_auc
from cellcohort.operators.summaries import fill_missing_populations
from cellcohort.plans.response import (
    POPULATION_KEYS,
    analyse_response,
    build_equal_variance_report,
    save_effect_sizes,
)
from cellcohort.schemas import POPULATIONS, TIME_COLUMN
from cellcohort.sources.outputs import OutputFolder
from cellcohort.sources.store import Store
from cellcohort.sources.tables import read_sheet
from cellcohort.workspace import scratch_dir


def _read_arm_values(
    spark: SparkSession, data_dir: str, trial: Trial, *group_cols: str
) -> DataFrame:
    cohort = trial.compared.with_known(*group_cols)
    return cohort_values(read_sheet(spark, data_dir), cohort, *group_cols, "response")


def _with_significance(test_results: DataFrame) -> DataFrame:
    return test_results.withColumn("significant", col("q_value") < inference.ALPHA)


def response_comparison(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run the full responder analysis and return its test report."""
    sheet = read_sheet(spark, data_dir)
    return analyse_response(sheet, scratch_dir(spark, "response"), trial=trial)[
        "test_report"
    ]


def effect_sizes(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Write responder vs. non-responder differences in mean frequency to CSV and return them."""
    outputs = OutputFolder(scratch_dir(spark, "response"))
    return save_effect_sizes(_read_arm_values(spark, data_dir, trial), outputs)


def timepoint_effect_sizes(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute the difference in mean frequency between arms at each time point."""
    return summaries.effect_sizes(
        _read_arm_values(spark, data_dir, trial, TIME_COLUMN),
        [TIME_COLUMN, "population"],
    )


def levene_test(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Run Levene's test for equal variances between arms on each population's frequencies."""
    sheet = read_sheet(spark, data_dir)
    return build_equal_variance_report(
        materialize_cohort_values(sheet, trial.compared, "response")
    )


def welch_t_test(spark: SparkSession, data_dir: str, trial: Trial = TRIAL) -> DataFrame:
    """Compare mean frequencies between arms with Welch's unequal-variance t-test."""
    test_results = inference.welch_t_test(
        _read_arm_values(spark, data_dir, trial), POPULATION_KEYS
    )
    return fill_missing_populations(test_results.drop("mean_yes", "mean_no"))


def mann_whitney_u(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compare frequencies between arms with the Mann-Whitney U test."""
    test_results = inference.mann_whitney_u(
        _read_arm_values(spark, data_dir, trial), POPULATION_KEYS
    )
    return fill_missing_populations(test_results.drop("mean_yes", "mean_no"), u=0.0)


def subject_level_comparison(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run Welch's t-test on subject means to avoid treating repeated samples as independent."""
    samples = cohort_percentages(
        read_sheet(spark, data_dir), trial.compared.with_known("subject")
    )
    subject_means = samples.groupBy("subject", "response").agg(
        *(avg(p).alias(p) for p in POPULATIONS)
    )
    test_results = inference.welch_t_test(
        to_long(subject_means, ["response"], "percentage"), POPULATION_KEYS
    )
    return fill_missing_populations(
        inference.with_q_values(test_results.drop("t", "df"))
    )


def effect_size_intervals(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute the difference in arm means, with a 95% CI that accounts for repeated samples."""
    return adjusted.difference_intervals(
        _read_arm_values(spark, data_dir, trial, "subject"), POPULATION_KEYS
    )


def project_adjusted_comparison(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run a rank test stratified by project to control for batch effects between labs."""
    values = _read_arm_values(spark, data_dir, trial, "project")
    test_results = adjusted.stratified_rank_test(
        values, POPULATION_KEYS, strata=["project"]
    )
    return _with_significance(inference.with_q_values(test_results))


def paired_change_test(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run a signed-rank test on subjects' changes from baseline, per response and time point."""
    samples = cohort_percentages(read_sheet(spark, data_dir), trial.compared)
    changes = longitudinal.visit_changes(longitudinal.visit_means(samples))
    test_results = longitudinal.signed_rank_test(
        changes, ["response", TIME_COLUMN, "population"]
    )
    return _with_significance(inference.with_pooled_q_values(test_results))


def treatment_response_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test report for every combination of condition, treatment and sample type."""
    family_keys = ["condition", "treatment", "sample_type"]
    cohort = ALL_SAMPLES.labelled().with_known(*family_keys)
    values = materialize_cohort_values(
        read_sheet(spark, data_dir), cohort, *family_keys, "response"
    )
    return inference.compare_responses(values, family_keys)


def project_visit_fdr_screen(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run Mann-Whitney U per project, time point and population, with pooled FDR correction."""
    keys = ["project", TIME_COLUMN, "population"]
    test_results = inference.mann_whitney_u(
        _read_arm_values(spark, data_dir, trial, "project", TIME_COLUMN), keys
    )
    adjusted_results = inference.with_pooled_q_values(
        test_results.select(*keys, "n_yes", "n_no", "p_value")
    )
    return _with_significance(adjusted_results)


def panel_response_screen(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run Mann-Whitney U for every stored population, with FDR correction across the panel."""
    values = stored_cohort_values(
        Store.open(spark, data_dir), trial.compared, "response"
    )
    test_results = inference.mann_whitney_u(values, POPULATION_KEYS).drop("u", "method")
    return _with_significance(inference.with_q_values(test_results))


def marker_ranking(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Rank populations as univariate response markers by the distance of their ROC-AUC from 0.5."""
    cumulative_counts = inference.sweep_arms(
        _read_arm_values(spark, data_dir, trial), POPULATION_KEYS
    )
    auc_scores = fill_missing_populations(
        metrics.curve_areas(cumulative_counts, POPULATION_KEYS)
    )
    # Round so that AUCs symmetric about 0.5, such as 1/3 and 2/3, tie despite floating-point error.
    auc_distance = F.round(F.abs(col("roc_auc") - 0.5), 14)
    position = row_number().over(
        Window.orderBy(desc_nulls_last(auc_distance), "population")
    )
    return auc_scores.withColumnRenamed("pr_auc", "average_precision").withColumn(
        "position", position
    )


def marker_threshold_curves(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute each population's full ROC and precision-recall curves for threshold selection."""
    cumulative_counts = inference.sweep_arms(
        _read_arm_values(spark, data_dir, trial), POPULATION_KEYS
    )
    return metrics.threshold_curves(cumulative_counts, POPULATION_KEYS)


def approx_marker_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each stored population's ROC-AUC to within 0.004, per condition and treatment."""
    group_cols = ["condition", "treatment"]
    cohort = PBMC_SAMPLES.labelled().with_known(*group_cols)
    values = stored_cohort_values(
        Store.open(spark, data_dir), cohort, *group_cols, "response"
    )
    return approximate_roc_auc(values, [*group_cols, "population"])
