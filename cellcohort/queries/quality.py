"""Reports on sample sheet data quality issues and their impact on downstream analyses."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators import integrity, quality
from cellcohort.operators.cohorts import TRIAL, Trial
from cellcohort.sources.tables import read_sheet


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sheet rows that a load would quarantine, with the reason for each."""
    return integrity.validate_sheet(read_sheet(spark, data_dir)).dropna(subset="reason")


def cohort_attrition(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Count each project's complete analysis samples and its excluded rows by reason."""
    return quality.cohort_attrition(read_sheet(spark, data_dir), trial.analysis)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find less common spellings of categorical values, which exact-match filters would miss."""
    return quality.label_variants(read_sheet(spark, data_dir))


def replicate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate measurement noise per project and population from same-visit replicates."""
    return quality.replicate_agreement(read_sheet(spark, data_dir))
