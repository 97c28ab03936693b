"""Relative population frequencies per sample, computed from the sample sheet or the store."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators import frequencies, longitudinal
from cellcohort.operators.reshape import to_wide_panel
from cellcohort.plans.frequencies import apply_corrections, save_stored_frequencies
from cellcohort.schemas import CELL_COUNTS, COUNT_ENTRIES, SAMPLES
from cellcohort.sources.tables import read_sheet, read_table
from cellcohort.sources.versioned import VersionedTables
from cellcohort.workspace import scratch_dir


def sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cell count for each sheet row."""
    return frequencies.with_total(read_sheet(spark, data_dir)).select(
        "sample", "total_count"
    )


def distinct_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of sample, condition, treatment, sample type and response."""
    return frequencies.sample_metadata(read_sheet(spark, data_dir))


def sheet_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five population frequencies per sheet row, without sorting or saving them."""
    return frequencies.wide_frequencies(read_sheet(spark, data_dir))


def stored_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored counts to percentages of their sample total, for any number of populations."""
    return frequencies.long_frequencies(read_table(spark, data_dir, CELL_COUNTS))


def frequency_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return the first ``num_rows`` rows of the sheet's sorted frequency table."""
    return frequencies.first_frequencies(sheet_frequencies(spark, data_dir), num_rows)


def frequencies_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's frequencies with each sample's condition, treatment, type and response."""
    return frequencies.frequencies_with_metadata(read_sheet(spark, data_dir))


def refresh_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entry log to a saved frequency table and return the corrected samples' rows."""
    tables = VersionedTables(spark, scratch_dir(spark, "frequencies"))
    save_stored_frequencies(read_table(spark, data_dir, CELL_COUNTS), tables)
    return apply_corrections(read_table(spark, data_dir, COUNT_ENTRIES), tables)


def panel_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot stored frequencies to one row per sample and one percentage column per population."""
    return to_wide_panel(stored_frequencies(spark, data_dir), "sample", "percentage")


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored follow-up sample's frequency changes from its subject's baseline."""
    samples, counts = (
        read_table(spark, data_dir, table) for table in (SAMPLES, CELL_COUNTS)
    )
    return longitudinal.change_from_baseline(samples, counts)
