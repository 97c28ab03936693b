"""Queries that run each streaming job over all data currently available in a study directory."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.schemas import (
    CELL_COUNTS,
    COUNT_ENTRIES,
    SAMPLE_SHEET,
    SAMPLES,
    SUBJECTS,
)
from cellcohort.sources.store import Store
from cellcohort.sources.tables import read_table, stream_table
from cellcohort.streaming import entries, sheet
from cellcohort.streaming.sinks import StreamFolder
from cellcohort.workspace import scratch_dir


def _create_stream_folder(spark: SparkSession) -> StreamFolder:
    return StreamFolder(scratch_dir(spark, "stream"))


def stream_sheet_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming sheet rows and append their frequencies."""
    sheet_stream = stream_table(spark, data_dir, SAMPLE_SHEET)
    return sheet.append_frequencies(sheet_stream, _create_stream_folder(spark)).wait()


def stream_response_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the responder comparison for each condition and treatment as rows arrive."""
    sheet_stream = stream_table(spark, data_dir, SAMPLE_SHEET)
    return sheet.monitor_response(sheet_stream, _create_stream_folder(spark)).wait()


def stream_baseline_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the baseline cohort's enrolment counts as rows arrive."""
    sheet_stream = stream_table(spark, data_dir, SAMPLE_SHEET)
    return sheet.track_baseline(sheet_stream, _create_stream_folder(spark)).wait()


def stream_subject_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subjects with conflicting attributes across incoming rows, before they break a load."""
    sheet_stream = stream_table(spark, data_dir, SAMPLE_SHEET)
    return sheet.flag_subject_conflicts(
        sheet_stream, _create_stream_folder(spark)
    ).wait()


def stream_response_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming samples with the logistic regression model trained on the store."""
    sheet_stream = stream_table(spark, data_dir, SAMPLE_SHEET)
    return sheet.score_arrivals(
        sheet_stream, Store.open(spark, data_dir), _create_stream_folder(spark)
    ).wait()


def stream_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts after upserting entries and corrections and applying retractions."""
    entry_stream = stream_table(spark, data_dir, COUNT_ENTRIES)
    stored_counts = read_table(spark, data_dir, CELL_COUNTS)
    return entries.upsert_counts(
        entry_stream, stored_counts, _create_stream_folder(spark)
    ).wait()


def stream_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequencies for samples that have all five counts entered."""
    entry_stream = stream_table(spark, data_dir, COUNT_ENTRIES)
    return entries.assemble_samples(entry_stream, _create_stream_folder(spark)).wait()


def stream_daily_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab entries, retractions and late-arriving entries per day and project."""
    entry_stream = stream_table(spark, data_dir, COUNT_ENTRIES)
    samples, subjects = (
        read_table(spark, data_dir, table) for table in (SAMPLES, SUBJECTS)
    )
    return entries.count_daily_entries(
        entry_stream, samples, subjects, _create_stream_folder(spark)
    ).wait()
