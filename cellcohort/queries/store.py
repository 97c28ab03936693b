"""Queries that load, validate, merge and export the store."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from cellcohort.operators import integrity, reshape, uploads
from cellcohort.operators.changes import AddedRows, merge_outcomes, candidate_update_ids
from cellcohort.plans import exports, history, loading
from cellcohort.schemas import (
    CELL_COUNTS,
    COUNT_ENTRIES,
    SAMPLES,
    SUBJECTS,
    UPLOAD_LINES,
    Table,
)
from cellcohort.sources.store import STORE_TABLES, Store
from cellcohort.sources.tables import read_sheet, read_table
from cellcohort.sources.versioned import VersionedTables
from cellcohort.workspace import scratch_dir


def normalize_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subject rows in the sample sheet, before key validation."""
    return reshape.subject_rows(read_sheet(spark, data_dir))


def normalize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sample rows in the sample sheet, before key validation."""
    return reshape.sample_rows(read_sheet(spark, data_dir)).distinct()


def unpivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheet's counts to long format, keeping nulls and duplicates."""
    return reshape.count_rows(read_sheet(spark, data_dir))


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate and null primary keys that loading the sheet would encounter."""
    return integrity.find_primary_key_violations(read_sheet(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored samples with no matching subject and stored counts with no matching sample."""
    return integrity.orphans(Store.open(spark, data_dir))


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded files and return the accepted records as typed sheet rows."""
    lines = read_table(spark, data_dir, UPLOAD_LINES)
    return loading.ingest_uploads(lines, scratch_dir(spark, "uploads"))["accepted"]


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's invalid columns and record counts by outcome."""
    return uploads.file_report(read_table(spark, data_dir, UPLOAD_LINES))


def _create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> VersionedTables:
    working_copy = VersionedTables(spark, scratch_dir(spark, "store"))
    working_copy.replace(
        {table: read_table(spark, data_dir, table) for table in tables}
    )
    return working_copy


def merge_sheet_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sheet into a copy of the store and return all subjects with merge outcomes."""
    sheet = read_sheet(spark, data_dir)
    tables = _create_working_copy(spark, data_dir, SUBJECTS)
    before = tables.read(SUBJECTS)
    loading.merge_subjects(sheet, tables)
    return merge_outcomes(tables.read(SUBJECTS), before, SUBJECTS, sheet)


def merge_sheet_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sheet into a copy of the store and return all counts with merge outcomes."""
    tables = _create_working_copy(spark, data_dir, SAMPLES, CELL_COUNTS)
    sheet = read_sheet(spark, data_dir)
    before = tables.read(CELL_COUNTS)
    existing_ids = loading.stored_ids(tables, "sample_id")
    loading.merge_samples(sheet, tables, existing_ids)
    after, added_df = tables.read_apart(CELL_COUNTS)
    counts = merge_outcomes(
        after, before, CELL_COUNTS, sheet, AddedRows(added_df, existing_ids)
    )
    joined_df = reshape.join_counts_with_samples(counts, tables.read(SAMPLES), "left")
    return joined_df.select(*CELL_COUNTS.types | SAMPLES.types, "outcome")


def merge_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically merge the sheet into a copy of the store and return all rows with outcomes."""
    sheet = read_sheet(spark, data_dir)
    tables = _create_working_copy(spark, data_dir, *STORE_TABLES)
    before = {table: tables.read(table) for table in STORE_TABLES}
    existing_ids = {
        key: loading.stored_ids(tables, key) for key in ("subject_id", "sample_id")
    }
    loading.merge_sheet(sheet, tables, existing_ids)
    candidate_ids = candidate_update_ids(sheet, existing_ids)
    outcome_dfs = []
    for table in STORE_TABLES:
        after, added_df = tables.read_apart(table)
        added_rows = AddedRows(added_df, existing_ids[table.key[0]])
        outcomes = merge_outcomes(
            after, before[table], table, candidate_ids, added_rows
        )
        outcome_dfs.append(outcomes.withColumn("table_name", lit(table.name)))
    value_cols = [
        name for table in STORE_TABLES for name in table.values if name != "subject_id"
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs
    )
    return combined_df.select(
        "table_name", "subject_id", *CELL_COUNTS.key, *value_cols, "outcome"
    )


def load_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads into a copy of the store and report whether each file was loaded or rejected."""
    tables = _create_working_copy(spark, data_dir, *STORE_TABLES)
    return loading.load_upload_files(read_table(spark, data_dir, UPLOAD_LINES), tables)


def count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each count with its technician and validity period (SCD Type 2)."""
    counts, entries = (
        read_table(spark, data_dir, table) for table in (CELL_COUNTS, COUNT_ENTRIES)
    )
    return history.save_count_history(counts, entries, scratch_dir(spark, "history"))


def partition_store_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store partitioned by project; return row counts and total cells per project."""
    output_dir = scratch_dir(spark, "projects")
    store = exports.partition_by_project(Store.open(spark, data_dir), output_dir)
    combined_df = (
        store.subjects.select("project_id", lit(1).alias("subject_rows"))
        .unionByName(
            store.samples.select("project_id", lit(1).alias("sample_rows")), True
        )
        .unionByName(store.cell_counts.withColumn("count_rows", lit(1)), True)
    )
    return combined_df.groupBy("project_id").agg(
        *(
            count(name).alias(name)
            for name in ("subject_rows", "sample_rows", "count_rows")
        ),
        coalesce(F.sum("cell_count"), lit(0)).alias("cell_total"),
    )


def export_store_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to CSV as a wide-format sheet and read it back."""
    return exports.export_sheet(
        Store.open(spark, data_dir), scratch_dir(spark, "export")
    )
