"""Change detection for merging new sheets and technicians' log entries into stored tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from cellcohort.operators.frequencies import long_frequencies
from cellcohort.schemas import CELL_COUNTS, SHEET_TO_STORE_COLUMNS, Table
from cellcohort.sources.versioned import DELETED
from cellcohort.workspace import (
    KeyBloomFilter,
    SparseLookup,
    filter_by_keys,
    materialize,
)


class AddedRows(NamedTuple):
    """All ``rows`` of a merged table whose keys are absent from the ``stored`` Bloom filter."""

    rows: DataFrame
    stored: KeyBloomFilter


def with_outcome(df: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Add ``outcome``: whether each row is ``inserted``, ``updated`` or ``unchanged``."""
    values = struct(*table.values)
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("before") == values, "unchanged")
        .otherwise("updated")
    )
    before = stored.select(*table.key, values.alias("before"))
    compared = df.join(before, list(table.key), "left")
    return compared.select(*df.columns, outcome.alias("outcome"))


def changed_rows(df: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Return the rows of a materialized ``df`` that are new or differ from their stored row."""
    compared = with_outcome(df, filter_by_keys(stored, df, *table.key), table)
    return compared.where(col("outcome") != "unchanged").drop("outcome")


def candidate_update_ids(
    sheet: DataFrame, bloom_filters: Mapping[str, KeyBloomFilter]
) -> DataFrame:
    """Return the sheet's ids that match their column's Bloom filter, with the others set to null.

    Pass the result as the sheet in :func:`merge_outcomes` to share one scan across several tables.
    """
    ids = sheet.withColumnsRenamed(SHEET_TO_STORE_COLUMNS).select(*bloom_filters)
    for key, bloom_filter in bloom_filters.items():
        ids = bloom_filter.mark(ids, f"stored_{key}")
    candidates = ids.select(
        *(when(col(f"stored_{key}"), col(key)).alias(key) for key in bloom_filters)
    )
    return materialize(candidates.dropna(how="all").distinct())


def merge_outcomes(
    after: DataFrame,
    before: DataFrame,
    table: Table,
    sheet: DataFrame,
    added: AddedRows | None = None,
) -> DataFrame:
    """Label every row of a merged table as in :func:`with_outcome`.

    Only rows whose keys are in the sheet and may already have been stored are compared. If the
    merge has already split off its new rows, pass them as ``added`` and only the rest as ``after``.
    """
    key = table.key[0]
    if added is None:
        bloom_filter = KeyBloomFilter(before, key)
        candidates, new_rows = bloom_filter.split(after)
    else:
        bloom_filter, candidates, new_rows = added.stored, after, added.rows
    update_keys, _ = bloom_filter.split(
        sheet.withColumnsRenamed(SHEET_TO_STORE_COLUMNS).select(key)
    )
    candidates, key_lookup = materialize(candidates), SparseLookup(
        update_keys.distinct(), key
    )
    compared = with_outcome(
        *(key_lookup.join(df, "semi") for df in (candidates, before)), table
    )
    unchanged = key_lookup.join(candidates, "anti").withColumn(
        "outcome", lit("unchanged")
    )
    return compared.unionByName(unchanged).unionByName(
        new_rows.withColumn("outcome", lit("inserted"))
    )


def has_count_key() -> Column:
    """Return a predicate for log entries with a non-null ``sample_id`` and ``population``."""
    return isnotnull("sample_id") & isnotnull("population")


def entry_ordering_struct() -> Column:
    """Pack a log entry into a struct that sorts by ``entered_at``, then ``entry_id``."""
    return struct("entered_at", "entry_id", "retracted", "cell_count")


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each count, regardless of input order or duplicates."""
    return (
        entries.where(has_count_key())
        .groupBy(*CELL_COUNTS.key)
        .agg(F.max(entry_ordering_struct()).alias("winner"))
        .select(*CELL_COUNTS.key, "winner.*")
    )


def filter_newer_entries(latest_entries: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the materialized entries newer than the one last ``applied`` to their count, if any."""
    key = list(CELL_COUNTS.key)
    version = struct("entered_at", "entry_id")
    applied_versions = filter_by_keys(applied, latest_entries, *key).select(
        *key, version.alias("holder")
    )
    is_newer = isnull("holder") | (version > col("holder"))
    return (
        latest_entries.join(applied_versions, key, "left")
        .where(is_newer)
        .drop("holder")
    )


def frequency_changes(frequencies: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Recompute frequencies for samples in ``latest_entries``, marking retractions ``deleted``."""
    key = list(CELL_COUNTS.key)
    counts = frequencies.withColumnsRenamed(
        {"sample": "sample_id", "count": "cell_count"}
    )
    unchanged_counts = (
        filter_by_keys(counts, latest_entries, "sample_id")
        .join(latest_entries.select(key), key, "left_anti")
        .select(*CELL_COUNTS.columns, lit(False).alias(DELETED))
    )
    updated_counts = latest_entries.select(
        *key,
        when(~col("retracted"), col("cell_count")).alias("cell_count"),
        col("retracted").alias(DELETED),
    )
    return long_frequencies(
        unchanged_counts.unionByName(updated_counts), carry=[DELETED]
    )
