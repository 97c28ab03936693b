"""Maintain the cell count audit trail so that earlier results can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators.history import build_count_history, counts_as_of
from cellcohort.schemas import COUNT_HISTORY
from cellcohort.sources.versioned import VersionedTables
from cellcohort.workspace import scratch_scope


@scratch_scope()
def save_count_history(
    cell_counts: DataFrame, entries: DataFrame, output_dir: str
) -> DataFrame:
    """Replace the versioned table ``count_history`` in one commit, and return it."""
    tables = VersionedTables(cell_counts.sparkSession, output_dir)
    tables.replace({COUNT_HISTORY: build_count_history(cell_counts, entries)})
    return tables.read(COUNT_HISTORY)


def read_counts_as_of(
    spark: SparkSession, history_dir: str, timestamp: datetime
) -> DataFrame:
    """Return a snapshot of ``cell_counts`` as of ``timestamp`` from the saved history."""
    return counts_as_of(
        VersionedTables(spark, history_dir).read(COUNT_HISTORY.name), timestamp
    )
