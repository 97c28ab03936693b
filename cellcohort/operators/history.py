"""Cell count audit trail (SCD Type 2): every version of each count, with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lead,
    lit,
    row_number,
    unix_seconds,
    when,
)

from cellcohort.operators.changes import has_count_key
from cellcohort.operators.ranks import BUCKET_COLUMN, bucket_by_value
from cellcohort.schemas import CELL_COUNTS, COUNT_HISTORY
from cellcohort.workspace import prepare_lookup


def build_count_history(cell_counts: DataFrame, entries: DataFrame) -> DataFrame:
    """Number each count's versions from 1: the stored row, then its entries by time and id.

    A version is valid until the next one's ``valid_from``; a retracted one has a null count. Stored
    counts without entries skip the sort. To limit skew, frequently corrected counts are numbered
    per time bucket.
    """
    key = list(CELL_COUNTS.key)
    bucket_key = [*CELL_COUNTS.key, BUCKET_COLUMN]
    keyed_entries = entries.where(has_count_key()).withColumn(
        "second", unix_seconds("entered_at")
    )
    entry_versions = bucket_by_value(keyed_entries, "second").select(
        *bucket_key,
        when(~col("retracted"), col("cell_count")).alias("cell_count"),
        "retracted",
        "entry_id",
        "technician",
        col("entered_at").alias("valid_from"),
    )
    stored = cell_counts.withColumns({"retracted": lit(False), BUCKET_COLUMN: lit(-1)})
    changed_keys = prepare_lookup(keyed_entries.select(key).distinct())
    versions = entry_versions.distinct().unionByName(
        stored.join(changed_keys, key, "left_semi"), True
    )

    key_window = Window.partitionBy(key).orderBy(BUCKET_COLUMN)
    bucket_size = count("*")
    bucket_offsets = versions.groupBy(bucket_key).agg(
        (F.sum(bucket_size).over(key_window) - bucket_size).alias("earlier"),
        lead(F.min("valid_from")).over(key_window).alias("following"),
    )
    bucket_window = Window.partitionBy(bucket_key).orderBy("valid_from", "entry_id")
    numbered = versions.join(bucket_offsets, bucket_key).withColumns(
        {
            "version": col("earlier") + row_number().over(bucket_window),
            "valid_to": coalesce(lead("valid_from").over(bucket_window), "following"),
        }
    )
    unchanged = stored.join(changed_keys, key, "left_anti").withColumn(
        "version", lit(1)
    )
    return numbered.unionByName(unchanged, True).select(COUNT_HISTORY.columns)


def counts_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the counts as of ``timestamp``; ``valid_from`` is inclusive, ``valid_to`` exclusive."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    not_expired = isnull("valid_to") | (col("valid_to") > timestamp)
    return history.where(has_started & not_expired & ~col("retracted")).select(
        CELL_COUNTS.columns
    )
