"""Streaming jobs over the change log of counts that technicians enter, correct and retract.

Arbitrarily late entries are accepted, so there is no watermark. The state holds the latest entry
per count as a max aggregate, so duplicate and out-of-order delivery do not affect the result.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    rint,
    struct,
    try_add,
    unix_micros,
    when,
)

from cellcohort.functions.numbers import percentage
from cellcohort.operators.changes import (
    has_count_key,
    entry_ordering_struct,
    get_latest_entries,
)
from cellcohort.schemas import CELL_COUNTS, DATE, INTEGER, POPULATIONS, TEXT, Table
from cellcohort.sources.versioned import DELETED, VersionedTables
from cellcohort.streaming.dedupe import deduplicate_stream
from cellcohort.streaming.sinks import LiveTable, StreamFolder
from cellcohort.workspace import filter_by_keys, materialize

CURRENT_COUNTS = Table.of(
    "current_counts", CELL_COUNTS.key, **CELL_COUNTS.types, entry_id=INTEGER
)

DAILY_ENTRIES = Table.of(
    "daily_entries",
    key=("entry_date", "project_id"),
    entry_date=DATE,
    project_id=TEXT,
    entries=INTEGER,
    retractions=INTEGER,
    late_entries=INTEGER,
    samples=INTEGER,
)

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
_MICROS_PER_DAY = 86_400_000_000


def upsert_counts(
    entries: DataFrame, cell_counts: DataFrame, folder: StreamFolder
) -> LiveTable:
    """Upsert entries into ``current_counts``, seeded from ``cell_counts`` on the first run.

    Entries with a null sample id or population are written to ``quarantine``.
    """
    tables = VersionedTables(entries.sparkSession, folder.root)
    if CURRENT_COUNTS.name not in tables:
        initial_df = cell_counts.withColumn("entry_id", lit(None).cast(INTEGER))
        tables.replace({CURRENT_COUNTS: initial_df})
    reason = when(isnull("sample_id"), "null_sample_id").otherwise("null_population")
    null_key_df = deduplicate_stream(entries.where(~has_count_key()))
    quarantine = folder.append("quarantine", null_key_df.withColumn("reason", reason))
    latest_df = get_latest_entries(entries).withColumnRenamed("retracted", DELETED)
    changes_df = latest_df.select(*CURRENT_COUNTS.columns, DELETED)
    counts = folder.upsert(CURRENT_COUNTS.name, changes_df, CURRENT_COUNTS.key)
    return LiveTable([*counts.queries, *quarantine.queries], counts.read)


def assemble_samples(entries: DataFrame, folder: StreamFolder) -> LiveTable:
    """Maintain ``complete_samples``: the frequencies of samples that have all five counts.

    A retraction or a failed reading deletes a previously published sample.
    """
    latest_df = (
        entries.where(has_count_key() & col("population").isin(*POPULATIONS))
        .groupBy("sample_id")
        .agg(
            *(
                F.max(when(col("population") == name, entry_ordering_struct())).alias(
                    name
                )
                for name in POPULATIONS
            )
        )
    )
    counts = {
        name: when(~col(name).retracted, col(name).cell_count) for name in POPULATIONS
    }
    total = reduce(try_add, counts.values())
    samples_df = latest_df.select(
        "sample_id",
        total.alias("total_count"),
        *(percentage(count, total).alias(name) for name, count in counts.items()),
        greatest(*(col(name).entered_at for name in POPULATIONS)).alias(
            "last_entered_at"
        ),
        isnull(total).alias(DELETED),
    )
    return folder.upsert("complete_samples", samples_df, ["sample_id"])


def count_daily_entries(
    entries: DataFrame, samples: DataFrame, subjects: DataFrame, folder: StreamFolder
) -> LiveTable:
    """Maintain the ``daily_entries`` counts per UTC entry date and project.

    Streaming does not support distinct counts, so each entry also emits a (date, sample) marker
    row with a null entry id. After deduplication, each batch adds its new rows to the totals.
    """
    entered_us = unix_micros("entered_at")
    received_us = unix_micros("received_at")
    day = rint((entered_us - pmod(entered_us, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast(
        "int"
    )
    is_late = received_us - entered_us > LATE_ARRIVAL_THRESHOLD // timedelta(
        microseconds=1
    )
    events_df = entries.select(
        date_from_unix_date(day).alias("entry_date"),
        "sample_id",
        inline(
            array(struct("entry_id", "retracted", is_late.alias("late")), lit(None))
        ),
    )
    counts = {
        "entries": F.count("entry_id"),
        "retractions": count_if("retracted"),
        "late_entries": count_if("late"),
        "samples": count_if(isnull("entry_id") & isnotnull("sample_id")),
    }

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        """Compute a batch's counts, aggregating before each join to avoid sample or subject skew.
        Only the dimension rows that match the batch's keys are shuffled."""
        per_sample = materialize(
            batch_df.groupBy("entry_date", "sample_id").agg(
                *(count.alias(name) for name, count in counts.items())
            )
        )
        sample_dim = filter_by_keys(
            samples.select("sample_id", "subject_id"), per_sample, "sample_id"
        )
        per_subject = materialize(
            per_sample.join(sample_dim, "sample_id", "left")
            .groupBy("entry_date", "subject_id")
            .agg(*(F.sum(name).alias(name) for name in counts))
        )
        subject_dim = filter_by_keys(
            subjects.select("subject_id", "project_id"), per_subject, "subject_id"
        )
        return per_subject.join(subject_dim, "subject_id", "left")

    return folder.accumulate(
        DAILY_ENTRIES, deduplicate_stream(events_df), compute_increments
    )
