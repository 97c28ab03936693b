"""Conversions between the wide sheet (one column per population) and the store's long tables.

``samples`` may be heavily skewed toward one subject, such as a control donor. Joins on
``subject_id`` read both sides directly from their tables so that adaptive query execution can split
the skewed key across tasks.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    some,
    when,
)

from cellcohort.schemas import (
    COUNT_COLUMNS,
    SAMPLE_SHEET,
    SAMPLES,
    SHEET_TO_STORE_COLUMNS,
    SUBJECTS,
)
from cellcohort.sources.store import Store


def to_long(
    wide_df: DataFrame,
    ids: Sequence[str],
    value_col: str,
    populations: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Unpivot to one row per input row and population, keeping null values."""
    return wide_df.unpivot(list(ids), list(populations), "population", value_col)


def to_wide(
    long_df: DataFrame,
    key: str,
    value_col: str,
    populations: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Pivot to one row per ``key`` with a column per listed population, null where missing.

    Exact duplicates are allowed. Conflicting values for a key and population, including null
    versus non-null, fail the job.
    """

    def pivot_value(population: str) -> Column:
        is_population = col("population") == population
        values = when(is_population, col(value_col))
        has_mixed_nulls = some(is_population & isnull(value_col)) & isnotnull(
            F.max(values)
        )
        conflict_error = raise_error(
            concat(lit(f"two values of {population} for "), key)
        )
        has_conflict = (F.min(values) != F.max(values)) | has_mixed_nulls
        return when(has_conflict, conflict_error).otherwise(F.max(values))

    filtered = long_df.where(col("population").isin(*populations))
    return filtered.groupBy(key).agg(
        *(pivot_value(name).alias(name) for name in populations)
    )


def collect_populations(long_df: DataFrame) -> list[str]:
    """Collect distinct populations in code point order, raising if there are too many to pivot."""
    limit = int(long_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    populations = [
        row.population
        for row in long_df.select("population").distinct().take(limit + 1)
    ]
    if len(populations) > limit:
        raise ValueError(
            f"over {limit} populations; raise spark.sql.pivotMaxValues to pivot them"
        )
    return sorted(populations)


def to_wide_panel(long_df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Pivot to one row per ``key`` with a column per population in the data, sorted alphabetically.

    Spark column names are case-insensitive, so colliding names get a suffix: given ``b_cell`` and
    ``B_cell``, the second becomes ``B_cell (2)``.
    """
    populations = sorted(
        collect_populations(long_df), key=lambda name: (name.lower(), name.swapcase())
    )
    names = {key.lower(): key}
    for population in populations:
        name, suffix = population, 1
        while name.lower() in names:
            suffix += 1
            name = f"{population} ({suffix})"
        names[name.lower()] = name
    return (
        long_df.groupBy(key)
        .pivot("population", populations)
        .max(value_col)
        .toDF(*names.values())
    )


def subject_rows(sheet: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the sheet's distinct subject versions in the store schema, with any ``aggregates``."""
    renamed = sheet.withColumnsRenamed(SHEET_TO_STORE_COLUMNS)
    if aggregates:
        return renamed.groupBy(SUBJECTS.columns).agg(*aggregates)
    return renamed.select(SUBJECTS.columns).distinct()


def sample_rows(sheet: DataFrame) -> DataFrame:
    """Project each sheet row to the store's sample schema."""
    return sheet.withColumnsRenamed(SHEET_TO_STORE_COLUMNS).select(SAMPLES.columns)


def count_rows(sheet: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot the sheet's counts to the store's long format, with extra ``ids`` columns first."""
    return to_long(
        sheet.withColumnsRenamed(SHEET_TO_STORE_COLUMNS),
        [*ids, "sample_id"],
        "cell_count",
    )


def split_sheet(sheet: DataFrame, subjects: DataFrame | None = None) -> Store:
    """Normalize a sheet with one row per sample into a store, reusing ``subjects`` if provided."""
    subjects = subject_rows(sheet) if subjects is None else subjects
    return Store(subjects, sample_rows(sheet), count_rows(sheet))


def rebuild_sheet(store: Store) -> DataFrame:
    """Denormalize the store into one sheet row per sample, with nulls for missing data."""
    counts = to_wide(store.cell_counts, "sample_id", "cell_count")
    return (
        store.samples.join(store.subjects, "subject_id", "left")
        .join(counts, "sample_id", "left")
        .withColumnsRenamed(
            {
                store_col: sheet_col
                for sheet_col, store_col in SHEET_TO_STORE_COLUMNS.items()
            }
        )
        .select(SAMPLE_SHEET.columns)
    )


def join_counts_with_samples(
    counts: DataFrame, samples: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join long-format counts to samples on ``sample_id``. ``how`` is ``inner`` or ``left``.

    Loads and merges write a sample's counts consecutively, and each such run is packed into one
    row for the shuffle. Downstream filters are not pushed down to the ``counts`` scan.
    """
    dtypes = dict(counts.drop("sample_id").dtypes)

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch["sample_id"])
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
            list_arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name]) for name in dtypes
            }
            yield pa.record_batch({"sample_id": runs.values} | list_arrays)

    array_fields = ", ".join(f"{name} array<{dtype}>" for name, dtype in dtypes.items())
    packed = counts.mapInArrow(pack_runs, f"sample_id string, {array_fields}")
    sample_columns = samples.drop("sample_id").columns
    joined = packed.join(samples, "sample_id", how)
    return joined.select("sample_id", inline(arrays_zip(*dtypes)), *sample_columns)


def join_samples_with_subjects(store: Store) -> DataFrame:
    """Join samples with their subject attributes, dropping orphans."""
    return store.samples.join(store.subjects, "subject_id")


def described_counts(store: Store, read_whole: bool = False) -> DataFrame:
    """Join counts with their sample and subject attributes, dropping orphans.

    Set ``read_whole`` if the result will be read unfiltered. This uses
    :func:`join_counts_with_samples`, which shuffles less data.
    """
    if read_whole:
        return join_counts_with_samples(
            store.cell_counts, join_samples_with_subjects(store)
        )
    return store.cell_counts.join(join_samples_with_subjects(store), "sample_id")


def with_project_id(store: Store) -> Store:
    """Return the store with ``project_id`` on every row, null where it cannot be resolved."""
    projects = store.subjects.select("subject_id", "project_id")
    samples = store.samples.join(projects, "subject_id", "left")
    counts = store.cell_counts.join(
        samples.select("sample_id", "project_id"), "sample_id", "left"
    )
    return Store(store.subjects, samples, counts)
