"""Key validation for sample sheets and referential integrity checks for the store."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    some,
    struct,
    when,
)

from cellcohort.operators.cohorts import ALL_SAMPLES, Cohort
from cellcohort.operators.reshape import subject_rows
from cellcohort.schemas import COUNT_COLUMNS, SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES
from cellcohort.sources.store import Store
from cellcohort.workspace import (
    KeyBloomFilter,
    SparseLookup,
    run_concurrently,
    materialize,
    ensure_materialized,
)

# Maps each key to its functionally dependent columns. None means the whole row.
Keys = Mapping[str, Sequence[str] | None]

SAMPLE_KEY: Keys = {"sample": None}
SHEET_KEYS: Keys = {"sample": None, "subject": SUBJECT_ATTRIBUTES}


def consistent_samples(sheet: DataFrame, cohort: Cohort = ALL_SAMPLES) -> DataFrame:
    """Deduplicate the samples in ``cohort``, dropping any with conflicting rows in the full sheet.

    Uses one scan and one shuffle, with duplicates combined map-side. A row outside the cohort
    differs from every row inside it, so only its sample ID is shuffled to detect the conflict.
    """
    value_columns = [column for column in sheet.columns if column != "sample"]
    return (
        sheet.where(isnotnull("sample"))
        .select("sample", when(cohort.predicate(), struct(*value_columns)).alias("row"))
        .groupBy("sample")
        .agg(
            F.min("row").alias("least"),
            F.max("row").alias("greatest"),
            every(isnotnull("row")).alias("all_inside"),
        )
        .where(col("all_inside") & (col("least") == col("greatest")))
        .select("sample", "least.*")
    )


def split_candidate_duplicates(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the sheet into candidate duplicates and rows whose sample ID is known to be unique.

    Only the IDs are shuffled. The candidates include all duplicates, conflicts and null IDs.
    """
    df = ensure_materialized(sheet)
    candidate_ids = (
        df.groupBy("sample").count().where((col("count") > 1) | isnull("sample"))
    )
    return KeyBloomFilter(candidate_ids, "sample").split(df)


def flag_key_violations(
    df: DataFrame, keys: Keys, candidates: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add a ``reason`` to rows with a null or conflicting key. ``df`` must be deduplicated.

    The reason lists ``null_<key>`` and ``conflicting_<key>`` as applicable. ``candidates``
    optionally maps a key to a subset of the rows known to contain all of its conflicts.
    """

    def find_conflicts(key: str) -> SparseLookup:
        search_df = (candidates or {}).get(key, df)
        versions = (
            search_df
            if keys[key] is None
            else search_df.select(key, *keys[key]).distinct()
        )
        return _find_conflicting_keys(versions, key)

    conflicts = run_concurrently(
        df.sparkSession, *(partial(find_conflicts, key) for key in keys)
    )
    return _with_rejection_reason(df, dict(zip(keys, conflicts)))


def _find_conflicting_keys(versions: DataFrame, key: str) -> SparseLookup:
    conflicts = versions.dropna(subset=key).groupBy(key).count().where(col("count") > 1)
    return SparseLookup(
        conflicts.select(key, lit(True).alias(f"conflicting_{key}")), key
    )


def _with_rejection_reason(
    df: DataFrame, conflicts: Mapping[str, SparseLookup], *existing_reasons: Column
) -> DataFrame:
    flagged, reasons = df, list(existing_reasons)
    for key, lookup in conflicts.items():
        flag_name = f"conflicting_{key}"
        flagged = lookup.join(flagged, "left")
        reasons.append(when(isnull(key), f"null_{key}").when(col(flag_name), flag_name))
    reason = nullif(concat_ws(", ", *reasons), lit(""))
    return flagged.select(*df.columns, reason.alias("reason"))


def validate_sheet(sheet: DataFrame, keys: Keys = SHEET_KEYS) -> DataFrame:
    """Deduplicate the sheet and add a ``reason`` where any of ``keys`` is null or conflicting."""
    candidates, unique = split_candidate_duplicates(sheet)
    versions = materialize(candidates.distinct())
    if keys == SAMPLE_KEY:
        # Unique rows are never flagged, so filtering for flagged rows skips the sheet scan.
        return unique.unionByName(
            flag_key_violations(versions, keys), allowMissingColumns=True
        )
    return flag_key_violations(unique.unionByName(versions), keys, {"sample": versions})


def validate_sheet_with_subjects(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return :func:`validate_sheet` for both keys and the :func:`subject_rows` of the valid rows.

    Subject versions are aggregated once and reused for conflict detection and the subject output.
    """
    df = validate_sheet(sheet, SAMPLE_KEY).withColumnRenamed("reason", "sample_reason")
    has_sample = some(isnull("sample_reason")).alias("has_sample")
    versions = materialize(subject_rows(df, has_sample))
    versions = versions.withColumnRenamed("subject_id", "subject")
    conflicts = _find_conflicting_keys(versions, "subject")
    validated = _with_rejection_reason(
        df, {"subject": conflicts}, col("sample_reason")
    ).drop("sample_reason")
    valid_subjects = conflicts.join(
        versions.where("has_sample").dropna(subset="subject"), "anti"
    )
    return validated, valid_subjects.drop("has_sample").withColumnRenamed(
        "subject", "subject_id"
    )


def find_primary_key_violations(sheet: DataFrame) -> DataFrame:
    """Find null and duplicate keys in the subject, sample and count rows derived from a sheet."""

    def check_key(
        table_name: str, df: DataFrame, key: str, population: Column
    ) -> DataFrame:
        return (
            df.groupBy(col(key).alias("key_value"))
            .agg(count("*").alias("row_count"))
            .where(isnull("key_value") | (col("row_count") > 1))
            .select(
                lit(table_name).alias("table_name"),
                "key_value",
                population,
                "row_count",
            )
        )

    null_population = lit(None).cast("string").alias("population")
    exploded_population = explode(lit(list(COUNT_COLUMNS))).alias("population")
    subjects = sheet.select("subject", *SUBJECT_ATTRIBUTES).distinct()
    samples = sheet.select("sample", *SAMPLE_ATTRIBUTES).distinct()
    return (
        check_key("subjects", subjects, "subject", null_population)
        .unionByName(check_key("samples", samples, "sample", null_population))
        .unionByName(check_key("cell_counts", sheet, "sample", exploded_population))
        .withColumn(
            "problem", when(isnull("key_value"), "null_key").otherwise("repeated_key")
        )
    )


def orphans(store: Store) -> DataFrame:
    """Find samples that reference a missing subject and counts that reference a missing sample."""

    def find_orphans(
        child_table: str, children: DataFrame, parents: DataFrame, join_key: str
    ) -> DataFrame:
        return (
            children.dropna(subset=join_key)
            .join(parents.select(join_key), join_key, "left_anti")
            .select(
                lit(child_table).alias("child_table"),
                "sample_id",
                "population",
                col(join_key).alias("missing_id"),
            )
        )

    samples = store.samples.withColumn("population", lit(None).cast("string"))
    return find_orphans("samples", samples, store.subjects, "subject_id").unionByName(
        find_orphans("cell_counts", store.cell_counts, store.samples, "sample_id")
    )
