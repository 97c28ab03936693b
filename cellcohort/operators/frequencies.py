"""Relative frequencies: each population's count as a percentage of its sample's total."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    raise_error,
    row_number,
    spark_partition_id,
    struct,
    try_sum,
    when,
)

from cellcohort.functions.numbers import percentage, row_total
from cellcohort.operators.balance import task_count, flag_hot_keys
from cellcohort.operators.cohorts import Cohort
from cellcohort.operators.integrity import consistent_samples
from cellcohort.operators.reshape import join_samples_with_subjects, to_long, to_wide
from cellcohort.schemas import FREQUENCIES, POPULATIONS
from cellcohort.sources.store import Store
from cellcohort.workspace import prepare_lookup, filter_by_keys, materialize

METADATA = ("condition", "treatment", "sample_type", "response")


@dataclass(frozen=True)
class JoinedFrequencies:
    """Materialized :func:`cohort_percentages` from a saved table, reusable within that cohort."""

    cohort: Cohort
    rows: DataFrame

    def within(self, cohort: Cohort) -> DataFrame:
        includes_criteria = self.cohort.criteria.items() <= cohort.criteria.items()
        if not (includes_criteria and set(self.cohort.known) <= set(cohort.known)):
            raise ValueError(f"{cohort} does not lie within {self.cohort}")
        return self.rows.where(cohort.predicate())


SavedFrequencies = DataFrame | JoinedFrequencies


def with_total(
    wide_df: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Add ``total_count``: the sum of the row's counts, skipping nulls."""
    return wide_df.withColumn("total_count", row_total(populations))


def wide_frequencies(
    sheet: DataFrame,
    carry: Sequence[str] = (),
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Build the frequency table from wide rows without a shuffle, appending ``carry`` columns."""
    with_totals = with_total(sheet, populations)
    return (
        to_long(with_totals, ["sample", "total_count", *carry], "count", populations)
        .withColumn("percentage", percentage("count", "total_count"))
        .select(*FREQUENCIES.columns, *carry)
    )


def long_frequencies(cell_counts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the frequency table from long counts. A sample's window has one row per population."""
    total = try_sum(coalesce("count", lit(0))).over(Window.partitionBy("sample"))
    return (
        cell_counts.withColumnsRenamed({"sample_id": "sample", "cell_count": "count"})
        .withColumn("total_count", total)
        .withColumn("percentage", percentage("count", "total_count"))
        .select(*FREQUENCIES.columns, *carry)
    )


def sort_frequencies(
    wide_df: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Sort :func:`wide_frequencies` of materialized rows by sample, then population, nulls last.

    Rows are shuffled before unpivoting. To handle skew, only rows with a hot sample id are exploded
    per population and salted with their source partition id, spreading them across several tasks.
    """
    is_hot_key = col("is_crowded")
    target_population = col("only")
    num_partitions = task_count(
        wide_df.sparkSession, wide_df.count() * len(populations)
    )
    repartitioned = (
        flag_hot_keys(wide_df.select("sample", *populations), "sample")
        .withColumn("source", when(is_hot_key, spark_partition_id()))
        .withColumn("only", explode_outer(when(is_hot_key, lit(list(populations)))))
        .drop("is_crowded")
        .repartitionByRange(num_partitions, asc_nulls_last("sample"), "only", "source")
    )
    return (
        wide_frequencies(repartitioned, ["only"], populations)
        .where(target_population.isNull() | (target_population == col("population")))
        .drop("only")
        .sortWithinPartitions(asc_nulls_last("sample"), "population")
    )


def first_frequencies(frequencies: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in order with their ``position``, avoiding a full sort."""
    order = [
        asc_nulls_last(name)
        for name in ("sample", "population", "total_count", "count")
    ]
    position = row_number().over(Window.orderBy(order))
    return (
        frequencies.orderBy(order).limit(limit).select(position.alias("position"), "*")
    )


def sample_metadata(sheet: DataFrame, metadata: Sequence[str] = METADATA) -> DataFrame:
    """Return the distinct ``metadata`` versions for each non-null sample id."""
    return sheet.dropna(subset="sample").select("sample", *metadata).distinct()


def frequencies_with_metadata(
    sheet: DataFrame, metadata: Sequence[str] = METADATA
) -> DataFrame:
    """Join each frequency row to every version of its sample's metadata.

    Most samples have one version, already on the row, so only conflicting versions are joined.
    These are usually few enough to broadcast, which avoids shuffling a sample's rows to one task.
    """
    df = sheet.dropna(subset="sample")
    row_metadata = struct(*metadata)
    samples = df.groupBy("sample").agg(
        (F.min(row_metadata) != F.max(row_metadata)).alias("varies")
    )
    conflicting = df.join(
        prepare_lookup(samples.where("varies").select("sample")), "sample", "left_semi"
    )
    versions = prepare_lookup(
        sample_metadata(conflicting, metadata).select(
            "sample", row_metadata.alias("version")
        )
    )
    enriched = (
        df.join(versions, "sample", "left")
        .withColumn("version", coalesce("version", row_metadata))
        .select("sample", *POPULATIONS, "version.*")
    )
    return wide_frequencies(enriched, carry=metadata)


def as_percentages(
    wide_df: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Replace the count columns with their percentages of the row's total."""
    percentages = {name: percentage(name, "total_count") for name in populations}
    return with_total(wide_df, populations).withColumns(percentages).drop("total_count")


def cohort_percentages(
    sheet: DataFrame,
    cohort: Cohort,
    saved: SavedFrequencies | None = None,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Return the cohort's non-conflicting sheet rows, with population counts as percentages.

    Percentages come from the ``saved`` frequency table if given, otherwise from the sheet's counts,
    which avoids a join. The job fails if the table is missing a cohort sample or has conflicting
    values for one, since that means it was built from a different sheet.
    """
    if isinstance(saved, JoinedFrequencies):
        return saved.within(cohort)
    samples = consistent_samples(sheet, cohort)
    if saved is None:
        return as_percentages(samples, populations)
    samples = materialize(samples.drop(*populations))
    wide_df = to_wide(
        filter_by_keys(saved, samples, "sample"), "sample", "percentage", populations
    )
    missing_error = raise_error(
        concat(lit("the saved frequency table lacks sample "), "sample")
    )
    validated_columns = {
        name: when(col("is_saved"), col(name)).otherwise(missing_error)
        for name in populations
    }
    joined = samples.join(wide_df.withColumn("is_saved", lit(True)), "sample", "left")
    return materialize(joined.withColumns(validated_columns).drop("is_saved"))


def cohort_values(sheet: DataFrame, cohort: Cohort, *carry: str) -> DataFrame:
    """Unpivot the cohort to the ``carry`` columns, ``population`` and a nullable ``percentage``."""
    return to_long(cohort_percentages(sheet, cohort), carry, "percentage")


def materialize_cohort_values(
    sheet: DataFrame,
    cohort: Cohort,
    *carry: str,
    saved: SavedFrequencies | None = None,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Return :func:`cohort_values` with the cohort materialized once, for multi-pass steps."""
    wide_df = cohort_percentages(sheet, cohort, saved, populations).select(
        *carry, *populations
    )
    return to_long(
        materialize(wide_df) if saved is None else wide_df,
        carry,
        "percentage",
        populations,
    )


def stored_cohort_values(store: Store, cohort: Cohort, *carry: str) -> DataFrame:
    """Return ``sample``, ``carry``, ``population`` and non-null ``percentage`` of the full panel."""
    members = (
        join_samples_with_subjects(store)
        .where(cohort.predicate())
        .select("sample_id", *carry)
    )
    frequencies = long_frequencies(store.cell_counts.join(members, "sample_id"), carry)
    return frequencies.dropna(subset="percentage").drop("count", "total_count")
