"""Data quality checks for a sheet: cohort attrition, label variants and replicate agreement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    create_map,
    desc,
    explode,
    first,
    lit,
    sqrt,
    struct,
    trim,
    var_samp,
    when,
)

from cellcohort.functions.numbers import percentage, row_total
from cellcohort.operators.cohorts import ALL_SAMPLES, Cohort
from cellcohort.operators.frequencies import cohort_percentages
from cellcohort.operators.integrity import (
    SAMPLE_KEY,
    flag_key_violations,
    split_candidate_duplicates,
)
from cellcohort.operators.reshape import to_long
from cellcohort.schemas import POPULATIONS, SAMPLE_ATTRIBUTES
from cellcohort.workspace import materialize

CATEGORICAL_COLUMNS = (
    "project",
    "condition",
    "sex",
    "treatment",
    "response",
    "sample_type",
)


def cohort_attrition(sheet: DataFrame, cohort: Cohort) -> DataFrame:
    """Count ``sheet_rows`` per project and ``outcome`` of filtering to complete cohort samples.

    The outcome is ``kept`` or the first rule that the row fails, so every row counts exactly once.
    """
    candidates, unique = split_candidate_duplicates(sheet)
    versions = materialize(
        candidates.groupBy(sheet.columns).agg(count("*").alias("copies"))
    )
    deduplicated = versions.unionByName(unique.withColumn("copies", lit(1)))
    rules = cohort.rules() | {
        "null_count": ALL_SAMPLES.with_known(*POPULATIONS).predicate(),
        "zero_total": row_total(POPULATIONS) != 0,
    }
    failures = [when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
    outcome = coalesce("reason", *failures, lit("kept"))
    outcome_counts = create_map(outcome, lit(1), lit("repeated_row"), col("copies") - 1)
    return (
        flag_key_violations(deduplicated, SAMPLE_KEY, {"sample": versions})
        .select("project", explode(outcome_counts).alias("outcome", "copies"))
        .where(col("copies") > 0)
        .groupBy("project", "outcome")
        .agg(F.sum("copies").alias("sheet_rows"))
    )


def label_variants(
    sheet: DataFrame, fields: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Find values that differ from a more frequent one only in case, accents or surrounding spaces.

    Cohorts match text exactly, so a filter on ``usual_value`` silently drops these ``sheet_rows``.
    """
    variant_window = Window.partitionBy(
        "field", collate(trim("value"), "UNICODE_CI_AI")
    )
    most_frequent = first("value").over(
        variant_window.orderBy(desc("sheet_rows"), "value")
    )
    return (
        sheet.unpivot([], list(fields), "field", "value")
        .dropna()
        .groupBy("field", "value")
        .agg(count("*").alias("sheet_rows"))
        .withColumn("usual_value", most_frequent)
        .where(col("value") != col("usual_value"))
    )


def replicate_agreement(sheet: DataFrame) -> DataFrame:
    """Measure variation between replicate samples per project and population.

    Replicates share a subject, sample type and time. ``repeat_std`` is the pooled within-visit
    standard deviation in percentage points, and ``repeat_cv`` expresses it as a percentage of the
    ``mean``. A within-subject change below about three times this variation may be noise.
    """
    visit_keys = ["project", *SAMPLE_ATTRIBUTES]
    moments = [
        struct(
            count(name).alias("n"),
            F.sum(name).alias("total"),
            var_samp(name).alias("variance"),
        ).alias(name)
        for name in POPULATIONS
    ]
    visits = (
        cohort_percentages(sheet, ALL_SAMPLES.with_known(*visit_keys))
        .groupBy(visit_keys)
        .agg(*moments)
    )
    n = col("n")
    return (
        to_long(visits, ["project"], "moments")
        .select("project", "population", "moments.*")
        .where(n > 1)
        .groupBy("project", "population")
        .agg(
            count("*").alias("visits"),
            F.sum(n).alias("samples"),
            (F.sum("total") / F.sum(n)).alias("mean"),
            sqrt(F.sum((n - 1) * col("variance")) / F.sum(n - 1)).alias("repeat_std"),
        )
        .withColumn("repeat_cv", percentage("repeat_std", "mean"))
    )
