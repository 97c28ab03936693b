"""Tests for the shuffle volume of cohort attrition counts. All samples are synthetic."""

from pyspark.sql.functions import lit

from cellcohort.operators.cohorts import TRIAL
from cellcohort.operators.quality import cohort_attrition
from tests.numbered import generate_sample_sheet
from tests.support import measure_shuffle_bytes, tuples


def test_shuffles_full_rows_only_for_duplicate_samples(spark):
    conflicting_df = generate_sample_sheet(spark, 10).withColumn("b_cell", lit(0))
    sheet = (
        generate_sample_sheet(spark, 60_000)
        .union(generate_sample_sheet(spark, 300))
        .union(conflicting_df)
    )
    expected = [("conflicting_sample", 20), ("kept", 59_990), ("repeated_row", 300)]

    def assert_attrition_counts() -> None:
        assert (
            tuples(cohort_attrition(sheet, TRIAL.compared).drop("project")) == expected
        )

    assert (
        measure_shuffle_bytes(spark, assert_attrition_counts)
        < measure_shuffle_bytes(spark, sheet.distinct().count) / 2
    )
