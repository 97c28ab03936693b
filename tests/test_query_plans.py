"""Test scans, shuffles and broadcasts in the physical query plans."""

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, repeat, when

from cellcohort import workspace
from cellcohort.operators.integrity import flag_key_violations, orphans
from cellcohort.operators.reshape import (
    described_counts,
    rebuild_sheet,
    with_project_id,
)
from cellcohort.queries import (
    cohorts,
    comparisons,
    distributions,
    frequencies,
    prediction,
)
from cellcohort.schemas import (
    CELL_COUNTS,
    COUNT_ENTRIES,
    SAMPLE_SHEET,
    SAMPLES,
    SUBJECTS,
    Table,
)
from cellcohort.sources.store import Store
from cellcohort.streaming.entries import count_daily_entries
from tests.studies import make_count_entry
from tests.support import get_executed_plan, settings

SMALL_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
}


def test_sheet_frequencies_prunes_columns_and_avoids_shuffle(spark, small_study):
    plan = get_executed_plan(frequencies.sheet_frequencies(spark, small_study))
    assert "Exchange" not in plan and "condition" not in plan


def test_feature_matrix_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, small_study
):
    plan = get_executed_plan(prediction.feature_matrix(spark, small_study))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_min" in plan.split("Exchange")[1]


def test_frequency_preview_uses_top_k_without_shuffle(spark, small_study):
    plan = get_executed_plan(frequencies.frequency_preview(spark, small_study))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_baseline_filters_are_pushed_down(spark, small_study):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(cohorts.baseline_cohort_report(spark, small_study))
    for predicate in (
        "condition,melanoma",
        "time_from_treatment_start,0",
        "population,b_cell",
    ):
        assert f"EqualTo({predicate})" in plan


@pytest.mark.parametrize(
    "query",
    [
        cohorts.cohort_members,
        comparisons.marker_threshold_curves,
        distributions.shapiro_wilk,
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(
    spark, small_study, query
):
    plan = get_executed_plan(query(spark, small_study))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )


@pytest.mark.parametrize(
    "query", [prediction.stratified_folds, comparisons.marker_threshold_curves]
)
def test_lost_shuffle_output_is_recomputed_deterministically(spark, small_study, query):
    result_df = query(spark, small_study)
    expected = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    "joined",
    [
        described_counts,
        rebuild_sheet,
        orphans,
        lambda store: with_project_id(store).samples,
    ],
)
def test_hot_subject_key_triggers_skew_join(spark, joined):
    def generate_table(table: Table, **overrides: Column) -> DataFrame:
        columns = dict.fromkeys(table.columns, col("id")) | overrides
        df = spark.range(0, 120_000, numPartitions=8).withColumns(columns)
        return workspace.materialize(df.drop("id").to(table.schema))

    skewed_key = when(col("id") < 60_000, 0).otherwise(col("id"))
    store = Store(
        generate_table(SUBJECTS),
        generate_table(SAMPLES, subject_id=skewed_key),
        generate_table(CELL_COUNTS),
    )
    with settings(spark, SMALL_SKEW_THRESHOLDS):
        assert "skew=true" in get_executed_plan(
            joined(store).select(F.max(F.hash("*")))
        )


def test_metadata_join_does_not_shuffle_skewed_samples(spark, built_studies):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(
            frequencies.frequencies_with_metadata(spark, built_studies["awkward"])
        )
    assert "hashpartitioning" not in plan


def test_large_lookup_uses_skew_join_instead_of_broadcast(spark, monkeypatch):
    skewed_key = when(col("id") < 60_000, 0).otherwise(floor(col("id") / 2))
    df = spark.range(0, 120_000, numPartitions=8).withColumn("subject", skewed_key)
    with settings(spark, SMALL_SKEW_THRESHOLDS):
        assert "BroadcastHashJoin" in get_executed_plan(
            flag_key_violations(df, {"subject": None})
        )
        monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 1000)
        plan = get_executed_plan(flag_key_violations(df, {"subject": None}))
    assert "Broadcast" not in plan and "skew=true" in plan


def test_large_compressible_lookup_is_not_broadcast(spark):
    df = spark.range(20_000, numPartitions=1)
    lookup_df = df.withColumn("condition", repeat(lit("x"), 1000))
    joined_df = df.join(workspace.prepare_lookup(lookup_df), "id").select(
        length("condition")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_executed_plan(joined_df)
