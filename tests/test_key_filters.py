"""Tests for joins that avoid shuffling unmatched rows. All IDs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from cellcohort import workspace
from cellcohort.operators.cohorts import ALL_SAMPLES, TRIAL
from cellcohort.operators.frequencies import (
    JoinedFrequencies,
    cohort_percentages,
    wide_frequencies,
)
from cellcohort.sources.tables import read_sheet
from cellcohort.workspace import KeyBloomFilter, SparseLookup, filter_by_keys
from tests.support import get_executed_plan, settings, measure_shuffle_bytes, tuples


def test_avoids_full_shuffle_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 4000)
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plain_join_bytes = measure_shuffle_bytes(
            spark, df.join(keys_df, "id", "semi").count
        )
        assert (
            measure_shuffle_bytes(
                spark, lambda: filter_by_keys(df, keys_df, "id").count()
            )
            < plain_join_bytes / 5
        )


def test_filtered_join_matches_plain_join_with_null_and_duplicate_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 100)
    join_key = nullif(col("id") % 1500, lit(0)).alias("key")
    df = spark.range(3000).select(join_key, "id")
    lookup_df = spark.range(0, 3000, 5).select(join_key)
    lookup_df = lookup_df.withColumn("double", 2 * col("key"))
    lookup = SparseLookup(lookup_df, "key")
    for how in ("left", "semi", "anti"):
        assert tuples(lookup.join(df, how)) == tuples(df.join(lookup_df, "key", how))


def test_bloom_filter_has_no_false_negatives_on_key_type_mismatch(spark):
    int_keys_df = spark.range(50).select(col("id").cast("int"))
    candidates_df, excluded_df = KeyBloomFilter(spark.range(50), "id").split(
        int_keys_df
    )
    assert (candidates_df.count(), excluded_df.count()) == (50, 0)


def test_bloom_filter_mark_is_consistent_with_split(spark):
    df = spark.range(300).select(nullif(col("id") % 150, lit(0)).alias("key"))
    bloom_filter = KeyBloomFilter(df.where("key IS NULL OR key < 20"), "key")
    for probe_df in (df, df.select(col("key").cast("int"))):
        marked_df = bloom_filter.mark(probe_df, "passed")
        splits = [
            marked_df.where(predicate).drop("passed")
            for predicate in ("passed", "NOT passed")
        ]
        assert [*map(tuples, splits)] == [*map(tuples, bloom_filter.split(probe_df))]


def test_subcohort_analyses_reuse_joined_frequencies(spark, built_studies):
    sheet = read_sheet(spark, built_studies["awkward"])
    treated_df = cohort_percentages(sheet, TRIAL.treated, wide_frequencies(sheet))
    joined_frequencies = JoinedFrequencies(TRIAL.treated, treated_df)
    compared_df = cohort_percentages(sheet, TRIAL.compared, joined_frequencies)
    expected_df = cohort_percentages(sheet, TRIAL.compared).select(compared_df.columns)
    assert tuples(compared_df) == tuples(expected_df) != []
    assert "Exchange" not in get_executed_plan(compared_df)
    with pytest.raises(ValueError, match="does not lie within"):
        cohort_percentages(sheet, ALL_SAMPLES, joined_frequencies)
