"""Tests for joining full cell count tables to samples. All samples are synthetic."""

import pytest
from pyspark.sql import functions as F

from cellcohort.operators.reshape import (
    count_rows,
    join_counts_with_samples,
    sample_rows,
)
from cellcohort.schemas import CELL_COUNTS, SAMPLES
from tests.numbered import generate_sample_sheet
from tests.support import create_df, settings, measure_shuffle_bytes, tuples


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_plain_join_with_unsorted_null_and_duplicate_keys(spark, how):
    sample_ids = ["a", "a", None, None, "b", "a", "orphan", "b", "b", "b"]
    rows = [
        (sample_id, f"p{i % 2}", i % 3 or None)
        for i, sample_id in enumerate(sample_ids)
    ] * 2
    counts = create_df(spark, CELL_COUNTS, rows).coalesce(1)
    samples = create_df(
        spark,
        SAMPLES,
        [(sample_id, "u", None, 0) for sample_id in ("a", "b", "b", None)],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        joined_df = join_counts_with_samples(counts, samples, how)
        assert tuples(joined_df) == tuples(counts.join(samples, "sample_id", how))


def test_packing_counts_by_sample_reduces_shuffle_bytes(spark):
    sheet = generate_sample_sheet(spark, 40_000)
    counts = count_rows(sheet)
    samples = sample_rows(sheet)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        packed_join_bytes, plain_join_bytes = (
            measure_shuffle_bytes(spark, joined_df.select(F.max(F.hash("*"))).collect)
            for joined_df in (
                join_counts_with_samples(counts, samples),
                counts.join(samples, "sample_id"),
            )
        )
    assert packed_join_bytes < 0.75 * plain_join_bytes
