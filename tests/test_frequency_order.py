"""Tests for sorting the frequency table. All samples are synthetic."""

from pyspark.sql.functions import pmod, spark_partition_id, when, xxhash64

from cellcohort.operators import balance
from cellcohort.operators.frequencies import sort_frequencies, wide_frequencies
from tests.numbered import generate_sample_sheet
from tests.support import group_rows, records, tuples


def test_sorts_skewed_and_duplicate_samples_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(balance, "CROWD_ROWS", 50)
    hash_bucket = pmod(xxhash64("sample"), 600)
    sample_id = when(hash_bucket < 200, "crowd").when(
        hash_bucket < 400, hash_bucket.cast("string")
    )
    sheet = generate_sample_sheet(spark, 3000).withColumn("sample", sample_id)
    rows = records(sort_frequencies(sheet).withColumn("task", spark_partition_id()))
    sort_keys = [
        (row["sample"] is None, row["sample"] or "", row["population"]) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert max(map(len, group_rows(rows, "task").values())) < 4000
    assert tuples(sort_frequencies(sheet)) == tuples(wide_frequencies(sheet))
