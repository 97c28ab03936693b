"""Tests for label counts over more scores than one partition should hold. All scores are synthetic."""

from pyspark.sql.functions import col, spark_partition_id, when

from cellcohort.operators import balance
from cellcohort.operators.metrics import count_labels_by_score
from tests.support import tuples


def test_count_labels_by_score_limits_partition_size(spark, monkeypatch):
    row_id = col("id")
    score = when(row_id % 2 == 0, 0.5).when(row_id % 101 != 0, (row_id % 15_000) / 7)
    score = when(row_id == 3, -0.0).when(row_id == 9, 0.0).otherwise(score)
    df = spark.range(20_000).select(
        "id", (row_id % 3).alias("group"), score.alias("score")
    )
    expected = tuples(count_labels_by_score(df, ["group"], "score", row_id % 7 < 3))
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 800)
    monkeypatch.setattr(balance, "CROWD_ROWS", 500)
    counts_df = count_labels_by_score(df, ["group"], "score", row_id % 7 < 3)
    assert tuples(counts_df) == expected
    assert (
        max(size for _, size in tuples(counts_df.groupBy(spark_partition_id()).count()))
        < 800
    )
