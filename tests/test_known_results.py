"""Tests that reproduce a trial report's derived statistics from other values in the same report."""

import pytest
from pyspark.sql.functions import col

from cellcohort.operators.inference import with_q_values
from cellcohort.operators.summaries import effect_size_columns
from cellcohort.workspace import create_parameter_table

# Each test's p-values for the five populations, with their Benjamini-Hochberg q-values.
EXPECTED_FDR_ADJUSTMENTS = [
    ("mann_whitney", 0.055702309738266224, 0.13925577434566555),
    ("mann_whitney", 0.013344218813937617, 0.06672109406968808),
    ("mann_whitney", 0.6390858847346418, 0.6390858847346418),
    ("mann_whitney", 0.16315013268752876, 0.20393766585941095),
    ("mann_whitney", 0.12105079820428571, 0.2017513303404762),
    ("welch", 0.1712126168905498, 0.32108115380440116),
    ("welch", 0.00501266596905098, 0.025063329845254896),
    ("welch", 0.7684679826701553, 0.7684679826701553),
    ("welch", 0.4658442984158955, 0.5823053730198693),
    ("welch", 0.1926486922826407, 0.32108115380440116),
]

# Non-responder and responder mean percentages, with the percentage-point difference and percent change.
EXPECTED_EFFECT_SIZES = [
    (9.996319710875161, 9.797552613770158, -0.199, -1.99),
    (29.90226177625406, 30.53780834185009, 0.636, 2.13),
    (24.943924357525862, 24.88193159509671, -0.062, -0.25),
    (20.084327940698326, 19.941763178422633, -0.143, -0.71),
    (15.07316621464659, 14.840944270860408, -0.232, -1.54),
]


def test_q_values_match_reported_values(spark):
    p_values_df = create_parameter_table(
        spark, EXPECTED_FDR_ADJUSTMENTS, "test string, p_value double, known double"
    )
    for row in with_q_values(p_values_df, ["test"]).collect():
        assert row.q_value == pytest.approx(row.known, abs=1e-12)


def test_effect_sizes_match_reported_values(spark):
    means_df = create_parameter_table(
        spark,
        EXPECTED_EFFECT_SIZES,
        "no double, yes double, points double, percent double",
    )
    for row in means_df.select(
        "*", *effect_size_columns(col("yes"), col("no"))
    ).collect():
        assert (row.absolute_diff, row.percent_change) == (row.points, row.percent)
