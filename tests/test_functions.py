import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cellcohort.functions import numbers, text


def evaluate_column_function(spark, function, *columns: list) -> list:
    table = pa.table({f"c{index}": values for index, values in enumerate(columns)})
    result = function(*map(col, table.column_names))
    return [row[0] for row in spark.createDataFrame(table).select(result).collect()]


def test_round_half_even_scales_before_rounding(spark):
    values = [0.125, 0.545, 1.005, 1.015, -2.675]
    rounded = evaluate_column_function(
        spark, lambda value: numbers.round_half_even(value, 2), values
    )
    assert rounded == np.round(values, 2).tolist() == [0.12, 0.55, 1.0, 1.01, -2.68]


def test_percentage_is_null_for_zero_total_or_null_count(spark):
    percentages = evaluate_column_function(
        spark, numbers.percentage, [1, 0, None, -1], [4, 0, 4, 2]
    )
    assert percentages == [25, None, None, -50]


def test_capitalize_follows_unicode_rules(spark):
    words = [
        "NSCLC",
        "renal Cell",
        " lead",
        "",
        "éPENDYMOME",
        "ßeta",
        "ǆem",
        "ﬁN",
        "İZMİR",
    ]
    words += ["ΑΣ", "𐐨𐐀", "ŉX", "ᾳA", "1ST", "'tis", "ijssel"]
    assert evaluate_column_function(spark, text.capitalize, words) == [
        word.capitalize() for word in words
    ]


def test_amount_text_rounds_exact_double_value(spark):
    amounts = [
        5204.5,
        0.125,
        0.375,
        1.005,
        2.675,
        0.005,
        0.015,
        -0.001,
        -1234567.891,
        2.0**60,
    ]
    assert evaluate_column_function(spark, text.amount_text, amounts) == [
        f"{value:,.2f}" for value in amounts
    ]
    assert evaluate_column_function(spark, text.amount_text, [0.0, None]) == [
        "N/A",
        "N/A",
    ]


def test_row_total_is_null_on_int64_overflow(spark):
    totals = evaluate_column_function(
        spark, lambda *counts: numbers.row_total(counts), [2**63 - 1] * 2, [1, None]
    )
    assert totals == [None, 2**63 - 1]
