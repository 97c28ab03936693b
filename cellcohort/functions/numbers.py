"""Arithmetic on columns. An undefined result is null, never NaN, infinity or an error."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_add, try_divide, when


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def row_total(columns: Iterable[str]) -> Column:
    """Sum ``columns`` row-wise, treating nulls as 0. Return null on 64-bit overflow."""
    return reduce(try_add, (coalesce(column, lit(0)) for column in columns))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``.

    Dividing before scaling ensures that equal ratios give identical floating-point results.
    """
    return try_divide(part, whole) * 100


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, matching NumPy.

    Spark's ``bround`` rounds the decimal string instead, which turns 1.015 into 1.02, not 1.01.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def evaluate_polynomial(x: Column, coefficients: Sequence[float | Column]) -> Column:
    """Evaluate a polynomial by Horner's rule, with ``coefficients`` in ascending degree order."""
    *lower, leading = coefficients
    return reduce(lambda acc, coeff: acc * x + coeff, reversed(lower), lit(leading))


def dot_product(columns: Sequence[Column], weights: Sequence[float]) -> Column:
    terms = [
        column * float(weight) for column, weight in zip(columns, weights, strict=True)
    ]
    return sum_columns(terms or [lit(0.0)])


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace ``value`` with 0 when its magnitude is below ``tolerance``."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
