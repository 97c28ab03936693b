"""Text formatting for reports and the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    initcap,
    length,
    lower,
    substr,
    substring,
    when,
)


def capitalize(text: Column) -> Column:
    """Title-case the first character and lowercase the rest, without trimming."""
    first = substring(text, 1, 1)
    # Lowercase the whole string at once, because a final sigma depends on the preceding letter.
    rest = substr(lower(text), length(lower(first)) + 1)
    return concat(initcap(first), rest)


def amount_text(value: Column) -> Column:
    """Format a double like ``5,204.50``, rounding its exact value; return ``N/A`` for null or 0."""
    # Java prints at most 17 digits of a double, so convert large values to exact decimals first.
    exact = value.try_cast("bigint") + (value % 1).cast("decimal(9, 8)")
    large_text = when(F.abs(value) >= 2**44, format_number(exact, 2))
    return when(value != 0, coalesce(large_text, format_number(value, 2))).otherwise(
        "N/A"
    )


def format_percent(value: Column) -> Column:
    """Format a percentage like ``40.0%``."""
    return format_string("%.1f%%", value)


def verdict(
    p_value: Column, alpha: float, retain_label: str, reject_label: str
) -> Column:
    """Label whether the null hypothesis is rejected at ``alpha``; a null p-value gives null."""
    return when(p_value > alpha, retain_label).when(p_value <= alpha, reject_label)
