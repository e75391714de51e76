"""Safe division and rounding helpers for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, try_divide


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null on division by zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return coalesce(safe_divide(numerator, denominator), lit(0.0))


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, scaling first to keep rounding ties exact."""
    return safe_divide(value * 100.0, total)


def round_half_even(number: Column, digits: int = 2) -> Column:
    """Cast to double and round half to even (banker's rounding) to avoid upward bias."""
    return bround(number.cast("double"), digits)
