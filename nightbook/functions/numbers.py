"""Numeric column helpers with the null handling and rounding rules that reports rely on."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, rint, try_divide, when


def decimal_lit(number: float) -> Column:
    """Return a decimal literal, so that 0.1 is exact rather than the nearest double."""
    return lit(Decimal(str(number)))


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def snap_to_zero(value: Column, tolerance: float = 1e-12) -> Column:
    """Replace near-zero floating-point error, such as ``sin(pi)``, with an exact zero."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def round_half_even(value: Column, tolerance: float = 0.0) -> Column:
    """Round half to even, treating values within ``tolerance`` of a midpoint as ties."""
    if tolerance:
        midpoint = floor(value) + 0.5
        value = when(F.abs(value - midpoint) <= tolerance, midpoint).otherwise(value)
    return rint(value).cast("long")


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places, half to even."""
    return rint(value * 100) / 100


def minmax_scale(value: Column, minimum: Column, maximum: Column) -> Column:
    """Scale ``minimum`` to 0 and ``maximum`` to 1, without clipping. A zero range is treated as 1."""
    value_range = when(maximum == minimum, 1.0).otherwise(maximum - minimum)
    return snap_to_zero((value - minimum) / value_range)


def minmax_inverse(scaled: Column, minimum: Column, maximum: Column) -> Column:
    """Convert a min-max scaled value back to its original scale."""
    return scaled * (maximum - minimum) + minimum
