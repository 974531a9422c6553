"""Format numeric columns as display labels.

Values are rounded half to even, based on their double-precision representation.
A null value produces a null label.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, when


def format_measure(value: Column, pattern: str, suffix: str = "") -> Column:
    """Format ``value`` with a decimal pattern such as ``#,##0.00`` and append ``suffix``."""
    formatted = call_function("format_number", value.cast("double"), lit(pattern))
    return concat(formatted, lit(suffix))


def format_compact(value: Column) -> Column:
    """Format millions as ``2.5M``, thousands as ``1.2K`` and smaller values as integers."""
    value = value.cast("double")
    return (
        when(value >= 1e6, format_measure(value / 1e6, "0.0", "M"))
        .when(value >= 1e3, format_measure(value / 1e3, "0.0", "K"))
        .otherwise(format_measure(value, "#,##0"))
    )


def format_currency(value: Column, compact: bool = False) -> Column:
    """Format an amount as ``$12,600.00``, or as ``$12.6K`` if ``compact`` is set."""
    formatted = format_compact(value) if compact else format_measure(value, "#,##0.00")
    return concat(lit("$"), formatted)


def format_percent(percentage: Column) -> Column:
    """Format a percentage, e.g. 12.5 as ``12.5%``."""
    return format_measure(percentage, "0.0", "%")


def format_ratio(ratio: Column) -> Column:
    """Format a ratio above 1 as a decimal such as ``2.35``, otherwise as a percentage."""
    return when(ratio > 1, format_measure(ratio, "0.00")).otherwise(
        format_percent(ratio * 100)
    )
