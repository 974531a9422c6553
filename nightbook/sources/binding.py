"""Conform input DataFrames to their declared schemas."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from nightbook.functions.csv_text import field_pattern, is_present, record_pattern


def _cast_from_string(field: StructField) -> Column:
    raw = normalized = col(field.name)
    if isinstance(field.dataType, (IntegralType, DecimalType)):
        # A plain cast would round off extra decimal places and reject integers written as 2.0.
        is_number = raw.rlike(record_pattern([field_pattern(field.dataType)]))
        normalized = when(is_number, regexp_replace(raw, r"\.0\z", ""))
    error_template = (
        f"Column {field.name} must be {field.dataType.simpleString()}, found: %s"
    )
    cast_error = raise_error(format_string(error_template, raw))
    return when(
        is_present(raw), coalesce(normalized.try_cast(field.dataType), cast_error)
    )


def bind_by_name(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types.

    A missing column raises immediately unless it is ``optional``. A string that cannot be cast to
    its column's type fails the job at execution time.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if missing := [
        name
        for name in schema.names
        if name not in source_types and name not in optional
    ]:
        raise ValueError(
            f"The input lacks the required columns {missing}; it has {df.columns}"
        )

    def cast_field(field: StructField) -> Column:
        if source_types.get(field.name) == StringType():
            return _cast_from_string(field)
        return (col(field.name) if field.name in source_types else lit(None)).cast(
            field.dataType
        )

    casts = {
        f.name: cast_field(f) for f in schema if source_types.get(f.name) != f.dataType
    }
    typed = df.withColumns(casts) if casts else df
    return typed if typed.columns == schema.names else typed.select(schema.names)


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``bind_by_name``, but match columns by position."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"The input has {len(df.columns)} columns, expected {schema.names}"
        )
    return bind_by_name(df.toDF(*schema.names), schema)
