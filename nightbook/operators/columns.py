"""Helpers for selecting, renaming and casting columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct
from pyspark.sql.types import DataType

from nightbook.schemas import BOOKING_COLUMNS, PII_COLUMNS


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(
    df: DataFrame, columns: Sequence[str] = BOOKING_COLUMNS
) -> DataFrame:
    """Select ``columns`` in the given order, defaulting to the cleaned booking columns."""
    return df.selectExpr(*map(quoted, columns))


def drop_pii_columns(df: DataFrame, columns: Sequence[str] = PII_COLUMNS) -> DataFrame:
    """Drop the columns that contain personally identifiable guest information."""
    return df.drop(*columns)


def rename_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename all columns by position, or a subset using a mapping from old to new name."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    if len(names) != len(df.columns):
        raise ValueError(f"Expected columns like {list(names)}, found {df.columns}")
    return df.toDF(*names)


def select_columns_by_type(
    df: DataFrame,
    prefix: str = "",
    suffix: str = "",
    data_type: type[DataType] = DataType,
) -> DataFrame:
    """Select the columns of ``data_type`` whose names match ``prefix`` and ``suffix``."""
    names = [field.name for field in df.schema if isinstance(field.dataType, data_type)]
    return select_columns(
        df, [n for n in names if n.startswith(prefix) and n.endswith(suffix)]
    )


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to the given types. Nulls are preserved, even when casting to string."""
    return df.withColumns(
        {name: col(quoted(name)).cast(dtype) for name, dtype in types.items()}
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expressions, so a parser
    would run once per reference. The single-row generator used here is a barrier for filters on
    the new columns, while filters on other columns are still pushed down to the scan.
    """
    packed = struct(*[expr.alias(name) for name, expr in columns.items()])
    exploded = df.withColumn("_computed", explode(array(packed)))
    unpacked = {name: col("_computed")[name] for name in columns}
    return exploded.withColumns(unpacked).drop("_computed")
