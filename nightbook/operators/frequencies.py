"""Single-pass value counts for multiple columns, and summaries derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from nightbook.functions.numbers import sum_or_zero
from nightbook.operators.columns import quoted, select_columns_by_type
from nightbook.operators.ordering import parse_sort_order
from nightbook.schemas import TEXT_COLUMNS

# Maximum number of categorical columns for which the most frequent values are reported.
MAX_CATEGORY_COLUMNS = 12


def get_category_columns(raw: DataFrame) -> list[str]:
    """Return the id columns of raw reservations, followed by the text columns."""
    return [*select_columns_by_type(raw, suffix="_id").columns, *TEXT_COLUMNS]


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count each column's values, returning ``keys, column_name, text, number, frequency``.

    ``text`` is the value cast to string; ``number`` is the value itself if the column is numeric.
    Missing values, including NaN, are counted as null. Without ``keys``, every column also gets a
    null placeholder row with frequency 0, so that it still appears in summaries of an empty table.
    """
    dtypes = [df.schema[name].dataType for name in columns]
    # Unpivot into one column per data type, to group on native values and cast only distinct ones.
    value_cols = {
        dtype: f"slot_{index}" for index, dtype in enumerate(dict.fromkeys(dtypes))
    }
    stack_args = []
    for index, (name, dtype) in enumerate(zip(columns, dtypes)):
        is_float = isinstance(dtype, (FloatType, DoubleType))
        value = f"nanvl({quoted(name)}, NULL)" if is_float else quoted(name)
        stack_args += [
            str(index),
            *(value if dtype == col_type else "NULL" for col_type in value_cols),
        ]
    stack_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (place, {', '.join(value_cols.values())})"
    numeric_cols = [
        col for dtype, col in value_cols.items() if isinstance(dtype, NumericType)
    ]
    counts = (
        df.selectExpr(*keys, stack_expr)
        .groupBy(*keys, "place", *value_cols.values())
        .count()
        .select(
            *keys,
            lit(list(columns))[F.col("place")].alias("column_name"),
            coalesce(*[F.col(col).cast("string") for col in value_cols.values()]).alias(
                "text"
            ),
            coalesce(*numeric_cols, lit(None).cast("long")).alias("number"),
            F.col("count").alias("frequency"),
        )
    )
    if keys:
        return counts
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("frequency")
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)


def non_null_frequency() -> Column:
    """Return ``frequency`` for rows that count a non-null value, and null otherwise."""
    return when(F.col("text").isNotNull(), F.col("frequency"))


def describe_categorical(counts: DataFrame) -> DataFrame:
    """Return the non-null count, distinct count and mode for each column of ``value_counts``."""
    frequency = non_null_frequency()
    sort_key = struct((-frequency).alias("rarity"), "text")
    return counts.groupBy("column_name").agg(
        sum_or_zero(frequency).alias("value_count"),
        count("text").alias("distinct_count"),
        F.min(when(frequency.isNotNull(), sort_key))["text"].alias("top_value"),
        F.max(frequency).alias("top_count"),
    )


def top_values(
    counts: DataFrame, k: int = 20, by: Sequence[str] = ("-frequency", "text")
) -> DataFrame:
    """Return the top ``k`` values for each column of ``value_counts``, by default by frequency.

    Null counts as a value. Spark keeps only each task's top ``k`` before the shuffle.
    """
    rank_window = Window.partitionBy("column_name").orderBy(parse_sort_order(by))
    ranked = counts.filter("frequency > 0").select(
        "column_name",
        row_number().over(rank_window).alias("rank"),
        F.col("text").alias("value"),
        F.col("frequency").alias("row_count"),
    )
    return ranked.filter(F.col("rank") <= k)
