"""Data quality checks. Each scans its table once, regardless of how many columns it covers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    lit,
    map_from_arrays,
    posexplode,
)

from nightbook.functions.dates import parse_date_text
from nightbook.functions.numbers import sum_or_zero
from nightbook.operators.columns import quoted
from nightbook.operators.frequencies import value_counts
from nightbook.operators.ordering import add_running_total, sort_rows, top_k
from nightbook.schemas import BOOKING_DATE_COLUMNS, DATE_COLUMNS
from nightbook.sources.scratch import checkpoint

_COMPLETENESS_AGGS = {"row_count": "count(*)", "non_null_count": "count({})"}
_RANGE_AGGS = {"value_count": "count({})", "earliest": "min({})", "latest": "max({})"}
_VIOLATION_AGGS = {"row_count": "count_if({})"}


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Apply the same SQL aggregates to each column; ``{}`` is the placeholder for the column.

    Returns one row per column with ``column_name``, its 1-based ``position`` and the aggregates.
    """
    return _unpivot_aggregates(
        df.selectExpr(_build_aggregates_sql(columns, aggregates)), columns
    )


def _build_aggregates_sql(columns: Iterable[str], aggregates: Mapping[str, str]) -> str:
    """Build the SQL expression for an array with one struct of aggregates per column."""

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{sql.replace('{}', quoted(column))} AS {alias}"
            for alias, sql in aggregates.items()
        )
        return f"struct({', '.join(fields)})"

    return f"array({', '.join(map(build_struct_sql, columns))}) AS figures"


def _unpivot_aggregates(
    wide_df: DataFrame, columns: Iterable[str], array_column: str = "figures"
) -> DataFrame:
    return wide_df.select(posexplode(array_column).alias("place", "figure")).select(
        lit(list(columns))[col("place")].alias("column_name"),
        (col("place") + 1).alias("position"),
        "figure.*",
    )


def _format_schema_summary(completeness_counts: DataFrame, df: DataFrame) -> DataFrame:
    data_types = lit([data_type for _, data_type in df.dtypes])
    return completeness_counts.select(
        "column_name",
        "position",
        element_at(data_types, col("position")).alias("data_type"),
        "row_count",
        "non_null_count",
        (col("row_count") - col("non_null_count")).alias("null_count"),
    )


def _format_rule_violations(violation_counts: DataFrame) -> DataFrame:
    return violation_counts.select(col("column_name").alias("rule"), "row_count")


def schema_summary(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, non-null and null counts."""
    return _format_schema_summary(
        aggregate_per_column(df, df.columns, **_COMPLETENESS_AGGS), df
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return schema_summary(df).select("column_name", "null_count")


def completeness(df: DataFrame) -> DataFrame:
    """Count the rows, the columns without nulls and the total columns."""
    return schema_summary(df).agg(
        F.max("row_count").alias("row_count"),
        count_if(col("null_count") == 0).cast("int").alias("complete_columns"),
        F.count("*").cast("int").alias("total_columns"),
    )


def date_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count, minimum and maximum of each timestamp column."""
    return aggregate_per_column(df, columns, **_RANGE_AGGS).drop("position")


def negative_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the negative values per column, omitting columns that have none."""
    counts = aggregate_per_column(df, columns, negative_count="count_if({} < 0)")
    return counts.filter("negative_count > 0").drop("position")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Count the total, distinct and duplicate rows, comparing all columns.

    Rows are compared by a SHA-256 digest, so 32 bytes per row are shuffled instead of the table.
    Values are length-prefixed to disambiguate nulls, empty strings and column boundaries.
    """
    string_exprs = [f"string({quoted(name)})" for name in df.columns]
    concat_args = ", ".join(
        f"nvl(string(octet_length({expr})), '-'), {expr}" for expr in string_exprs
    )
    digest_counts = df.groupBy(
        F.expr(f"unhex(sha2(concat_ws(':', {concat_args}), 256)) AS digest")
    ).count()
    row_count = sum_or_zero("count")
    distinct_count = F.count("*")
    return digest_counts.agg(
        row_count.alias("row_count"),
        distinct_count.alias("distinct_rows"),
        (row_count - distinct_count).alias("duplicate_rows"),
    )


class ColumnPairCounts:
    """Row counts per distinct value pair of two columns, and checks derived from them."""

    def __init__(self, df: DataFrame, key: str, value: str):
        self._pair = [key, value]
        self._counts = df.groupBy(key, value).agg(F.count("*").alias("row_count"))

    def stored(self) -> Self:
        """Checkpoint the counts so that multiple checks can reuse them."""
        self._counts = checkpoint(self._counts)
        return self

    def distinct_mapping(self) -> DataFrame:
        """Return all distinct pairs, including those with nulls, numbered in sort order."""
        numbered = add_running_total(
            self._counts.select(self._pair), lit(1), self._pair
        )
        return numbered.select(
            (col("before") + 1).cast("int").alias("position"), *self._pair
        )

    def dependency_violations(self, count_name: str = "value_count") -> DataFrame:
        """Return the keys that map to more than one value, with the row count of each pair."""
        pairs, key = self._counts.dropna(), self._pair[0]
        values_per_key = pairs.groupBy(key).agg(F.count("*").alias(count_name))
        return pairs.join(values_per_key.filter(col(count_name) > 1), key)

    def top_pairs(self, k: int = 10) -> DataFrame:
        """Return the ``k`` most frequent pairs, excluding those with nulls."""
        return top_k(self._counts.dropna(), ["-row_count", *self._pair], k)


def booking_rules() -> dict[str, Column]:
    """Return the violation condition of each consistency rule for raw reservations, by name."""
    arrival = parse_date_text(col("arrival"))
    departure = parse_date_text(col("departure"))
    return {
        "guests_exceeded": F.expr(
            "adults + children > guests OR alt_adults + alt_children > alt_guests"
        ),
        "arrival_not_before_departure": arrival >= departure,
    }


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows where each rule's condition is true. A null result is not a violation."""
    return _format_rule_violations(
        aggregate_per_column(
            df.withColumns(dict(rules)), list(rules), **_VIOLATION_AGGS
        )
    )


def structure_checks(raw: DataFrame) -> dict[str, DataFrame]:
    """Run ``schema_summary``, ``date_ranges`` and ``rule_violations`` in one reservations scan."""
    rules = booking_rules()
    parsed_dates = {
        f"parsed_{name}": parse_date_text(col(name)) for name in DATE_COLUMNS
    }
    wide_df = raw.withColumns(rules | parsed_dates).selectExpr(
        _build_aggregates_sql(raw.columns, _COMPLETENESS_AGGS),
        _build_aggregates_sql(parsed_dates, _RANGE_AGGS),
        _build_aggregates_sql(rules, _VIOLATION_AGGS),
    )
    wide_df = checkpoint(wide_df.toDF("presence", "ranges", "breaches"))
    return {
        "schema_summary": _format_schema_summary(
            _unpivot_aggregates(wide_df, raw.columns, "presence"), raw
        ),
        "date_ranges": _unpivot_aggregates(wide_df, DATE_COLUMNS, "ranges").drop(
            "position"
        ),
        "rule_violations": _format_rule_violations(
            _unpivot_aggregates(wide_df, rules, "breaches")
        ),
    }


def unreadable_dates(
    df: DataFrame, columns: Sequence[str] = BOOKING_DATE_COLUMNS
) -> DataFrame:
    """Return each unparseable string in the date columns, exactly as stored, with its row count."""
    raw_value = col("bad_text")
    return (
        df.unpivot([], list(columns), "column_name", "bad_text")
        .filter(raw_value.isNotNull() & parse_date_text(raw_value).isNull())
        .groupBy("column_name", "bad_text")
        .agg(F.count("*").alias("row_count"))
    )


def validate_dates(
    df: DataFrame, columns: Sequence[str] = BOOKING_DATE_COLUMNS
) -> DataFrame:
    """Return ``df``, or eagerly raise ``ValueError`` listing the most common unparseable dates."""
    invalid_dates = sort_rows(
        unreadable_dates(df, columns), ["-row_count", "column_name", "bad_text"]
    )
    if most_common := invalid_dates.take(5):
        examples = "; ".join(
            f"{column} {text!r} in {count} rows" for column, text, count in most_common
        )
        raise ValueError(f"Unreadable date text: {examples}")
    return df


def orphan_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign keys in ``facts`` that match zero or multiple rows of their dimension.

    Each dimension's first column is its key and must share its name with the foreign key column.
    """
    key_columns = {name: dimension.columns[0] for name, dimension in dimensions.items()}
    dimension_by_key = map_from_arrays(
        lit(list(key_columns.values())), lit(list(key_columns))
    )
    fact_keys = value_counts(facts, list(key_columns.values())).select(
        dimension_by_key[col("column_name")].alias("dimension"),
        col("number").alias("key_id"),
        col("frequency").alias("row_count"),
    )
    dimension_keys = [
        dimensions[name].select(lit(name).alias("dimension"), col(key).alias("key_id"))
        for name, key in key_columns.items()
    ]
    return (
        fact_keys.unionByName(
            reduce(DataFrame.union, dimension_keys), allowMissingColumns=True
        )
        .groupBy("dimension", "key_id")
        .agg(
            count_if(col("row_count").isNull()).alias("match_count"),
            F.sum("row_count").alias("row_count"),
        )
        .filter("key_id IS NOT NULL AND row_count > 0 AND match_count != 1")
    )


def row_counts(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Count the rows of each table, with the table name in the column named by ``label``."""
    counts = [
        table.agg(lit(name).alias(label), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)
