"""Data quality checks on the structure and consistency of reservations."""

from pyspark.sql import DataFrame, SparkSession

from nightbook.operators import cleaning, ordering, quality
from nightbook.operators.columns import select_columns
from nightbook.plans import inputs
from nightbook.schemas import (
    BOOKING_DATE_COLUMNS,
    BOOKING_MEASURES,
    CHANNEL_PAIR_COLUMNS,
    DATE_COLUMNS,
    with_alt_columns,
)
from nightbook.sources.tables import read_dimensions


def _load_channel_pair_counts(
    spark: SparkSession, data_dir: str
) -> quality.ColumnPairCounts:
    return quality.ColumnPairCounts(
        inputs.reservations(spark, data_dir), *CHANNEL_PAIR_COLUMNS
    )


def schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type and its non-null and null counts."""
    return quality.schema_summary(inputs.reservations(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per raw column after date parsing, so unparseable dates count as null."""
    parsed_df = cleaning.parse_timestamps(
        inputs.reservations(spark, data_dir), DATE_COLUMNS
    )
    return quality.null_counts(parsed_df)


def preview_rows(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first and last raw reservations, sorted by booking id, hotel, dates and amount."""
    sort_columns = ["booking_id", "property_id", *BOOKING_DATE_COLUMNS, "amount"]
    projected_df = select_columns(inputs.reservations(spark, data_dir), sort_columns)
    return ordering.preview_rows(projected_df, sort_columns, rows)


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest parseable value of each raw date column."""
    parsed_df = cleaning.parse_timestamps(
        inputs.reservations(spark, data_dir), DATE_COLUMNS
    )
    return quality.date_ranges(parsed_df, DATE_COLUMNS)


def validate_date_text(
    spark: SparkSession,
    data_dir: str,
    *,
    date_pattern: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Report unparseable strings in the three booking date columns, or fail on any if ``strict``."""
    raw_df = inputs.reservations(spark, data_dir, date_pattern)
    return quality.unreadable_dates(
        quality.validate_dates(raw_df) if strict else raw_df
    )


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the raw reservations."""
    return quality.duplicate_row_count(inputs.reservations(spark, data_dir))


def channel_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (channel id, channel name) pairs in the raw reservations."""
    return _load_channel_pair_counts(spark, data_dir).distinct_mapping()


def channel_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel ids that map to more than one name, with the row count for each name."""
    return (
        _load_channel_pair_counts(spark, data_dir)
        .stored()
        .dependency_violations("name_count")
    )


def top_channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent (channel id, channel name) pairs."""
    return _load_channel_pair_counts(spark, data_dir).top_pairs()


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows where adults plus children exceed guests, or arrival is not before departure."""
    return quality.rule_violations(
        inputs.reservations(spark, data_dir), quality.booking_rules()
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys that match zero or multiple dimension rows.

    When joined, these keys produce null labels or duplicate bookings.
    """
    dimensions = read_dimensions(spark, data_dir)
    return quality.orphan_keys(inputs.reservations(spark, data_dir), dimensions)


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative values remaining in count and amount columns after stays are repaired."""
    repaired_df = cleaning.repair_for_exploration(inputs.reservations(spark, data_dir))
    return quality.negative_counts(repaired_df, with_alt_columns(*BOOKING_MEASURES))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns with no nulls after exploratory cleaning."""
    return quality.completeness(inputs.load_exploratory_bookings(spark, data_dir))
