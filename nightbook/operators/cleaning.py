"""Cleaning of raw reservations. Cleaning steps are row-level and require no shuffle."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    substring_index,
    when,
)

from nightbook.functions.dates import parse_date_text, whole_days_between
from nightbook.operators.columns import (
    with_columns_no_pushdown,
    drop_pii_columns,
    select_columns,
)
from nightbook.schemas import (
    BOOKING_DATE_COLUMNS,
    CLEANING_INPUT_COLUMNS,
    DATE_COLUMNS,
    HOTEL_KEYS,
    AUDIT_DATE_COLUMNS,
)

COMPLETED_STAY_STATUS = 9
FALLBACK_COLUMNS = MappingProxyType(
    {"adults": "alt_adults", "children": "alt_children"}
)


def parse_timestamps(
    df: DataFrame,
    columns: Sequence[str],
    strict: bool = False,
    pattern: str | None = None,
) -> DataFrame:
    """Parse date strings to timestamps. Invalid values become null, or raise if ``strict``."""

    def parse_column(name: str) -> Column:
        text = col(name)
        parsed = parse_date_text(text, pattern)
        if not strict:
            return parsed
        error_message = concat(lit(f"Unreadable date in {name}: "), text)
        return coalesce(parsed, when(text.isNotNull(), raise_error(error_message)))

    return df.withColumns({name: parse_column(name) for name in columns})


def standardize_dates(raw: DataFrame, pattern: str) -> DataFrame:
    """Reformat date strings matching a Spark datetime ``pattern`` as ``YYYY-MM-DD HH:MM:SS``.

    Other values are left unchanged, to be parsed, counted or rejected downstream as usual.
    """

    def reformat(name: str) -> Column:
        formatted = parse_date_text(col(name), pattern).cast("string")
        return coalesce(substring_index(formatted, ".", 1), name)

    return raw.withColumns(
        {name: reformat(name) for name in DATE_COLUMNS if name in raw.columns}
    )


def fill_from_fallback(
    df: DataFrame, fallbacks: Mapping[str, str] = FALLBACK_COLUMNS
) -> DataFrame:
    """Fill nulls in each column from its fallback column. Zeros are not replaced."""
    return df.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def derive_party_size(df: DataFrame) -> DataFrame:
    """Overwrite the manually entered ``guests`` with adults plus children; null if either is null."""
    return df.withColumn("guests", col("adults") + col("children"))


def derive_nights(df: DataFrame) -> DataFrame:
    """Overwrite the manually entered ``nights`` with the whole days from arrival to departure."""
    return df.withColumn("nights", whole_days_between(col("arrival"), col("departure")))


def _is_day_use(status_id: int = COMPLETED_STAY_STATUS) -> Column:
    return (col("nights") == 0) & (col("status_id") == status_id) & (col("guests") > 0)


def promote_day_use(df: DataFrame, status_id: int = COMPLETED_STAY_STATUS) -> DataFrame:
    """Set ``nights`` to 1 for completed zero-night stays that have guests."""
    return df.withColumn(
        "nights", when(_is_day_use(status_id), 1).otherwise(col("nights"))
    )


def drop_zero_nights(df: DataFrame) -> DataFrame:
    """Drop bookings with zero nights."""
    return df.filter(~col("nights").eqNullSafe(0))


def filter_ordered_interval(df: DataFrame) -> DataFrame:
    """Keep bookings where both dates are non-null and arrival is not after departure."""
    return df.filter(col("arrival") <= col("departure"))


def clamp_negative(df: DataFrame, column: str = "amount") -> DataFrame:
    """Clamp negative values to 0, preserving nulls."""
    return df.withColumn(column, when(col(column) < 0, 0).otherwise(col(column)))


def recover_zero_party(df: DataFrame) -> DataFrame:
    """Where ``guests`` is 0, replace it with ``alt_adults`` plus ``alt_children``."""
    fallback_guests = col("alt_adults") + col("alt_children")
    guests = col("guests")
    return df.withColumn("guests", when(guests == 0, fallback_guests).otherwise(guests))


def _parse_booking_dates(raw: DataFrame) -> DataFrame:
    # Parse booked_on in a plain projection so that Spark can prune the column when it is unused.
    stay_dates = {name: parse_date_text(col(name)) for name in ("arrival", "departure")}
    return parse_timestamps(with_columns_no_pushdown(raw, stay_dates), ["booked_on"])


def _parse_and_count_unreadable(raw: DataFrame, observation: Observation) -> DataFrame:
    non_null_flags = {
        f"had_{name}": col(name).isNotNull() for name in BOOKING_DATE_COLUMNS
    }
    parsed = _parse_booking_dates(raw.withColumns(non_null_flags))
    failure_counts = [
        count_if(col(f"had_{n}") & col(n).isNull()).alias(n)
        for n in BOOKING_DATE_COLUMNS
    ]
    return parsed.observe(observation, *failure_counts)


def _filter_valid_stays(parsed: DataFrame) -> DataFrame:
    return (
        parsed.transform(derive_party_size)
        .transform(derive_nights)
        .transform(promote_day_use)
        .transform(drop_zero_nights)
        .transform(filter_ordered_interval)
    )


def clean_bookings(
    raw: DataFrame, parse_failures: Observation | None = None
) -> DataFrame:
    """Return typed, consistent bookings of at least one night. Duplicate rows and ids are kept.

    If given, the ``parse_failures`` observation receives the number of unparseable values per date
    column. The counts are collected during the first action on the result, with no extra scan.
    """
    filled = fill_from_fallback(select_columns(raw, CLEANING_INPUT_COLUMNS))
    if parse_failures is None:
        parsed = _parse_booking_dates(filled)
    else:
        parsed = _parse_and_count_unreadable(filled, parse_failures)
    return select_columns(clamp_negative(_filter_valid_stays(parsed)))


def repair_for_exploration(raw: DataFrame) -> DataFrame:
    """Clean bookings for exploratory analysis, keeping all non-PII columns and the raw amounts.

    Null adults and children are not filled; zero guest counts use the fallback columns instead.
    """
    audit_date_columns = [name for name in AUDIT_DATE_COLUMNS if name in raw.columns]
    return (
        drop_pii_columns(raw)
        .transform(_parse_booking_dates)
        .transform(_filter_valid_stays)
        .transform(recover_zero_party)
        .transform(parse_timestamps, audit_date_columns)
    )


def prepare_exploration_bookings(raw: DataFrame) -> DataFrame:
    """Return all non-PII columns after exploratory cleaning, with negative amounts clamped to 0."""
    return clamp_negative(repair_for_exploration(raw))


def clean_bookings_exploratory(raw: DataFrame) -> DataFrame:
    """Apply ``prepare_exploration_bookings`` and select only the booking columns."""
    return select_columns(
        prepare_exploration_bookings(select_columns(raw, CLEANING_INPUT_COLUMNS))
    )


def cleaning_audit(raw: DataFrame, keys: Sequence[str] = HOTEL_KEYS) -> DataFrame:
    """Count the raw rows that ``clean_bookings`` keeps, promotes or drops, by reason."""
    uses_fallback = lit(False)
    for name, fallback in FALLBACK_COLUMNS.items():
        uses_fallback |= col(name).isNull() & col(fallback).isNotNull()
    outcome = (
        when(col("nights").isNull(), "missing_date")
        .when(col("arrival") > col("departure"), "reversed")
        .when(_is_day_use(), "promoted")
        .when(col("nights") == 0, "zero_nights")
        .otherwise("kept")
    )
    return (
        raw.withColumn("is_filled", uses_fallback)
        .transform(fill_from_fallback)
        .transform(_parse_booking_dates)
        .transform(derive_party_size)
        .transform(derive_nights)
        .groupBy(*keys, outcome.alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("amount") < 0).alias("negative_amounts"),
            count_if("is_filled").alias("filled_rows"),
        )
    )
