"""Clean, enrich and export bookings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightbook.operators import cleaning, quality
from nightbook.operators.filters import BookingFilter
from nightbook.plans import inputs, stages
from nightbook.schemas import BOOKING_MONTH
from nightbook.sources.csv_files import export_csv, scan_csv
from nightbook.sources.workspace import Workspace


def clean_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    date_pattern: str | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Write typed, consistent bookings and log the number of unparseable date strings.

    With ``strict_dates``, an unparseable date fails the job before anything is written.
    """
    raw_df = inputs.reservations(spark, data_dir, date_pattern)
    if strict_dates:
        quality.validate_dates(raw_df)
    return stages.write_cleaned_bookings(Workspace(spark, output_dir), raw_df)


def clean_bookings_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings for exploratory analysis: impute zero guest counts and drop PII."""
    return cleaning.clean_bookings_exploratory(inputs.reservations(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that cleaning keeps, promotes to one night or drops, by hotel and reason."""
    return cleaning.cleaning_audit(inputs.reservations(spark, data_dir))


def enrich_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned bookings enriched with the channel, status and room type dimensions."""
    stored_df = stages.store_enriched(
        Workspace(spark, output_dir), inputs.enriched(spark, data_dir)
    )
    return stored_df.drop(BOOKING_MONTH)


def export_bookings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    date_column: str = "arrival",
    start: date = date(2019, 7, 1),
    end: date = date(2019, 12, 31),
) -> DataFrame:
    """Export the enriched bookings in a date range to CSV and return the export as read back.

    Both ``start`` and ``end`` are interpreted as midnight.
    """
    booking_filter = BookingFilter(start, end, date_column=date_column)
    enriched_df = inputs.enriched(spark, data_dir, required=True)
    export_uri = (Workspace(spark, output_dir).root / "bookings_export").uri
    export_csv(booking_filter.narrow(enriched_df), export_uri)
    return scan_csv(spark, export_uri, enriched_df.schema)
