"""Reports for the dashboard's executive, channel and data pages.

The executive reports accept a ``selection`` filter on dates and labels. By default they include
every booking with a non-null booking date, channel, status and room type.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightbook.operators import reports, sketches
from nightbook.operators.filters import NO_FILTER, BookingFilter
from nightbook.operators.joins import CANCELLED_STATUS
from nightbook.plans import inputs
from nightbook.schemas import BOOKING_MONTH
from nightbook.sources.csv_files import export_csv, scan_csv
from nightbook.sources.parquet import require_non_empty
from nightbook.sources.workspace import Workspace, read_stage

# Completed and cancelled bookings from the three main channels in the nine months before the
# pandemic downturn.
MAIN_CHANNELS_BEFORE_SLUMP = BookingFilter(
    start=date(2019, 6, 1),
    end=date(2020, 2, 29),
    channels=("AGENCIA EN LÍNEA", "MAYORISTA", "PORTAL PROPIO"),
    statuses=("ESTANCIA CONCLUIDA", CANCELLED_STATUS),
)


def executive_summary(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Return the KPIs as a single row. Fails if the input contains no bookings."""
    enriched_df = inputs.enriched(spark, data_dir, required=True)
    return reports.executive_summary(selection.apply(enriched_df))


def executive_summary_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: BookingFilter = MAIN_CHANNELS_BEFORE_SLUMP,
) -> DataFrame:
    """Return the KPIs for ``selection``, which defaults to the main channels before the downturn."""
    return reports.executive_summary(selection.apply(inputs.enriched(spark, data_dir)))


def kpi_labels_by_property(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Format each hotel's KPIs as compact labels such as ``1.2K`` and ``$3.4M``."""
    filtered_df = selection.apply(inputs.enriched(spark, data_dir))
    return reports.format_kpi_labels(
        reports.executive_summary(filtered_df, ["property_id"])
    )


def bookings_by_date(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Count bookings per booking date."""
    return reports.bookings_by_date(selection.apply(inputs.enriched(spark, data_dir)))


def nights_by_room_type(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Return the top 20 room types by average length of stay."""
    return reports.nights_by_room_type(
        selection.apply(inputs.enriched(spark, data_dir))
    )


def revenue_by_room_type(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Rank room types by revenue."""
    return reports.revenue_by(
        selection.apply(inputs.enriched(spark, data_dir)), "room_type"
    )


def stay_length_histogram(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Count bookings by length of stay, grouping stays of over ten nights into bucket 11."""
    return reports.stay_length_histogram(
        selection.apply(inputs.enriched(spark, data_dir))
    )


def guest_composition(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Return the total adult and child counts."""
    return reports.guest_composition(selection.apply(inputs.enriched(spark, data_dir)))


def bookings_by_country(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Return the booking count and percentage share for each known country of origin."""
    return reports.bookings_by_country(
        selection.apply(inputs.enriched(spark, data_dir))
    )


def approx_unique_bookings(
    spark: SparkSession, data_dir: str, *, selection: BookingFilter = NO_FILTER
) -> DataFrame:
    """Estimate distinct bookings per channel and month without shuffling booking ids."""
    return sketches.approx_unique_bookings(
        selection.apply(inputs.enriched(spark, data_dir))
    )


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking count, share, revenue, average nights and average guests per sales channel."""
    return reports.channel_summary(inputs.enriched(spark, data_dir))


def channel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the channel summary as display labels, ranked by revenue."""
    return reports.format_channel_labels(channel_summary(spark, data_dir))


def bookings_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales channels by booking count, including each channel's percentage share."""
    return reports.bookings_by_channel(inputs.enriched(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales channels by revenue."""
    return reports.revenue_by(inputs.enriched(spark, data_dir), "channel")


def top_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per booking date for the top five channels by booking count."""
    return reports.top_channel_trend(inputs.enriched(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values for the channel, status and room type filters."""
    return reports.facet_values(inputs.enriched(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum dates for the date filters."""
    return reports.date_bounds(inputs.load_cleaned_bookings(spark, data_dir))


def serve_reports(
    spark: SparkSession,
    enriched_dir: str,
    report: str,
    output_dir: str | None = None,
    *,
    selection: BookingFilter = NO_FILTER,
) -> DataFrame:
    """Write one dashboard report, or the CSV export, using only the persisted enriched bookings.

    ``enriched_dir`` is the enriched bookings directory or the store that contains it; either way,
    the result includes the store's last committed update. ``report`` is the name of the job that
    computes the same result from the raw tables. Filtering on a booking date range prunes the scan
    to the matching month partitions. The result is written under the report name, then read back
    and returned.
    """
    supported_reports = [
        *reports.EXECUTIVE_REPORTS,
        *reports.OVERALL_REPORTS,
        "export_bookings_csv",
    ]
    if report not in supported_reports:
        raise ValueError(
            f"The report must be one of {supported_reports}, not {report!r}"
        )
    stage_df = read_stage(spark, enriched_dir, "enrich_bookings")
    enriched_df = require_non_empty(stage_df, "enriched bookings")
    workspace = Workspace(spark, output_dir)
    if build_report := reports.EXECUTIVE_REPORTS.get(report):
        return workspace.write(report, build_report(selection.apply(enriched_df)))
    filtered_df = selection.narrow(enriched_df).drop(BOOKING_MONTH)
    if build_report := reports.OVERALL_REPORTS.get(report):
        return workspace.write(report, build_report(filtered_df))
    export_csv(filtered_df, (workspace.root / report).uri)
    return scan_csv(spark, (workspace.root / report).uri, filtered_df.schema)
