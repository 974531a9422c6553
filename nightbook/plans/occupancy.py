"""Daily occupancy series, both observed and adjusted for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightbook.operators import occupancy, series
from nightbook.operators.series import PANDEMIC_PERIOD, ModelingPeriod
from nightbook.plans import inputs
from nightbook.schemas import HEADCOUNT_COLUMNS, HOTEL_KEYS
from nightbook.sources.tables import read_table
from nightbook.sources.workspace import Workspace


def expand_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned booking into one row per night."""
    stay_nights_df = occupancy.explode_stays(
        inputs.load_cleaned_bookings(spark, data_dir)
    )
    return stay_nights_df.select(
        "booking_id", *HOTEL_KEYS, "night_no", "stay_date", *HEADCOUNT_COLUMNS
    )


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guest, adult and child totals per hotel and stay date."""
    return occupancy.daily_occupancy(
        inputs.load_cleaned_bookings(spark, data_dir)
    ).drop("stays")


def net_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's daily guests and rooms net of cancellations, plus cancelled guests."""
    statuses_df = read_table(spark, data_dir, "statuses")
    return occupancy.net_daily_occupancy(
        inputs.load_cleaned_bookings(spark, data_dir), statuses_df
    )


def interpolated_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps in each hotel's full history, with no date filter, level shift or rounding."""
    dense_df = series.densify_calendar(
        daily_occupancy(spark, data_dir), HEADCOUNT_COLUMNS
    )
    return series.interpolate_linear(dense_df, HEADCOUNT_COLUMNS)


def adjusted_occupancy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Write each hotel's interpolated daily series, level-shifting the downturn to the baseline mean."""
    adjusted_df = series.adjusted_occupancy(
        inputs.load_cleaned_bookings(spark, data_dir), HOTEL_KEYS, period
    )
    return Workspace(spark, output_dir).write("adjusted_occupancy", adjusted_df)


def adjusted_occupancy_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Write a single adjusted daily series aggregated across all hotels."""
    adjusted_df = series.adjusted_occupancy(
        inputs.load_cleaned_bookings(spark, data_dir), (), period
    )
    return Workspace(spark, output_dir).write("adjusted_occupancy_total", adjusted_df)


def adjusted_occupancy_by_channel(
    spark: SparkSession, data_dir: str, *, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Return an adjusted daily series per hotel and non-null channel id."""
    bookings_df = inputs.load_cleaned_bookings(spark, data_dir).filter(
        col("channel_id").isNotNull()
    )
    return series.adjusted_occupancy(bookings_df, [*HOTEL_KEYS, "channel_id"], period)


def exploratory_occupancy(
    spark: SparkSession, data_dir: str, *, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Return each hotel's unrounded daily guest counts, with and without the level shift."""
    return series.exploratory_occupancy(
        inputs.load_exploratory_bookings(spark, data_dir), HOTEL_KEYS, period
    )


def exploratory_occupancy_total(
    spark: SparkSession, data_dir: str, *, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Return unrounded daily guest counts across all hotels, with and without the level shift."""
    return series.exploratory_occupancy(
        inputs.load_exploratory_bookings(spark, data_dir), (), period
    )


def level_shift_report(
    spark: SparkSession, data_dir: str, *, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Report the level shift and the number of interpolated days for each hotel's series."""
    return series.level_shift_report(
        inputs.load_cleaned_bookings(spark, data_dir), HOTEL_KEYS, period
    )
