"""Shared query inputs. DataFrames are lazy, so each query reads only the columns it uses."""

from pyspark.sql import DataFrame, SparkSession

from nightbook.functions.lstm import Lstm
from nightbook.operators import cleaning, joins, scoring, series
from nightbook.operators.features import add_calendar_features
from nightbook.operators.series import PANDEMIC_PERIOD, ModelingPeriod
from nightbook.schemas import HOTEL_KEYS
from nightbook.sources.files import StoragePath
from nightbook.sources.model_store import ModelStore
from nightbook.sources.parquet import require_non_empty
from nightbook.sources.tables import read_dimensions, read_table


def reservations(
    spark: SparkSession,
    data_dir: str,
    date_pattern: str | None = None,
    single_line_csv: bool = False,
) -> DataFrame:
    """Read the raw reservations, standardizing the format of dates that match ``date_pattern``."""
    raw_df = read_table(spark, data_dir, "reservations", single_line_csv)
    return cleaning.standardize_dates(raw_df, date_pattern) if date_pattern else raw_df


def hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hotel ids across all reservations, valid or not."""
    return reservations(spark, data_dir).select(*HOTEL_KEYS).distinct()


def load_cleaned_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reservations and clean them."""
    return cleaning.clean_bookings(reservations(spark, data_dir))


def load_exploratory_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reservations cleaned for exploratory analysis, keeping all non-PII columns."""
    return cleaning.prepare_exploration_bookings(reservations(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str, required: bool = False) -> DataFrame:
    """Load the enriched bookings. If ``required``, raise an error when there are none."""
    bookings = load_cleaned_bookings(spark, data_dir)
    if required:
        # Enrichment drops no rows, so the emptiness check can run before the joins.
        require_non_empty(bookings, "enriched bookings")
    return joins.enrich_bookings(bookings, **read_dimensions(spark, data_dir))


def load_hotel_series(
    spark: SparkSession, data_dir: str, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Load each hotel's adjusted daily series."""
    return series.adjusted_occupancy(
        load_cleaned_bookings(spark, data_dir), HOTEL_KEYS, period
    )


def load_hotel_features(
    spark: SparkSession, data_dir: str, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Load each hotel's adjusted daily series with its calendar features."""
    return add_calendar_features(
        load_hotel_series(spark, data_dir, period), period.holidays
    )


def model_versions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Load all shared model versions from the store at ``model_dir``, or else the input table."""
    if model_dir:
        return ModelStore(StoragePath(spark, str(model_dir))).load_all()
    return read_table(spark, data_dir, "model_versions")


def latest_network(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Lstm:
    """Load the network with the highest version in ``model_versions``."""
    if model_dir:
        return scoring.load_latest_network(
            ModelStore(StoragePath(spark, str(model_dir))).load()
        )
    return scoring.load_latest_network(model_versions(spark, data_dir))
