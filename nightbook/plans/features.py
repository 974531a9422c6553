"""Model inputs: features, scalers and sequences for each hotel's adjusted series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, size

from nightbook.operators import features, sequences
from nightbook.operators.features import DEFAULT_HORIZON
from nightbook.operators.occupancy import add_stay_spans
from nightbook.operators.requests import build_request_payload
from nightbook.operators.sequences import DEFAULT_SAMPLING, SamplingConfig
from nightbook.operators.series import PANDEMIC_PERIOD, ModelingPeriod
from nightbook.plans import inputs, stages
from nightbook.schemas import HOTEL_KEYS
from nightbook.sources.workspace import Workspace


def occupancy_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Write each hotel's adjusted series with its calendar, cyclical and holiday features."""
    features_df = inputs.load_hotel_features(spark, data_dir, period)
    return stages.write_features(Workspace(spark, output_dir), features_df)


def holiday_calendar(
    spark: SparkSession, data_dir: str, *, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Return the public holidays for the years of the adjusted series and the following year."""
    # The stays cover the same date range as the series, so there is no need to build the series.
    stays = add_stay_spans(
        inputs.load_cleaned_bookings(spark, data_dir), period.start, period.end
    )
    last_day = date_sub("free_day", 1)
    return features.holiday_calendar(stays, col("first_day"), last_day, period.holidays)


def feature_scaler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Fit and write each hotel's min-max scaler for the ten model features."""
    features_df = inputs.load_hotel_features(spark, data_dir, period)
    return stages.fit_and_write_scaler(Workspace(spark, output_dir), features_df)


def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: ModelingPeriod = PANDEMIC_PERIOD,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Build scaled sequences (15 days by default) with a next-day target.

    Also writes the features and their scaler.
    """
    workspace = Workspace(spark, output_dir)
    features_df = stages.write_features(
        workspace, inputs.load_hotel_features(spark, data_dir, period)
    )
    samples = sampling.apply(
        features_df, scaler=stages.fit_and_write_scaler(workspace, features_df)
    )
    return samples.select(*HOTEL_KEYS, "target_date", "split", "x", "y")


def holdout_scaled_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: ModelingPeriod = PANDEMIC_PERIOD,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Scale the test split with ranges fitted on earlier days only, to simulate unseen data."""
    features_df = inputs.load_hotel_features(spark, data_dir, period)
    return sequences.holdout_scaled_features(
        features_df, HOTEL_KEYS, sampling.sequence_length, sampling.test_share
    )


def weekday_adult_share(
    spark: SparkSession, data_dir: str, *, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Return each hotel's mean share of adults per weekday, used to split guest forecasts."""
    return features.weekday_adult_share(
        inputs.load_hotel_series(spark, data_dir, period)
    )


def forecast_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = DEFAULT_HORIZON,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Return each hotel's feature table, extended over the forecast horizon."""
    extended_df = features.extend_calendar(
        inputs.load_hotel_series(spark, data_dir, period), horizon=horizon
    )
    return features.add_calendar_features(extended_df, period.holidays)


def latest_sequence(
    spark: SparkSession, data_dir: str, *, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Return each hotel's latest full-length input sequence and its JSON request payload."""
    latest_df = sequences.build_latest_sequence(
        inputs.load_hotel_features(spark, data_dir, period)
    )
    return latest_df.filter(size("x") == sequences.SEQUENCE_DAYS).select(
        *HOTEL_KEYS, "last_date", "x", build_request_payload(col("x")).alias("payload")
    )
