"""Profiling statistics for raw reservations and for bookings after exploratory cleaning."""

from pyspark.sql import DataFrame, SparkSession

from nightbook.operators import cleaning, correlation, frequencies, sampling, sketches
from nightbook.operators.distribution import Distribution, histograms
from nightbook.operators.frequencies import MAX_CATEGORY_COLUMNS, get_category_columns
from nightbook.operators.profiling import TableProfile
from nightbook.plans import inputs
from nightbook.schemas import BOOKING_MEASURES, CONTINUOUS_MEASURES, RAW_MEASURES
from nightbook.sources.workspace import Workspace


def _load_raw_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution.of(inputs.reservations(spark, data_dir), RAW_MEASURES)


def _load_cleaned_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution.of(
        inputs.load_exploratory_bookings(spark, data_dir), CONTINUOUS_MEASURES
    )


def _load_cleaned_profile(spark: SparkSession, data_dir: str) -> TableProfile:
    return TableProfile(
        cleaning.clean_bookings_exploratory(inputs.reservations(spark, data_dir))
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each raw measure."""
    return _load_raw_distribution(spark, data_dir).describe_numeric()


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each raw id and text column."""
    raw_df = inputs.reservations(spark, data_dir)
    return frequencies.describe_categorical(
        frequencies.value_counts(raw_df, get_category_columns(raw_df))
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values per categorical column, including null.

    Only the first ``MAX_CATEGORY_COLUMNS`` categorical columns are profiled.
    """
    raw_df = inputs.reservations(spark, data_dir)
    counts_df = frequencies.value_counts(
        raw_df, get_category_columns(raw_df)[:MAX_CATEGORY_COLUMNS]
    )
    return frequencies.top_values(counts_df)


def box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return box plot statistics for each raw measure and write the outliers to ``box_outliers``."""
    distribution = _load_raw_distribution(spark, data_dir)
    Workspace(spark, output_dir).write("box_outliers", distribution.outlier_values())
    return distribution.box_stats()


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot outliers of each raw measure, with their frequencies."""
    return _load_raw_distribution(spark, data_dir).outlier_values()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of every pair of raw measures."""
    return correlation.correlation_matrix(
        inputs.reservations(spark, data_dir), RAW_MEASURES
    )


def moment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize central tendency, spread, skewness, kurtosis and null rate per cleaned measure."""
    return _load_cleaned_distribution(spark, data_dir).moment_summary()


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each cleaned measure using the interquartile range (IQR) rule."""
    return _load_cleaned_distribution(spark, data_dir).iqr_outliers()


def bounded_sample(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Randomly sample up to 1,000 values from each cleaned measure."""
    return sampling.bounded_sample(
        _load_cleaned_distribution(spark, data_dir), seed=seed
    )


def normality_test(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Run a normality test on a sample of each cleaned measure."""
    return sampling.normality_test(
        _load_cleaned_distribution(spark, data_dir), seed=seed
    )


def column_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Return an equal-width histogram for each measure of the cleaned bookings."""
    counts_df = frequencies.value_counts(
        inputs.load_exploratory_bookings(spark, data_dir), BOOKING_MEASURES
    )
    return histograms(counts_df, bins)


def profile_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of the cleaned bookings with one row per column."""
    profile = _load_cleaned_profile(spark, data_dir)
    return Workspace(spark, output_dir).write("profile_table", profile.table())


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profile: statistics, frequent and extreme values, string lengths and warnings."""
    profile = _load_cleaned_profile(spark, data_dir)
    return Workspace(spark, output_dir).write("profile_report", profile.report())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column."""
    return sketches.approx_distinct_counts(inputs.reservations(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical values that occur in roughly 1% or more of the rows.

    Only the first ``MAX_CATEGORY_COLUMNS`` categorical columns are profiled.
    """
    raw_df = inputs.reservations(spark, data_dir)
    return sketches.approx_frequent_values(
        raw_df, get_category_columns(raw_df)[:MAX_CATEGORY_COLUMNS]
    )


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the cleaned measures and the resulting IQR outliers."""
    return sketches.approx_iqr_outliers(
        inputs.load_exploratory_bookings(spark, data_dir), CONTINUOUS_MEASURES
    )
