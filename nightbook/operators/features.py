"""Calendar features for daily time series, covering both history and the forecast horizon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    lead,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    year,
)

from nightbook.functions.calendar import (
    MEXICAN_HOLIDAYS,
    Holidays,
    calendar_columns,
    is_holiday,
    is_movable_holiday,
)
from nightbook.operators.series import series_window
from nightbook.schemas import HEADCOUNT_COLUMNS, HOTEL_KEYS

# Daily model input features, in order. The first is the prediction target.
MODEL_FEATURES = (
    "guests",
    "adults",
    "children",
    "weekday_sin",
    "weekday_cos",
    "month_sin",
    "month_cos",
    "day_of_year",
    "is_weekend",
    "is_holiday",
)
DEFAULT_HORIZON = 30
MAX_HORIZON = 730


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` unless ``horizon`` is an integer from 1 to ``MAX_HORIZON`` days."""
    if not isinstance(horizon, int) or not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(
            f"The horizon must be 1 to {MAX_HORIZON} whole days, not {horizon}"
        )


def add_calendar_features(
    series: DataFrame, holidays: Holidays = MEXICAN_HOLIDAYS
) -> DataFrame:
    """Add date parts, cyclical encodings and a holiday flag derived from ``stay_date``.

    The holiday rules are stored in the flag's column metadata, which is preserved in Parquet.
    """
    features = series.withColumns(calendar_columns(col("stay_date"), holidays))
    return features.withMetadata("is_holiday", {"holidays": str(holidays)})


def get_holidays_from_metadata(features: DataFrame) -> Holidays:
    """Return the holiday rules a feature table was built with, which its forecast must reuse."""
    rules = features.schema["is_holiday"].metadata.get("holidays")
    return MEXICAN_HOLIDAYS if rules is None else Holidays.parse(rules)


def holiday_calendar(
    df: DataFrame,
    start_date: Column,
    end_date: Column,
    holidays: Holidays = MEXICAN_HOLIDAYS,
) -> DataFrame:
    """List holidays from the earliest ``start_date``'s year to the year after the latest ``end_date``."""
    years = df.agg(
        sequence(year(F.min(start_date)), year(F.max(end_date)) + 1).alias("years")
    )
    holiday_date = col("holiday_date")
    return (
        years.selectExpr("explode(years) AS year")
        .selectExpr("explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31)))")
        .toDF("holiday_date")
        .filter(is_holiday(holiday_date, holidays))
        .withColumn("is_movable", is_movable_holiday(holiday_date, holidays))
    )


def extend_calendar(
    series: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    horizon: int = DEFAULT_HORIZON,
    measures: Sequence[str] = HEADCOUNT_COLUMNS,
) -> DataFrame:
    """Append ``horizon`` future days to each series, with their measures set to a placeholder 0."""
    validate_horizon(horizon)
    is_last_day = lead("stay_date").over(series_window(keys)).isNull()
    is_future = col("step") > 0
    return (
        series.withColumn("steps", when(is_last_day, horizon).otherwise(0))
        .withColumn("step", explode(sequence(lit(0), "steps")))
        .select(
            *keys,
            date_add("stay_date", "step").alias("stay_date"),
            is_future.alias("is_future"),
            *[when(is_future, 0).otherwise(col(name)).alias(name) for name in measures],
        )
    )


def weekday_adult_share(
    series: DataFrame, keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Average the daily ratio of adults to guests by weekday, skipping days with no guests."""
    ratio = try_divide("adults", "guests")
    return series.groupBy(*keys, weekday("stay_date").alias("weekday")).agg(
        count(ratio).cast("int").alias("day_count"), avg(ratio).alias("adult_share")
    )
