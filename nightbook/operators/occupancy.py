"""Compute daily hotel occupancy from bookings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from nightbook.functions.numbers import sum_or_zero
from nightbook.operators.joins import flag_cancelled
from nightbook.schemas import HEADCOUNT_COLUMNS, HOTEL_KEYS


def explode_stays(bookings: DataFrame) -> DataFrame:
    """Explode bookings into one row per night, with a 1-based ``night_no`` and a ``stay_date``."""
    night_no = explode(sequence(lit(1), col("nights").cast("int")))
    exploded = bookings.filter("nights > 0").withColumn("night_no", night_no)
    return exploded.withColumn(
        "stay_date", date_add(to_date("arrival"), col("night_no") - 1)
    )


def add_stay_spans(
    bookings: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Add each stay's date interval: ``first_day`` (inclusive) and ``free_day`` (exclusive).

    Intervals are clipped to ``start`` and ``end``, both inclusive. Empty intervals are dropped.
    """
    first_day = to_date("arrival")
    free_day = date_add(first_day, col("nights").cast("int"))
    if start is not None:
        first_day = greatest(first_day, lit(start))
    if end is not None:
        free_day = least(free_day, lit(end + timedelta(days=1)))
    spans = bookings.withColumns({"first_day": first_day, "free_day": free_day})
    return spans.filter("nights > 0 AND first_day < free_day")


def daily_occupancy(
    bookings: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    measures: Sequence[str] = HEADCOUNT_COLUMNS,
    start: date | None = None,
    end: date | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Sum each measure and count ``stays`` per key and occupied ``stay_date``.

    Instead of being exploded into nights, each stay emits a positive delta on its first day and a
    negative delta the day after its last. A cumulative sum of the deltas gives the daily totals.
    A stay of any length therefore produces two rows, which are aggregated per day before the
    shuffle. This avoids skew: however many bookings a hotel has, the window processes at most one
    row per calendar day for it.

    ``weight`` names a column of row multipliers; -1 retracts a booking.
    """
    direction = col("direction")
    multiplier = direction if weight is None else direction * col(weight)
    day = when(direction > 0, col("first_day")).otherwise(col("free_day"))
    daily_deltas = (
        add_stay_spans(bookings, start, end)
        .withColumn("direction", explode(lit([1, -1])))
        .groupBy(*keys, day.alias("day"))
        .agg(
            *[sum_or_zero(col(name) * multiplier).alias(name) for name in measures],
            F.sum(multiplier).alias("stays"),
        )
    )
    sum_columns = [*measures, "stays"]
    day_window = Window.partitionBy(*keys).orderBy("day")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = daily_deltas.select(
        *keys,
        "day",
        date_sub(lead("day").over(day_window), 1).alias("until"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in sum_columns],
    )
    occupied = running_totals.filter(
        " OR ".join(f"{name} != 0" for name in sum_columns)
    )
    return occupied.select(
        *keys, explode(sequence("day", "until")).alias("stay_date"), *sum_columns
    )


def net_daily_occupancy(
    bookings: DataFrame, statuses: DataFrame, keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Return daily guests and rooms net of cancellations, along with ``cancelled_guests``."""
    is_cancelled = col("is_cancelled")
    measures = {
        "guests": when(~is_cancelled, col("guests")),
        "rooms": when(~is_cancelled, col("rooms")),
        "cancelled_guests": when(is_cancelled, col("guests")),
    }
    flagged = flag_cancelled(bookings, statuses).withColumns(measures)
    return daily_occupancy(flagged, keys, list(measures)).drop("stays")
