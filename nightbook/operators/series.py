"""Prepare daily time series for modelling: level-shift correction and gap filling.

A series is the set of rows sharing ``keys``, one per ``stay_date``. Its length is bounded by the
date range rather than the number of bookings, and all windows here share the same partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from nightbook.cluster import get_parallelism, get_fixed_shuffle_partitions
from nightbook.functions.calendar import MEXICAN_HOLIDAYS, Holidays
from nightbook.functions.numbers import round_half_even, snap_to_zero
from nightbook.operators.occupancy import daily_occupancy
from nightbook.schemas import HEADCOUNT_COLUMNS, HOTEL_KEYS

# Tolerance for floating-point error in shifted or interpolated counts.
_ZERO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ModelingPeriod:
    """The inclusive date range to model, and the holidays during and after it.

    Days in the demand slump are shifted to the pre-slump mean. Later days are left unchanged.
    """

    start: date = date(2019, 2, 13)
    slump_start: date = date(2020, 4, 1)
    end: date = date(2020, 12, 31)
    slump_end: date = date(2020, 12, 31)
    holidays: Holidays = MEXICAN_HOLIDAYS


PANDEMIC_PERIOD = ModelingPeriod()


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending ``stay_date``."""
    return Window.partitionBy(*keys).orderBy("stay_date")


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window over a series, ordered only to reuse the ``series_window`` sort."""
    return series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def get_join_keys(keys: Sequence[str]) -> list[str]:
    """Return ``keys`` as join keys for per-series tables. At least one key is required."""
    if not keys:
        raise ValueError("Give a single series a constant key column to join it by")
    return list(keys)


def repartition_by_series(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> DataFrame:
    """Repartition by series across all cores, ahead of CPU-intensive work on little data.

    The partition count is explicit so that AQE does not coalesce the small partitions. It differs
    from the session's setting, or Spark would skip this shuffle after one on the same keys.
    """
    spark = df.sparkSession
    return df.repartition(
        get_fixed_shuffle_partitions(spark) + get_parallelism(spark) * tasks_per_core,
        *keys,
    )


def clip_series(
    series: DataFrame, period: ModelingPeriod = PANDEMIC_PERIOD
) -> DataFrame:
    """Filter to the days within ``period``."""
    return series.filter(col("stay_date").between(period.start, period.end))


def _split_at_slump(value: Column, period: ModelingPeriod) -> tuple[Column, Column]:
    stay_date = col("stay_date")
    in_slump = stay_date.between(period.slump_start, period.slump_end)
    return when(stay_date < period.slump_start, value), when(in_slump, value)


def level_shift(
    series: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = HOTEL_KEYS,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Clip to ``period`` and offset the slump days so that their mean matches the pre-slump mean.

    A series with no slump days or no pre-slump days is not shifted.
    """
    window = full_series_window(keys)

    def shift_measure(name: str) -> Column:
        base, slump = _split_at_slump(col(name), period)
        offset = avg(base).over(window) - avg(slump).over(window)
        return coalesce(slump + offset, col(name))

    return clip_series(series, period).withColumns(
        {name: shift_measure(name) for name in measures}
    )


def _explode_date_gaps(
    series: DataFrame, keys: Sequence[str], **extra_columns: Column
) -> DataFrame:
    """Repeat each row for the ``_gap`` days until the next row; the original has ``_step`` 0."""
    gap = coalesce(
        datediff(lead("stay_date").over(series_window(keys)), "stay_date"), lit(1)
    )
    step = col("_step")
    return (
        series.withColumns({"_gap": gap, **extra_columns})
        .withColumn("_step", explode(sequence(lit(0), col("_gap") - 1)))
        .withColumns(
            {"stay_date": date_add("stay_date", step), "is_observed": step == 0}
        )
    )


def densify_calendar(
    series: DataFrame, measures: Sequence[str], keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Add a row with null measures for each missing date between a series' first and last day."""
    observed = [when(col("is_observed"), col(name)).alias(name) for name in measures]
    return _explode_date_gaps(series, keys).select(
        *keys, "stay_date", *observed, "is_observed"
    )


def interpolate_linear(
    series: DataFrame, measures: Sequence[str], keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Fill nulls by linear interpolation between the nearest non-null values.

    Leading nulls are left as they are; trailing nulls are forward-filled.
    """
    # Find the next non-null value with a running window in descending order, which is linear time.
    backward, forward = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
        for order in (asc("stay_date"), desc("stay_date"))
    )

    def interpolate(name: str) -> Column:
        point = struct(col("stay_date").alias("day"), col(name).alias("value"))
        last_non_null = last(when(col(name).isNotNull(), point), ignorenulls=True)
        left = last_non_null.over(backward)
        right = last_non_null.over(forward)
        slope = try_divide(
            right["value"] - left["value"], datediff(right["day"], left["day"])
        )
        return left["value"] + coalesce(slope, lit(0)) * datediff(
            "stay_date", left["day"]
        )

    return series.withColumns({name: interpolate(name) for name in measures})


def fill_gaps(
    series: DataFrame, measures: Sequence[str], keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Combine ``densify_calendar`` and ``interpolate_linear`` in one sort, for null-free series."""
    next_values = {
        f"_next_{name}": lead(name).over(series_window(keys)) for name in measures
    }

    def interpolate(name: str) -> Column:
        delta = coalesce(col(f"_next_{name}") - col(name), lit(0))
        return (col(name) + delta * col("_step") / col("_gap")).alias(name)

    dense_df = _explode_date_gaps(series, keys, **next_values)
    return dense_df.select(
        *keys, "stay_date", *map(interpolate, measures), "is_observed"
    )


def align_series(
    base: DataFrame,
    other: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    fill_value: float = 0,
) -> DataFrame:
    """Left join the measures of ``other`` onto ``base``, filling their nulls with ``fill_value``."""
    join_keys = [*keys, "stay_date"]
    return base.join(other, join_keys, "left").fillna(
        fill_value, [n for n in other.columns if n not in join_keys]
    )


def round_and_reconcile(series: DataFrame) -> DataFrame:
    """Round guests and adults to whole numbers and derive children as their difference."""
    rounded = {
        name: round_half_even(col(name), _ZERO_TOLERANCE)
        for name in ("guests", "adults")
    }
    return series.withColumns(rounded).withColumn(
        "children", col("guests") - col("adults")
    )


def adjust_series(
    daily_df: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Clip daily occupancy to ``period``, level-shift the slump and fill the date gaps."""
    measures = ["guests", "adults"]
    return (
        level_shift(daily_df, measures, keys, period)
        .transform(fill_gaps, measures, keys)
        .transform(round_and_reconcile)
        .select(*keys, "stay_date", *HEADCOUNT_COLUMNS)
    )


def adjusted_occupancy(
    bookings: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Return gap-filled, level-shifted daily headcounts. Empty ``keys`` give one global series."""
    daily_df = daily_occupancy(
        bookings, keys, ["guests", "adults"], period.start, period.end
    )
    return adjust_series(daily_df, keys, period)


def exploratory_occupancy(
    bookings: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Return gap-filled, unrounded daily guest counts, both with and without the level shift."""
    measures = ["guests", "shifted_guests"]
    return (
        daily_occupancy(bookings, keys, ["guests"], period.start, period.end)
        .withColumn("shifted_guests", col("guests"))
        .transform(level_shift, ["shifted_guests"], keys, period)
        .transform(fill_gaps, measures, keys)
        .withColumns(
            {name: snap_to_zero(col(name), _ZERO_TOLERANCE) for name in measures}
        )
    )


def level_shift_report(
    bookings: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Report the shift ``adjusted_occupancy`` applies and the days it fills, per series and measure."""
    base, slump = _split_at_slump(col("value"), period)
    span_days = datediff(F.max("stay_date"), F.min("stay_date")) + 1
    shift = coalesce(avg(base) - avg(slump), lit(0.0))
    return (
        daily_occupancy(bookings, keys, HEADCOUNT_COLUMNS, period.start, period.end)
        .unpivot([*keys, "stay_date"], list(HEADCOUNT_COLUMNS), "measure", "value")
        .groupBy(*keys, "measure")
        .agg(
            count(base).cast("int").alias("base_days"),
            count(slump).cast("int").alias("target_days"),
            (span_days - count("*")).cast("int").alias("missing_days"),
            avg(base).alias("base_mean"),
            avg(slump).alias("target_mean"),
            snap_to_zero(shift, _ZERO_TOLERANCE).alias("shift"),
        )
    )
