"""KPIs and breakdown reports over enriched bookings.

Each report aggregates before it shuffles, so a dominant channel or hotel does not cause skew.
Ranks and shares are computed afterwards, over one row per label. Null labels are excluded.
Breakdowns also accept the output of ``pre_aggregate_bookings``, so several can share one scan.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    to_date,
    try_divide,
)

from nightbook.functions import labels
from nightbook.functions.numbers import percent, round_half_even, sum_or_zero
from nightbook.operators.joins import CANCELLED_STATUS, map_codes
from nightbook.operators.ordering import (
    keep_top_groups,
    rank_by,
    percent_of_total,
    sort_by_category,
    top_k,
)
from nightbook.schemas import (
    BOOKING_DATE_COLUMNS,
    FACET_COLUMNS,
    HOTEL_KEYS,
    MONEY_TOTAL_TYPE,
)
from nightbook.sources.scratch import checkpoint

# Display names for the known country codes.
COUNTRIES = MappingProxyType(
    {0: "Sin definir", 38: "Canadá", 157: "México", 232: "Estados Unidos"}
)
_AVERAGED_MEASURES = ("nights", "guests")


def _additive_measures(df: DataFrame) -> dict[str, Column]:
    """Return the per-booking additive measures that can be derived from the columns of ``df``."""
    measures = {"row_count": lit(1)}
    for name in df.columns:
        if name == "booking_id":
            measures["bookings"] = isnotnull(name).cast("int")
        elif name in ("amount", "adults", "children"):
            measures[name] = col(name)
        elif name in _AVERAGED_MEASURES:
            measures[f"total_{name}"] = col(name)
            measures[f"known_{name}"] = isnotnull(name).cast("int")
    return measures


def pre_aggregate_bookings(df: DataFrame, *by: str) -> DataFrame:
    """Pre-aggregate bookings for breakdowns that group by a subset of the ``by`` columns."""
    return df.groupBy(*by).agg(
        *[F.sum(value).alias(name) for name, value in _additive_measures(df).items()]
    )


def _ensure_additive_measures(df: DataFrame) -> DataFrame:
    return df if "row_count" in df.columns else df.withColumns(_additive_measures(df))


def _mean_from_totals(name: str) -> Column:
    return try_divide(F.sum(f"total_{name}"), F.sum(f"known_{name}")).alias(
        f"avg_{name}"
    )


def booking_count() -> Column:
    """Count the rows with a non-null booking ID, including duplicates."""
    return F.sum("bookings").alias("bookings")


def unique_bookings() -> Column:
    """Return the exact count of distinct booking IDs."""
    return count_distinct("booking_id").alias("unique_bookings")


def total_revenue() -> Column:
    """Sum the booking amounts, including cancelled bookings."""
    return sum_or_zero("amount").cast(MONEY_TOTAL_TYPE).alias("revenue")


def booking_averages() -> list[Column]:
    """Return the average nights and average guests, the latter rounded to a whole number."""
    avg_guests = round_half_even(avg("guests"))
    return [avg("nights").alias("avg_nights"), avg_guests.alias("avg_guests")]


def guests_per_room() -> Column:
    """Return total guests divided by total rooms, or null if there are no rooms."""
    return try_divide(sum_or_zero("guests"), F.sum("rooms")).alias("guests_per_room")


def cancellation_rate(label: str = CANCELLED_STATUS) -> Column:
    """Return the percentage of rows with the cancelled status, or 0 for empty input."""
    cancelled_pct = percent(count_if(col("status") == label), count("*"))
    return coalesce(cancelled_pct, lit(0.0)).alias("cancellation_pct")


def _group_bookings(df: DataFrame, *columns: str) -> GroupedData:
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return _ensure_additive_measures(df).groupBy(*columns)


def executive_summary(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute all KPIs in one pass, either overall or grouped by ``keys``."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        unique_bookings(),
        total_revenue(),
        *booking_averages(),
        guests_per_room(),
        cancellation_rate(),
    )


def format_kpi_labels(
    summary: DataFrame, keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Format the KPIs from ``executive_summary`` as short display labels."""
    return summary.select(
        *keys,
        labels.format_compact(col("unique_bookings")).alias("bookings_label"),
        labels.format_currency(col("revenue"), compact=True).alias("revenue_label"),
        labels.format_measure(col("avg_nights"), "0.0").alias("nights_label"),
        labels.format_ratio(col("guests_per_room")).alias("occupancy_label"),
        labels.format_percent(col("cancellation_pct")).alias("cancellation_label"),
    )


def bookings_by_date(df: DataFrame) -> DataFrame:
    """Count bookings per ``booked_on`` value. Dates without bookings are not filled in."""
    return _group_bookings(df, "booked_on").agg(booking_count())


def bookings_by_channel(df: DataFrame) -> DataFrame:
    """Rank channels by booking count and add each channel's share of the total."""
    counts = _group_bookings(df, "channel").agg(booking_count())
    return counts.withColumns(
        {
            "share_pct": percent_of_total("bookings"),
            "rank": rank_by("-bookings", "channel"),
        }
    )


def revenue_by(df: DataFrame, label: str) -> DataFrame:
    """Rank the values of a label column, such as channel or room type, by revenue."""
    return (
        _group_bookings(df, label)
        .agg(total_revenue())
        .withColumn("rank", rank_by("-revenue", label))
    )


def channel_summary(df: DataFrame) -> DataFrame:
    """Summarize each channel's bookings, share, revenue, and average nights and guests.

    Channels are ranked by both bookings and revenue.
    """
    totals = _group_bookings(df, "channel").agg(
        booking_count(), total_revenue(), *map(_mean_from_totals, _AVERAGED_MEASURES)
    )
    return totals.select(
        "channel",
        "bookings",
        percent_of_total("bookings").alias("booking_share_pct"),
        "revenue",
        "avg_nights",
        "avg_guests",
        rank_by("-bookings", "channel").alias("bookings_rank"),
        rank_by("-revenue", "channel").alias("revenue_rank"),
    )


def format_channel_labels(summary: DataFrame) -> DataFrame:
    """Format the metrics from ``channel_summary`` as display labels for the channel table."""
    return summary.select(
        "revenue_rank",
        "channel",
        "bookings",
        labels.format_currency(col("revenue")).alias("revenue_label"),
        labels.format_measure(col("avg_nights"), "0.0").alias("nights_label"),
        labels.format_measure(col("avg_guests"), "0.0").alias("guests_label"),
    )


def top_channel_trend(df: DataFrame, k: int = 5) -> DataFrame:
    """Return bookings over time for the top ``k`` channels by booking count.

    Bookings with a null date count towards the ranking but are excluded from the output.
    """
    with_channel = _ensure_additive_measures(df).filter(col("channel").isNotNull())
    trend = checkpoint(
        with_channel.groupBy("channel", "booked_on").agg(booking_count())
    )
    return keep_top_groups(trend, "channel", F.sum("bookings"), k).dropna(
        subset=["booked_on"]
    )


def channel_bookings_by_day(df: DataFrame) -> DataFrame:
    """Aggregate bookings and revenue per channel and booking date. Supports streaming input."""
    with_date = df.withColumn("booking_date", to_date("booked_on"))
    return _group_bookings(with_date, "channel", "booking_date").agg(
        booking_count(), total_revenue()
    )


def nights_by_room_type(df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` room types by average length of stay."""
    avg_nights = _group_bookings(df, "room_type").agg(_mean_from_totals("nights"))
    return top_k(avg_nights, ["-avg_nights", "room_type"], k)


def stay_length_histogram(df: DataFrame, longest: int = 10) -> DataFrame:
    """Count rows per number of nights, with stays above ``longest`` in one overflow bucket."""
    by_length = _ensure_additive_measures(df).groupBy(
        least("nights", lit(longest + 1)).alias("nights")
    )
    buckets = by_length.agg(F.sum("row_count").alias("row_count")).select(
        col("nights").cast("string").alias("bucket"),
        rank_by("nights").alias("position"),
        "row_count",
    )
    return sort_by_category(buckets, "bucket", [str(n) for n in range(longest + 2)])


def guest_composition(df: DataFrame) -> DataFrame:
    """Return total adults and total children as two rows."""
    guest_columns = ["adults", "children"]
    totals = df.agg(*[sum_or_zero(name).alias(name) for name in guest_columns])
    return totals.unpivot([], guest_columns, "guest_group", "quantity")


def bookings_by_country(
    df: DataFrame, countries: Mapping[int, str] = COUNTRIES
) -> DataFrame:
    """Count bookings per known country of origin, with each one's share among known countries."""
    with_country = map_codes(
        _ensure_additive_measures(df), "country_id", countries, "country"
    )
    counts = with_country.groupBy("country_id", "country").agg(booking_count())
    return counts.withColumn("share_pct", percent_of_total("bookings"))


def facet_values(df: DataFrame, facets: Sequence[str] = FACET_COLUMNS) -> DataFrame:
    """Return the distinct non-null values of each facet, numbered in code point order."""
    values = df.unpivot([], list(facets), "facet", "value").dropna().distinct()
    facet_window = Window.partitionBy("facet").orderBy("value")
    return values.withColumn("position", row_number().over(facet_window))


def date_bounds(
    df: DataFrame, columns: Sequence[str] = BOOKING_DATE_COLUMNS
) -> DataFrame:
    """Return the earliest and latest value of each date column, plus an overall ``all`` row."""
    scopes = {**{name: [name] for name in columns}, "all": columns}
    bounds = [
        struct(
            lit(scope).alias("scope"),
            array_min(array(*map(F.min, names))).alias("earliest"),
            array_max(array(*map(F.max, names))).alias("latest"),
        )
        for scope, names in scopes.items()
    ]
    return df.agg(array(*bounds).alias("bounds")).select(inline("bounds"))


# Executive page reports run on a filtered selection; overall reports run on all bookings.
EXECUTIVE_REPORTS = {
    "executive_summary": executive_summary,
    "bookings_by_date": bookings_by_date,
    "nights_by_room_type": nights_by_room_type,
    "revenue_by_room_type": partial(revenue_by, label="room_type"),
    "stay_length_histogram": stay_length_histogram,
    "guest_composition": guest_composition,
    "bookings_by_country": bookings_by_country,
}
OVERALL_REPORTS = {
    "channel_summary": channel_summary,
    "top_channel_trend": top_channel_trend,
    "facet_values": facet_values,
    "date_bounds": date_bounds,
}
