"""Streaming table definitions that apply the same transformations as the batch jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from nightbook.functions.lstm import Lstm
from nightbook.functions.numbers import sum_or_zero
from nightbook.operators.cleaning import clean_bookings
from nightbook.operators.joins import enrich_bookings
from nightbook.operators.occupancy import explode_stays
from nightbook.operators.reports import channel_bookings_by_day
from nightbook.operators.requests import deduplicate_replies, score_requests
from nightbook.schemas import HEADCOUNT_COLUMNS, HOTEL_KEYS
from nightbook.sources.files import StoragePath
from nightbook.streaming.sinks import AppendOnlyTable, StreamingTable, AggregateTable


def stream_enriched_bookings(
    reservations_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    output_dir: StoragePath,
) -> StreamingTable:
    """Build an append-only table of cleaned bookings enriched with dimension attributes."""
    return AppendOnlyTable(
        enrich_bookings(clean_bookings(reservations_df), **dimensions), output_dir
    )


def live_daily_occupancy(
    reservations_df: DataFrame, output_dir: StoragePath
) -> StreamingTable:
    """Aggregate daily headcounts per hotel. Late data updates its stay dates, however old."""
    keys = [*HOTEL_KEYS, "stay_date"]
    nights_df = explode_stays(clean_bookings(reservations_df))
    totals_df = nights_df.groupBy(keys).agg(
        *[sum_or_zero(name).alias(name) for name in HEADCOUNT_COLUMNS]
    )
    return AggregateTable(totals_df, output_dir, keys)


def live_channel_bookings(
    reservations_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    output_dir: StoragePath,
) -> StreamingTable:
    """Aggregate bookings and revenue by channel and booking date."""
    totals_df = channel_bookings_by_day(
        enrich_bookings(clean_bookings(reservations_df), **dimensions)
    )
    return AggregateTable(totals_df, output_dir, ["channel", "booking_date"])


def build_live_responses_table(
    requests_df: DataFrame, model: Lstm, output_dir: StoragePath
) -> StreamingTable:
    """Emit one response per request. Scoring before deduplication avoids shuffling large bodies."""
    return AppendOnlyTable(
        deduplicate_replies(score_requests(requests_df, model)), output_dir
    )
