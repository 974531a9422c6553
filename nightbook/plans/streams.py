"""Structured Streaming jobs that update tables from a landing directory of Parquet files.

Each job resumes from its checkpoint in ``output_dir``, processes the files available in ``inbox``
and returns the table. If ``every`` is set to a trigger interval such as ``"1 minute"``, it keeps
running instead. Dimensions and models are read from ``data_dir``. For stateful jobs,
``state_partitions`` is fixed on the first run and defaults to Spark's shuffle partition count.
"""

from pyspark.sql import DataFrame, SparkSession

from nightbook.plans import inputs
from nightbook.sources.tables import read_dimensions
from nightbook.sources.workspace import Workspace
from nightbook.streaming import tables
from nightbook.streaming.arrivals import read_requests_stream, read_reservations_stream


def stream_enrich_bookings(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and enrich incoming reservations and append them to the reporting table."""
    stream_df = read_reservations_stream(spark, inbox, files_per_batch)
    table_path = Workspace(spark, output_dir).root / "live_enriched_bookings"
    table = tables.stream_enriched_bookings(
        stream_df, read_dimensions(spark, data_dir), table_path
    )
    return table.run(every)


def stream_daily_occupancy(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate incoming reservations into daily occupancy per hotel, never dropping late data."""
    stream_df = read_reservations_stream(spark, inbox, files_per_batch)
    table_path = Workspace(spark, output_dir).root / "live_daily_occupancy"
    return tables.live_daily_occupancy(stream_df, table_path).run(
        every, state_partitions
    )


def stream_channel_bookings(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate incoming reservations into bookings and revenue per channel and booking date."""
    stream_df = read_reservations_stream(spark, inbox, files_per_batch)
    table_path = Workspace(spark, output_dir).root / "live_channel_bookings"
    table = tables.live_channel_bookings(
        stream_df, read_dimensions(spark, data_dir), table_path
    )
    return table.run(every, state_partitions)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Score each incoming prediction request once, using the latest model as of job startup."""
    stream_df = read_requests_stream(spark, inbox, files_per_batch)
    table_path = Workspace(spark, output_dir).root / "live_replies"
    table = tables.build_live_responses_table(
        stream_df, inputs.latest_network(spark, data_dir, model_dir), table_path
    )
    responses = table.run(every, state_partitions)
    return responses.select("request_id", "received_at", "outcome", "prediction")
