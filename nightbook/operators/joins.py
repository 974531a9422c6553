"""Joins that enrich bookings with labels from dimension tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, map_from_arrays, try_element_at

from nightbook import schemas
from nightbook.operators.columns import rename_columns

BROADCAST_LIMIT_BYTES = 32 * 1024**2
CANCELLED_STATUS = "RESERVACION CANCELADA"


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``max_bytes``.

    A larger table, or one of unknown size, uses a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(df) if int(str(estimated_bytes)) <= max_bytes else df


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join a dimension's non-key columns onto the fact rows.

    The join is null-safe. Unmatched rows get nulls, and duplicate keys yield one row per match.
    """
    lookup = broadcast_if_small(dimension).withColumnRenamed(key, "_dimension_key")
    join_condition = col(key).eqNullSafe(col("_dimension_key"))
    return facts.join(lookup, join_condition, "left").drop("_dimension_key")


def enrich_bookings(
    bookings: DataFrame, channels: DataFrame, statuses: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Add channel, status and room type labels. Dimension columns are resolved by position."""
    for dimension, schema in (
        (channels, schemas.CHANNELS),
        (statuses, schemas.STATUSES),
        (room_types, schemas.ROOM_TYPES),
    ):
        renamed = rename_columns(dimension, schema.names)
        bookings = join_dimension(bookings, renamed, key=schema.names[0])
    return bookings


def flag_cancelled(
    bookings: DataFrame, statuses: DataFrame, label: str = CANCELLED_STATUS
) -> DataFrame:
    """Add ``is_cancelled``. Unlike ``enrich_bookings``, this never duplicates a booking."""
    cancelled = rename_columns(statuses, schemas.STATUSES.names).filter(
        col("status") == label
    )
    cancelled_ids = (
        cancelled.select("status_id").distinct().withColumn("is_cancelled", lit(True))
    )
    return join_dimension(bookings, cancelled_ids, "status_id").fillna(
        False, ["is_cancelled"]
    )


def map_codes(
    df: DataFrame, column: str, labels: Mapping[int, str], output_column: str
) -> DataFrame:
    """Map the codes in ``column`` to labels in ``output_column``, dropping rows with unmapped codes."""
    lookup = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return df.filter(col(column).isin(list(labels))).withColumn(
        output_column, try_element_at(lookup, column)
    )
