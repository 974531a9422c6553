"""DuckDB SQL equivalents of the data quality checks."""

from collections.abc import Iterable

from nightbook.plans.bookings_sql import (
    EXPLORATORY_BOOKINGS,
    REPAIRED_FOR_EXPLORATION,
    parse_date_sql,
    parse_date_columns_sql,
)
from nightbook.schemas import (
    BOOKING_DATE_COLUMNS,
    BOOKING_MEASURES,
    DATE_COLUMNS,
    RESERVATIONS,
    with_alt_columns,
)


def union_all(queries: Iterable[str]) -> str:
    """Combine the given queries with ``UNION ALL``."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


SCHEMA_SUMMARY = union_all(
    f"""SELECT '{field.name}' AS column_name, {position} AS position,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count({field.name}) AS non_null_count, count(*) - count({field.name}) AS null_count
    FROM reservations""" for position, field in enumerate(RESERVATIONS, start=1)
)

NULL_COUNTS = f"""
UNPIVOT (
    SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {parse_date_columns_sql(DATE_COLUMNS)} FROM reservations))
ON COLUMNS(*) INTO NAME column_name VALUE null_count"""

_PREVIEW_COLUMNS = "booking_id, property_id, booked_on, arrival, departure, amount"

PREVIEW_ROWS = f"""
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY {_PREVIEW_COLUMNS}) AS place, count(*) OVER () AS n, {_PREVIEW_COLUMNS}
    FROM reservations)
SELECT 'head' AS side, place::INT AS position, {_PREVIEW_COLUMNS} FROM numbered WHERE place <= 5
UNION ALL
SELECT 'tail', (place - greatest(n - 5, 0))::INT, {_PREVIEW_COLUMNS} FROM numbered WHERE place > n - 5"""

DATE_RANGES = union_all(
    f"""SELECT '{column}' AS column_name, count(moment) AS value_count,
        min(moment) AS earliest, max(moment) AS latest
    FROM (SELECT {parse_date_sql(column)} AS moment FROM reservations)"""
    for column in DATE_COLUMNS
)

UNREADABLE_DATES = f"""
SELECT column_name, bad_text, count(*) AS row_count
FROM reservations UNPIVOT (bad_text FOR column_name IN ({", ".join(BOOKING_DATE_COLUMNS)}))
WHERE {parse_date_sql("bad_text")} IS NULL
GROUP BY ALL"""

DUPLICATE_ROW_COUNT = """
SELECT (SELECT count(*) FROM reservations) AS row_count, count(*) AS distinct_rows,
    (SELECT count(*) FROM reservations) - count(*) AS duplicate_rows
FROM (SELECT DISTINCT * FROM reservations)"""

CHANNEL_NAME_MAPPING = """
SELECT row_number() OVER (ORDER BY channel_id, channel_name)::INT AS position, *
FROM (SELECT DISTINCT channel_id, channel_name FROM reservations)"""

_CHANNEL_PAIRS = """
SELECT channel_id, channel_name, count(*) AS row_count
FROM reservations
WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL
GROUP BY ALL"""

CHANNEL_NAME_CONFLICTS = f"""
SELECT *, count(*) OVER (PARTITION BY channel_id) AS name_count
FROM ({_CHANNEL_PAIRS})
QUALIFY name_count > 1"""

TOP_CHANNEL_PAIRS = f"""
SELECT *, row_number() OVER (ORDER BY row_count DESC, channel_id, channel_name)::INT AS rank
FROM ({_CHANNEL_PAIRS})
QUALIFY rank <= 10"""

RULE_VIOLATIONS = f"""
SELECT 'guests_exceeded' AS rule, count(*) AS row_count
FROM reservations
WHERE adults + children > guests OR alt_adults + alt_children > alt_guests
UNION ALL
SELECT 'arrival_not_before_departure', count(*)
FROM reservations
WHERE {parse_date_sql("arrival")} >= {parse_date_sql("departure")}"""

ORPHAN_KEYS = union_all(
    f"""SELECT '{table}' AS dimension, key_id, count(d.{join_key}) AS match_count, row_count
    FROM (SELECT {join_key} AS key_id, count(*) AS row_count FROM reservations GROUP BY ALL)
    LEFT JOIN {table} d ON d.{join_key} = key_id
    WHERE key_id IS NOT NULL
    GROUP BY key_id, row_count
    HAVING match_count != 1"""
    for table, join_key in (
        ("channels", "channel_id"),
        ("statuses", "status_id"),
        ("room_types", "room_type_id"),
    )
)

NEGATIVE_COUNTS = f"""
SELECT column_name, count(*) AS negative_count
FROM ({REPAIRED_FOR_EXPLORATION})
UNPIVOT (value FOR column_name IN ({", ".join(with_alt_columns(*BOOKING_MEASURES))}))
WHERE value < 0
GROUP BY column_name"""

COMPLETENESS = f"""
WITH explored AS ({EXPLORATORY_BOOKINGS})
SELECT (SELECT count(*) FROM explored) AS row_count,
    (count(*) FILTER (nulls = 0))::INT AS complete_columns, count(*)::INT AS total_columns
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM explored)
    ON COLUMNS(*) INTO NAME column_name VALUE nulls)"""
