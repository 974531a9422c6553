"""DuckDB reference SQL for the cleaned, enriched and exported bookings."""

from collections.abc import Sequence

from nightbook.schemas import BOOKING_COLUMNS, BOOKING_DATE_COLUMNS, DATE_COLUMNS

_DATE_REGEX = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def parse_date_sql(column: str) -> str:
    """Return a SQL expression that parses a date string column to a timestamp."""
    trimmed = f"trim({column}, ' ')"
    is_date = (
        f"regexp_full_match({trimmed}, '{_DATE_REGEX}') AND {trimmed} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_date} THEN try_cast({trimmed} AS TIMESTAMP) END"


def parse_date_columns_sql(columns: Sequence[str]) -> str:
    """Return a select list of all columns, with the given date columns parsed."""
    return f"* REPLACE ({', '.join(f'{parse_date_sql(name)} AS {name}' for name in columns)})"


_ELAPSED_NIGHTS = "(epoch_us(departure) - epoch_us(arrival)) // 86400000000"
_IS_VALID_STAY = "arrival <= departure AND (nights > 0 OR status_id = 9 AND guests > 0)"
_FLOORED_AMOUNT = "CAST(CASE WHEN amount < 0 THEN 0 ELSE amount END AS DECIMAL(18, 2))"


def _repair_bookings_sql(table: str) -> str:
    return f"""
SELECT * REPLACE (
    coalesce(adults, alt_adults) AS adults,
    coalesce(children, alt_children) AS children,
    coalesce(adults, alt_adults) + coalesce(children, alt_children) AS guests,
    {_ELAPSED_NIGHTS} AS nights)
FROM (SELECT {parse_date_columns_sql(BOOKING_DATE_COLUMNS)} FROM {table})"""


def clean_bookings_sql(table: str) -> str:
    """Return a query that cleans a table or subquery of raw reservations."""
    return f"""
SELECT {", ".join(BOOKING_COLUMNS)}
FROM (
    SELECT * REPLACE (greatest(nights, 1) AS nights, {_FLOORED_AMOUNT} AS amount)
    FROM ({_repair_bookings_sql(table)})
    WHERE {_IS_VALID_STAY})"""


CLEAN_BOOKINGS = clean_bookings_sql("reservations")

REPAIRED_FOR_EXPLORATION = f"""
SELECT * EXCLUDE (guest_email, guest_name) REPLACE (
    greatest(nights, 1) AS nights,
    CASE WHEN guests = 0 THEN alt_adults + alt_children ELSE guests END AS guests)
FROM (
    SELECT * REPLACE (adults + children AS guests, {_ELAPSED_NIGHTS} AS nights)
    FROM (SELECT {parse_date_columns_sql(DATE_COLUMNS)} FROM reservations))
WHERE {_IS_VALID_STAY}"""

EXPLORATORY_BOOKINGS = f"""
SELECT * REPLACE ({_FLOORED_AMOUNT} AS amount) FROM ({REPAIRED_FOR_EXPLORATION})"""

CLEAN_BOOKINGS_EXPLORATORY = (
    f"SELECT {', '.join(BOOKING_COLUMNS)} FROM ({EXPLORATORY_BOOKINGS})"
)

_WITH_FILLED_FLAG = """(
    SELECT *, adults IS NULL AND alt_adults IS NOT NULL
        OR children IS NULL AND alt_children IS NOT NULL AS is_filled
    FROM reservations)"""

CLEANING_AUDIT = f"""
SELECT property_id,
    CASE WHEN arrival IS NULL OR departure IS NULL THEN 'missing_date'
        WHEN arrival > departure THEN 'reversed'
        WHEN nights > 0 THEN 'kept'
        WHEN status_id = 9 AND guests > 0 THEN 'promoted'
        ELSE 'zero_nights' END AS outcome,
    count(*) AS row_count,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (is_filled) AS filled_rows
FROM ({_repair_bookings_sql(_WITH_FILLED_FLAG)})
GROUP BY ALL"""


def enrich_bookings_sql(bookings_sql: str) -> str:
    """Return a query that joins cleaned bookings to the channel, status and room type dimensions."""
    return f"""
SELECT b.*, channel_code, channel, status_code, status,
    room_type_code, room_type, capacity, room_class
FROM ({bookings_sql}) b
LEFT JOIN channels c ON b.channel_id IS NOT DISTINCT FROM c.channel_id
LEFT JOIN statuses s ON b.status_id IS NOT DISTINCT FROM s.status_id
LEFT JOIN room_types r ON b.room_type_id IS NOT DISTINCT FROM r.room_type_id"""


ENRICHED_BOOKINGS = enrich_bookings_sql(CLEAN_BOOKINGS)

_LABEL_COLUMNS = "channel_code channel status_code status room_type_code room_type room_class".split()

EXPORTED_BOOKINGS = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _LABEL_COLUMNS)})
FROM ({ENRICHED_BOOKINGS})
WHERE arrival BETWEEN TIMESTAMP '2019-07-01' AND TIMESTAMP '2019-12-31'"""
