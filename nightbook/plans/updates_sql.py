"""DuckDB SQL reference queries for loading and merging incremental extracts, as a full recompute."""

from nightbook.plans.bookings_sql import (
    ENRICHED_BOOKINGS,
    clean_bookings_sql,
    enrich_bookings_sql,
    parse_date_columns_sql,
)
from nightbook.plans.occupancy_sql import adjusted_occupancy_sql, daily_occupancy_sql
from nightbook.plans.reports_sql import (
    CHANNEL_SUMMARY,
    EXECUTIVE_ROWS,
    REVENUE_BY_ROOM_TYPE,
    STAY_LENGTH_HISTOGRAM,
)
from nightbook.schemas import CLEANING_INPUT_COLUMNS, EXTRACT_RECORD

_CSV_FIELD_REGEX = '("(?:[^"]|"")*"|[^",][^,]*|)'
_CSV_RECORD_REGEX = f"^{','.join([_CSV_FIELD_REGEX] * len(EXTRACT_RECORD))}$"
_NUMERIC_REGEX_BY_TYPE = {"bigint": r"-?\d+(\.0)?", "decimal(18,2)": r"-?\d+(\.\d\d?)?"}
_NUMERIC_COLUMN_TYPES = {
    field.name: sql_type
    for field in EXTRACT_RECORD
    if (sql_type := field.dataType.simpleString()) in _NUMERIC_REGEX_BY_TYPE
}
_NUMERIC_CASTS = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}"
    for name, dtype in _NUMERIC_COLUMN_TYPES.items()
)
_NUMERIC_FIELDS_VALID = " AND ".join(
    f"""({name} IS NULL OR regexp_full_match({name}, '{_NUMERIC_REGEX_BY_TYPE[dtype]}')
        AND try_cast({name} AS {dtype}) IS NOT NULL)"""
    for name, dtype in _NUMERIC_COLUMN_TYPES.items()
)
_RECORD_LINES = "SELECT * FROM extract_lines WHERE line_no != 1 AND line_text != ''"

EXTRACT_ROWS = f"""
WITH split AS (
    SELECT line_id::VARCHAR AS line_id,
        unnest(regexp_extract(line_text, '{_CSV_RECORD_REGEX}', {EXTRACT_RECORD.names}))
    FROM ({_RECORD_LINES})
    WHERE regexp_matches(line_text, '{_CSV_RECORD_REGEX}')),
unquoted AS (
    SELECT if(prefix(COLUMNS(*), '"'), replace(COLUMNS(*)[2:-2], '""', '"'), COLUMNS(*))
    FROM split),
texts AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'NULL', 'NaN') THEN COLUMNS(*) END FROM unquoted)
SELECT * REPLACE (line_id::BIGINT AS line_id, {_NUMERIC_CASTS})
FROM texts
WHERE property_id IS NOT NULL AND {_NUMERIC_FIELDS_VALID}"""

MALFORMED_LINES = f"""
SELECT line_id, file_name, line_no, line_text
FROM ({_RECORD_LINES}) ANTI JOIN ({EXTRACT_ROWS}) USING (line_id)"""

_VALUE_COLUMNS = ", ".join(CLEANING_INPUT_COLUMNS)
_INITIAL_VERSIONS = f"""
SELECT {_VALUE_COLUMNS}, changed_at, 'reservations' AS origin, 0::BIGINT AS line_id FROM reservations"""
_ALL_VERSIONS = f"""
{_INITIAL_VERSIONS}
UNION ALL SELECT {_VALUE_COLUMNS}, changed_at, 'extract', line_id FROM ({EXTRACT_ROWS})"""


def _latest_versions_sql(versions_sql: str) -> str:
    sort_keys = ["changed_at", "origin = 'extract'", "line_id", *CLEANING_INPUT_COLUMNS]
    return f"""
SELECT * EXCLUDE (line_id)
FROM (SELECT {parse_date_columns_sql(["changed_at"])} FROM ({versions_sql}) WHERE booking_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY booking_id ORDER BY {", ".join(f"{key} DESC NULLS LAST" for key in sort_keys)}) = 1"""


MERGED_BOOKINGS = _latest_versions_sql(_ALL_VERSIONS)

_MERGED_AND_CLEANED = clean_bookings_sql(f"({MERGED_BOOKINGS})")

MERGED_ENRICHED_BOOKINGS = enrich_bookings_sql(_MERGED_AND_CLEANED)

MERGED_OCCUPANCY = daily_occupancy_sql(_MERGED_AND_CLEANED)

_IN_EXTENDED_PERIOD = "stay_date BETWEEN DATE '2019-02-13' AND DATE '2021-02-28'"

MERGED_ADJUSTED_OCCUPANCY = adjusted_occupancy_sql(
    _MERGED_AND_CLEANED, "property_id", _IN_EXTENDED_PERIOD
)

MERGED_ADJUSTED_OCCUPANCY_TOTAL = adjusted_occupancy_sql(
    _MERGED_AND_CLEANED, "everything", _IN_EXTENDED_PERIOD
)

OCCUPANCY_CHANGES = f"""
SELECT property_id, stay_date,
    CASE WHEN a.guests IS NULL THEN 'insert' WHEN b.guests IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    b.guests, b.adults, b.children
FROM ({daily_occupancy_sql(clean_bookings_sql(f"({_latest_versions_sql(_INITIAL_VERSIONS)})"))}) a
FULL JOIN ({MERGED_OCCUPANCY}) b USING (property_id, stay_date)
WHERE [a.guests, a.adults, a.children] IS DISTINCT FROM [b.guests, b.adults, b.children]"""

_BOOKED_IN_WINTER = (
    "booked_on BETWEEN TIMESTAMP '2020-12-01' AND TIMESTAMP '2021-02-28'"
)

REPORT_FIGURES_AFTER_UPDATE = f"""
SELECT 'channel_summary' AS report, channel AS item, bookings::DECIMAL(28, 2) AS figure
FROM ({CHANNEL_SUMMARY})
UNION ALL SELECT 'stay_length_histogram', bucket, row_count::DECIMAL(28, 2)
FROM ({STAY_LENGTH_HISTOGRAM})
UNION ALL SELECT 'revenue_by_room_type', room_type, revenue
FROM ({REVENUE_BY_ROOM_TYPE.replace(EXECUTIVE_ROWS, f"{EXECUTIVE_ROWS} AND {_BOOKED_IN_WINTER}")})
UNION ALL SELECT 'export_bookings_csv', strftime(booked_on, '%Y-%m'), count(*)::DECIMAL(28, 2)
FROM ({ENRICHED_BOOKINGS}) WHERE {_BOOKED_IN_WINTER} GROUP BY ALL
""".replace(ENRICHED_BOOKINGS, MERGED_ENRICHED_BOOKINGS)
