"""DuckDB SQL equivalents of the executive and channel reports."""

from nightbook.plans.bookings_sql import CLEAN_BOOKINGS, ENRICHED_BOOKINGS

EXECUTIVE_ROWS = f"""
SELECT * FROM ({ENRICHED_BOOKINGS})
WHERE booked_on IS NOT NULL AND channel IS NOT NULL
    AND status IS NOT NULL AND room_type IS NOT NULL"""

_CHANNEL_ROWS = f"SELECT * FROM ({ENRICHED_BOOKINGS}) WHERE channel IS NOT NULL"
_REVENUE = "CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue"
_SHARE = "bookings / nullif(sum(bookings) OVER (), 0) * 100"

_HEADLINE_FIGURES = f"""
    count(*) AS row_count,
    count(DISTINCT booking_id) AS unique_bookings,
    {_REVENUE},
    sum(nights) / count(nights) AS avg_nights,
    round_even(avg(guests), 0)::BIGINT AS avg_guests,
    coalesce(sum(guests), 0) / nullif(sum(rooms), 0) AS guests_per_room,
    coalesce(count(*) FILTER (status = 'RESERVACION CANCELADA') / nullif(count(*), 0) * 100, 0)
        AS cancellation_pct"""

EXECUTIVE_SUMMARY = f"SELECT {_HEADLINE_FIGURES} FROM ({EXECUTIVE_ROWS})"

EXECUTIVE_SUMMARY_FILTERED = f"""
{EXECUTIVE_SUMMARY}
WHERE booked_on BETWEEN TIMESTAMP '2019-06-01' AND TIMESTAMP '2020-02-29'
    AND channel IN ('AGENCIA EN LÍNEA', 'MAYORISTA', 'PORTAL PROPIO')
    AND status IN ('ESTANCIA CONCLUIDA', 'RESERVACION CANCELADA')"""


def _compact(figure: str) -> str:
    return f"""CASE WHEN {figure} >= 1000000 THEN printf('%.1fM', {figure}::DOUBLE / 1000000)
        WHEN {figure} >= 1000 THEN printf('%.1fK', {figure}::DOUBLE / 1000)
        ELSE printf('%,d', round_even({figure}::DOUBLE, 0)::BIGINT) END"""


KPI_LABELS_BY_PROPERTY = f"""
SELECT property_id,
    {_compact("unique_bookings")} AS bookings_label,
    '$' || {_compact("revenue")} AS revenue_label,
    printf('%.1f', avg_nights) AS nights_label,
    CASE WHEN guests_per_room > 1 THEN printf('%.2f', guests_per_room)
        ELSE printf('%.1f%%', guests_per_room * 100) END AS occupancy_label,
    printf('%.1f%%', cancellation_pct) AS cancellation_label
FROM (SELECT property_id, {_HEADLINE_FIGURES} FROM ({EXECUTIVE_ROWS}) GROUP BY property_id)"""

BOOKINGS_BY_DATE = f"""
SELECT booked_on, count(booking_id) AS bookings FROM ({EXECUTIVE_ROWS}) GROUP BY booked_on"""

NIGHTS_BY_ROOM_TYPE = f"""
SELECT *, row_number() OVER (ORDER BY avg_nights DESC, room_type)::INT AS rank
FROM (
    SELECT room_type, sum(nights) / count(nights) AS avg_nights
    FROM ({EXECUTIVE_ROWS}) GROUP BY room_type)
QUALIFY rank <= 20"""

REVENUE_BY_ROOM_TYPE = f"""
SELECT *, row_number() OVER (ORDER BY revenue DESC, room_type)::INT AS rank
FROM (SELECT room_type, {_REVENUE} FROM ({EXECUTIVE_ROWS}) GROUP BY room_type)"""

STAY_LENGTH_HISTOGRAM = f"""
SELECT bucket, row_number() OVER (ORDER BY bucket::INT)::INT AS position, row_count
FROM (
    SELECT CASE WHEN nights <= 10 THEN nights::VARCHAR ELSE '11' END AS bucket,
        count(*) AS row_count
    FROM ({EXECUTIVE_ROWS}) GROUP BY bucket)"""

GUEST_COMPOSITION = f"""
SELECT unnest(['adults', 'children']) AS guest_group,
    unnest([coalesce(sum(adults), 0), coalesce(sum(children), 0)])::BIGINT AS quantity
FROM ({EXECUTIVE_ROWS})"""

BOOKINGS_BY_COUNTRY = f"""
SELECT *, {_SHARE} AS share_pct
FROM (
    SELECT b.country_id, country, count(booking_id) AS bookings
    FROM ({EXECUTIVE_ROWS}) b
    JOIN (VALUES (0, 'Sin definir'), (38, 'Canadá'), (157, 'México'), (232, 'Estados Unidos'))
        known (code, country) ON b.country_id = code
    GROUP BY ALL)"""

UNIQUE_BOOKINGS_BY_MONTH = f"""
SELECT channel, date_trunc('month', booked_on)::DATE AS booking_month,
    count(*) AS row_count, count(DISTINCT booking_id) AS unique_bookings
FROM ({EXECUTIVE_ROWS}) GROUP BY ALL"""

CHANNEL_SUMMARY = f"""
SELECT channel, bookings, {_SHARE} AS booking_share_pct, revenue, avg_nights, avg_guests,
    row_number() OVER (ORDER BY bookings DESC, channel)::INT AS bookings_rank,
    row_number() OVER (ORDER BY revenue DESC, channel)::INT AS revenue_rank
FROM (
    SELECT channel, count(booking_id) AS bookings, {_REVENUE},
        sum(nights) / count(nights) AS avg_nights, sum(guests) / count(guests) AS avg_guests
    FROM ({_CHANNEL_ROWS}) GROUP BY channel)"""

CHANNEL_LABELS = f"""
SELECT revenue_rank, channel, bookings, format('${{:,.2f}}', revenue::DOUBLE) AS revenue_label,
    printf('%.1f', avg_nights) AS nights_label, printf('%.1f', avg_guests) AS guests_label
FROM ({CHANNEL_SUMMARY})"""

BOOKINGS_BY_CHANNEL = f"""
SELECT channel, bookings, booking_share_pct AS share_pct, bookings_rank AS rank
FROM ({CHANNEL_SUMMARY})"""

REVENUE_BY_CHANNEL = (
    f"SELECT channel, revenue, revenue_rank AS rank FROM ({CHANNEL_SUMMARY})"
)

TOP_CHANNEL_TREND = f"""
SELECT channel, booked_on, count(booking_id) AS bookings
FROM ({_CHANNEL_ROWS})
WHERE booked_on IS NOT NULL
    AND channel IN (SELECT channel FROM ({CHANNEL_SUMMARY}) WHERE bookings_rank <= 5)
GROUP BY ALL"""

CHANNEL_BOOKINGS_BY_DAY = f"""
SELECT channel, booked_on::DATE AS booking_date, count(booking_id) AS bookings, {_REVENUE}
FROM ({_CHANNEL_ROWS})
WHERE booked_on IS NOT NULL
GROUP BY ALL"""

FACET_VALUES = f"""
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value)::INT AS position
FROM (
    SELECT DISTINCT facet, value
    FROM ({ENRICHED_BOOKINGS}) UNPIVOT (value FOR facet IN (channel, status, room_type)))"""

DATE_BOUNDS = f"""
SELECT scope, min(moment) AS earliest, max(moment) AS latest
FROM (VALUES ('booked_on'), ('arrival'), ('departure'), ('all')) scopes (scope)
LEFT JOIN (FROM ({CLEAN_BOOKINGS}) UNPIVOT (moment FOR name IN (booked_on, arrival, departure)))
    ON scope IN (name, 'all')
GROUP BY scope"""
