"""DuckDB SQL equivalents of the daily and adjusted occupancy series, built from one row per night."""

from nightbook.plans.bookings_sql import CLEAN_BOOKINGS, CLEAN_BOOKINGS_EXPLORATORY
from nightbook.schemas import HEADCOUNT_COLUMNS

_IN_PERIOD = "stay_date BETWEEN DATE '2019-02-13' AND DATE '2020-12-31'"
_BEFORE_SLUMP = "stay_date < DATE '2020-04-01'"
_IN_SLUMP = "stay_date BETWEEN DATE '2020-04-01' AND DATE '2020-12-31'"


def _explode_stays_sql(bookings_query: str) -> str:
    return f"""
SELECT *, arrival::DATE + (night_no - 1) AS stay_date
FROM (SELECT *, 0 AS everything, unnest(generate_series(1, nights))::INT AS night_no
      FROM ({bookings_query}))"""


def daily_occupancy_sql(bookings_query: str, keys: str = "property_id") -> str:
    """Build a query for the daily headcounts of cleaned bookings.

    Group by the constant key ``everything`` to get a single overall series.
    """
    sum_exprs = ", ".join(
        f"coalesce(sum({column}), 0)::BIGINT AS {column}"
        for column in HEADCOUNT_COLUMNS
    )
    return f"SELECT {keys}, stay_date, {sum_exprs} FROM ({_explode_stays_sql(bookings_query)}) GROUP BY ALL"


def _level_shift_sql(column: str, keys: str) -> str:
    base_mean = f"avg({column}) FILTER ({_BEFORE_SLUMP}) OVER (PARTITION BY {keys})"
    target_mean = f"avg({column}) FILTER ({_IN_SLUMP}) OVER (PARTITION BY {keys})"
    return f"{column} + if({_IN_SLUMP}, coalesce({base_mean} - {target_mean}, 0), 0)"


def _interpolate_gaps_sql(observed_query: str, keys: str, *measures: str) -> str:
    """Build a query that fills missing dates in each series by linear interpolation."""
    weight = (
        "coalesce((d.stay_date - a.known_on) / nullif(b.known_on - a.known_on, 0), 0)"
    )
    value_exprs = ", ".join(
        f"a.{column} + (b.{column} - a.{column}) * {weight} AS {column}"
        for column in measures
    )
    return f"""
WITH observed AS (SELECT *, stay_date AS known_on FROM ({observed_query}))
SELECT d.*, {value_exprs}, a.known_on = d.stay_date AS is_observed
FROM (
    SELECT {keys},
        unnest(generate_series(min(stay_date), max(stay_date), INTERVAL 1 DAY))::DATE AS stay_date
    FROM observed GROUP BY {keys}) d
ASOF JOIN observed a USING ({keys}, stay_date)
ASOF JOIN observed b
    ON {" AND ".join(f"d.{key} = b.{key}" for key in keys.split(", "))}
    AND d.stay_date <= b.stay_date"""


def _whole(column: str) -> str:
    is_half = f"abs({column} - floor({column}) - 0.5) <= 1e-9"
    return f"if({is_half}, 2 * round({column} / 2), round({column}))::BIGINT"


def adjusted_occupancy_sql(
    bookings_query: str, keys: str, period_filter: str = _IN_PERIOD
) -> str:
    """Build a query for level-shifted, interpolated occupancy on dates matching ``period_filter``."""
    observed_query = f"""
    SELECT {keys}, stay_date,
        {_level_shift_sql("guests", keys)} AS guests, {_level_shift_sql("adults", keys)} AS adults
    FROM ({daily_occupancy_sql(bookings_query, keys)}) WHERE {period_filter}"""
    return f"""
SELECT *, guests - adults AS children
FROM (
    SELECT {keys}, stay_date, {_whole("guests")} AS guests, {_whole("adults")} AS adults
    FROM ({_interpolate_gaps_sql(observed_query, keys, "guests", "adults")}))"""


def _exploratory_occupancy_sql(keys: str) -> str:
    observed_query = f"""
    SELECT {keys}, stay_date, guests, {_level_shift_sql("guests", keys)} AS shifted_guests
    FROM ({daily_occupancy_sql(CLEAN_BOOKINGS_EXPLORATORY, keys)}) WHERE {_IN_PERIOD}"""
    return _interpolate_gaps_sql(observed_query, keys, "guests", "shifted_guests")


STAY_NIGHTS = f"""
SELECT booking_id, property_id, night_no, stay_date, guests, adults, children
FROM ({_explode_stays_sql(CLEAN_BOOKINGS)})"""

DAILY_OCCUPANCY = daily_occupancy_sql(CLEAN_BOOKINGS)

NET_DAILY_OCCUPANCY = f"""
SELECT property_id, stay_date,
    coalesce(sum(guests) FILTER (NOT is_cancelled), 0)::BIGINT AS guests,
    coalesce(sum(rooms) FILTER (NOT is_cancelled), 0)::BIGINT AS rooms,
    coalesce(sum(guests) FILTER (is_cancelled), 0)::BIGINT AS cancelled_guests
FROM (
    SELECT *, EXISTS (
        FROM statuses s
        WHERE s.status_id IS NOT DISTINCT FROM n.status_id AND status = 'RESERVACION CANCELADA'
    ) AS is_cancelled
    FROM ({_explode_stays_sql(CLEAN_BOOKINGS)}) n)
GROUP BY ALL"""

INTERPOLATED_OCCUPANCY = _interpolate_gaps_sql(
    DAILY_OCCUPANCY, "property_id", *HEADCOUNT_COLUMNS
)

ADJUSTED_OCCUPANCY = adjusted_occupancy_sql(CLEAN_BOOKINGS, "property_id")

ADJUSTED_OCCUPANCY_TOTAL = f"""
SELECT * EXCLUDE (everything) FROM ({adjusted_occupancy_sql(CLEAN_BOOKINGS, "everything")})"""

ADJUSTED_OCCUPANCY_BY_CHANNEL = adjusted_occupancy_sql(
    f"SELECT * FROM ({CLEAN_BOOKINGS}) WHERE channel_id IS NOT NULL",
    "property_id, channel_id",
)

EXPLORATORY_OCCUPANCY = _exploratory_occupancy_sql("property_id")

EXPLORATORY_OCCUPANCY_TOTAL = (
    f"SELECT * EXCLUDE (everything) FROM ({_exploratory_occupancy_sql('everything')})"
)

LEVEL_SHIFT_REPORT = f"""
SELECT property_id, measure,
    (count(*) FILTER ({_BEFORE_SLUMP}))::INT AS base_days,
    (count(*) FILTER ({_IN_SLUMP}))::INT AS target_days,
    (max(stay_date) - min(stay_date) + 1 - count(*))::INT AS missing_days,
    sum(value) FILTER ({_BEFORE_SLUMP}) / base_days AS base_mean,
    sum(value) FILTER ({_IN_SLUMP}) / target_days AS target_mean,
    coalesce(base_mean - target_mean, 0) AS shift
FROM ({DAILY_OCCUPANCY}) UNPIVOT (value FOR measure IN (guests, adults, children))
WHERE {_IN_PERIOD}
GROUP BY property_id, measure"""
