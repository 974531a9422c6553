"""DuckDB SQL equivalents of the profiling statistics for raw and cleaned reservations."""

from collections.abc import Sequence

from nightbook.plans.bookings_sql import EXPLORATORY_BOOKINGS
from nightbook.plans.quality_sql import union_all
from nightbook.schemas import (
    BOOKING_COLUMNS,
    BOOKING_DATE_COLUMNS,
    BOOKING_MEASURES,
    CONTINUOUS_MEASURES,
    RAW_MEASURES,
    RESERVATIONS,
    TEXT_COLUMNS,
)

_RAW_RESERVATIONS = "SELECT * FROM reservations"
_CATEGORY_COLUMNS = [
    *(column for column in RESERVATIONS.names if column.endswith("_id")),
    *TEXT_COLUMNS,
]


def _unpivot_sql(source_query: str, columns: Sequence[str], sql_type: str) -> str:
    """Build a query that unpivots ``columns`` into ``(column_name, v)`` rows, keeping nulls."""
    cast_exprs = ", ".join(f"{column}::{sql_type}" for column in columns)
    return f"SELECT unnest({list(columns)}) AS column_name, unnest([{cast_exprs}]) AS v FROM ({source_query})"


def _unpivot_outer_sql(
    source_query: str, columns: Sequence[str], sql_type: str = "DOUBLE"
) -> str:
    """Like ``_unpivot_sql``, but emit one placeholder row per column when the source is empty.

    The added ``is_cell`` flag is true for source values and null for placeholders.
    """
    return f"""
SELECT column_name, v, is_cell
FROM (SELECT unnest({list(columns)}) AS column_name)
LEFT JOIN (SELECT *, true AS is_cell FROM ({_unpivot_sql(source_query, columns, sql_type)}))
    USING (column_name)"""


def _fenced(source_query: str, columns: Sequence[str]) -> str:
    return f"""
WITH cells AS ({_unpivot_outer_sql(source_query, columns)})
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM cells
JOIN (SELECT column_name, {_QUARTILES} FROM cells GROUP BY column_name) USING (column_name)"""


_QUARTILES = (
    "quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3"
)
_NULL_PCT = "(count(is_cell) - count(v)) / nullif(count(is_cell), 0) * 100"

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS stddev,
    min(v) AS minimum, {_QUARTILES}, max(v) AS maximum
FROM ({_unpivot_outer_sql(_RAW_RESERVATIONS, RAW_MEASURES)})
GROUP BY column_name"""

DESCRIBE_CATEGORICAL = f"""
SELECT column_name, sum(n)::BIGINT AS value_count, count(v) AS distinct_count,
    first(v ORDER BY n DESC, v) AS top_value, nullif(max(n), 0) AS top_count
FROM (
    SELECT column_name, v, count(v) AS n
    FROM ({_unpivot_outer_sql(_RAW_RESERVATIONS, _CATEGORY_COLUMNS, "VARCHAR")}) GROUP BY column_name, v)
GROUP BY column_name"""

CATEGORY_COUNTS = f"""
SELECT column_name, v AS value, count(*) AS row_count
FROM ({_unpivot_sql(_RAW_RESERVATIONS, _CATEGORY_COLUMNS[:12], "VARCHAR")})
GROUP BY ALL"""

TOP_VALUES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value)::INT AS rank,
    value, row_count
FROM ({CATEGORY_COUNTS})
QUALIFY rank <= 20"""

BOX_STATS = f"""
SELECT column_name, q1, median, q3,
    least(min(v) FILTER (v >= lower_fence), q1) AS whisker_low,
    greatest(max(v) FILTER (v <= upper_fence), q3) AS whisker_high,
    count(*) FILTER (v < lower_fence) AS outliers_low,
    count(*) FILTER (v > upper_fence) AS outliers_high
FROM ({_fenced(_RAW_RESERVATIONS, RAW_MEASURES)})
GROUP BY column_name, q1, median, q3"""

BOX_OUTLIERS = f"""
SELECT column_name, if(v < lower_fence, 'low', 'high') AS side, v AS value, count(*) AS frequency
FROM ({_fenced(_RAW_RESERVATIONS, RAW_MEASURES)})
WHERE v NOT BETWEEN lower_fence AND upper_fence
GROUP BY ALL"""

CORRELATION_MATRIX = union_all(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS pair_count,
        CASE WHEN min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}) THEN corr({col_a}, {col_b}) END AS correlation
    FROM reservations WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL"""
    for col_a in RAW_MEASURES
    for col_b in RAW_MEASURES
)

CONTINUOUS_VALUES = f"""
SELECT column_name, list(v ORDER BY v) AS sorted_values
FROM ({_unpivot_sql(EXPLORATORY_BOOKINGS, CONTINUOUS_MEASURES, "DOUBLE")})
WHERE v IS NOT NULL
GROUP BY column_name"""

MOMENT_SUMMARY = f"""
SELECT column_name, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS stddev,
    min(v) AS minimum, max(v) AS maximum,
    CASE WHEN count(v) >= 3 THEN if(min(v) = max(v), 0, skewness(v)) END AS skewness,
    CASE WHEN count(v) >= 4 THEN if(min(v) = max(v), 0, kurtosis(v)) END AS kurtosis,
    {_NULL_PCT} AS null_pct
FROM ({_unpivot_outer_sql(EXPLORATORY_BOOKINGS, CONTINUOUS_MEASURES)})
GROUP BY column_name"""

IQR_OUTLIERS = f"""
SELECT column_name, lower_fence, upper_fence,
    count(*) FILTER (v NOT BETWEEN lower_fence AND upper_fence) AS outlier_count,
    outlier_count / nullif(count(is_cell), 0) * 100 AS outlier_pct
FROM ({_fenced(EXPLORATORY_BOOKINGS, CONTINUOUS_MEASURES)})
GROUP BY column_name, lower_fence, upper_fence"""

COLUMN_HISTOGRAMS = f"""
WITH cents AS (
    SELECT column_name, (v * 100)::HUGEINT AS v
    FROM ({_unpivot_sql(EXPLORATORY_BOOKINGS, BOOKING_MEASURES, "DECIMAL(22, 2)")}) WHERE v IS NOT NULL),
bins AS (
    SELECT column_name, min(v) AS low, max(v) - min(v) AS span,
        unnest(generate_series(1, if(min(v) = max(v), 1, 50)))::INT AS bin_no
    FROM cents GROUP BY column_name)
SELECT bins.column_name, bin_no,
    (low * 50 + span * (bin_no - 1)) / 5000 AS lower_edge,
    (low * 50 + span * bin_no) / 5000 AS upper_edge,
    count(v) AS value_count
FROM bins
LEFT JOIN cents ON cents.column_name = bins.column_name AND (v - low) * 50 >= span * (bin_no - 1)
    AND ((v - low) * 50 < span * bin_no OR bin_no = 50 OR span = 0)
GROUP BY bins.column_name, bin_no, low, span"""

PROFILE_TABLE = f"""
WITH general AS (
    SELECT column_name, count(is_cell) - count(v) AS missing_count, {_NULL_PCT} AS missing_pct,
        count(DISTINCT v) AS distinct_count, max(copies) AS top_count
    FROM (
        SELECT *, count(v) OVER (PARTITION BY column_name, v) AS copies
        FROM ({_unpivot_outer_sql(EXPLORATORY_BOOKINGS, BOOKING_COLUMNS, "VARCHAR")}))
    GROUP BY column_name),
numbers AS (
    SELECT column_name, count(*) FILTER (v = 0) AS zero_count, avg(v) AS mean,
        stddev_samp(v) AS stddev, min(v) AS minimum, median(v) AS median, max(v) AS maximum
    FROM ({_unpivot_outer_sql(EXPLORATORY_BOOKINGS, BOOKING_MEASURES)})
    GROUP BY column_name)
SELECT column_name,
    CASE WHEN suffix(column_name, '_id') THEN 'category'
        WHEN column_name IN {BOOKING_DATE_COLUMNS} THEN 'timestamp' ELSE 'numeric' END AS kind,
    * EXCLUDE (column_name)
FROM general LEFT JOIN numbers USING (column_name)"""

DISTINCT_COUNTS = union_all(
    f"""SELECT '{column}' AS column_name, count({column}) AS value_count,
        count(DISTINCT {column}) AS distinct_count
    FROM reservations""" for column in RESERVATIONS.names
)
