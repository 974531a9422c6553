"""DuckDB reference SQL for each hotel's features, scalers and sequences."""

from nightbook.operators.features import MODEL_FEATURES
from nightbook.plans.occupancy_sql import ADJUSTED_OCCUPANCY

HOLIDAY_CALENDAR = f"""
SELECT earliest + if(is_movable, (8 - isodow(earliest)) % 7, 0)::INT AS holiday_date, is_movable
FROM (
    SELECT make_date(year, unnest([1, 2, 3, 5, 9, 11, 12]), unnest([1, 1, 15, 1, 16, 15, 25]))
            AS earliest,
        unnest([false, true, true, false, false, true, false]) AS is_movable
    FROM (
        SELECT unnest(generate_series(year(min(stay_date)), year(max(stay_date)) + 1)) AS year
        FROM ({ADJUSTED_OCCUPANCY})))"""


def _snap_to_zero_sql(value: str) -> str:
    return f"if(abs({value}) <= 1e-12, 0, {value})"


def _calendar_features_sql(series_sql: str) -> str:
    return f"""
SELECT *, (isodow(stay_date) - 1)::INT AS weekday, month(stay_date)::INT AS month,
    dayofyear(stay_date)::INT AS day_of_year, (weekday >= 5)::INT AS is_weekend,
    {_snap_to_zero_sql("sin(2 * pi() * weekday / 7)")} AS weekday_sin,
    {_snap_to_zero_sql("cos(2 * pi() * weekday / 7)")} AS weekday_cos,
    {_snap_to_zero_sql("sin(2 * pi() * month / 12)")} AS month_sin,
    {_snap_to_zero_sql("cos(2 * pi() * month / 12)")} AS month_cos,
    (stay_date IN (SELECT holiday_date FROM ({HOLIDAY_CALENDAR})))::INT AS is_holiday
FROM ({series_sql})"""


OCCUPANCY_FEATURES = _calendar_features_sql(ADJUSTED_OCCUPANCY)

FORECAST_CALENDAR = _calendar_features_sql(f"""
WITH history AS ({ADJUSTED_OCCUPANCY})
SELECT property_id, stay_date, false AS is_future, guests, adults, children FROM history
UNION ALL
SELECT property_id, max(stay_date) + unnest(generate_series(1, 30))::INT, true, 0, 0, 0
FROM history GROUP BY property_id""")

WEEKDAY_ADULT_SHARE = f"""
SELECT property_id, (isodow(stay_date) - 1)::INT AS weekday,
    count(nullif(guests, 0))::INT AS day_count, avg(adults / nullif(guests, 0)) AS adult_share
FROM ({ADJUSTED_OCCUPANCY})
GROUP BY ALL"""

# One row per hotel, day and feature, labelled with the split the day belongs to as a target.
_FEATURE_VALUES = f"""
SELECT property_id, stay_date,
    CASE WHEN sample < 1 THEN 'none' WHEN sample > before_test THEN 'test'
        WHEN sample > 9 * before_test // 10 THEN 'validation' ELSE 'fit' END AS split,
    unnest({list(MODEL_FEATURES)}) AS feature, unnest(range(10))::INT AS position,
    unnest([{", ".join(MODEL_FEATURES)}]) AS value
FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY stay_date) - 15 AS sample,
        4 * (count(*) OVER (PARTITION BY property_id) - 15) // 5 AS before_test
    FROM ({OCCUPANCY_FEATURES}))"""

FEATURE_SCALER = f"""
SELECT property_id, feature, position, min(value) AS minimum, max(value) AS maximum
FROM ({_FEATURE_VALUES})
GROUP BY ALL"""


def _scale_values_sql(fitted_on: str) -> str:
    return f"""
SELECT *, {_snap_to_zero_sql("(value - low) / if(high = low, 1, high - low)")} AS scaled
FROM (
    SELECT *, min(value) FILTER ({fitted_on}) OVER own AS low,
        max(value) FILTER ({fitted_on}) OVER own AS high
    FROM ({_FEATURE_VALUES})
    WINDOW own AS (PARTITION BY property_id, feature))"""


HOLDOUT_SCALED_FEATURES = f"""
SELECT property_id, stay_date, feature, scaled
FROM ({_scale_values_sql("split != 'test'")})
WHERE split = 'test'"""

_SCALED_DAYS = f"""
SELECT property_id, stay_date, split, list(scaled ORDER BY position) AS vector
FROM ({_scale_values_sql("true")})
GROUP BY property_id, stay_date, split"""

TRAINING_SET = f"""
SELECT property_id, stay_date AS target_date, split,
    list(vector) OVER (
        PARTITION BY property_id ORDER BY stay_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS x,
    vector[1] AS y
FROM ({_SCALED_DAYS})
QUALIFY split != 'none'"""

LATEST_MODEL_INPUT = f"""
SELECT property_id, max(stay_date) AS last_date, list(vector ORDER BY stay_date)[-15:] AS x
FROM ({_SCALED_DAYS})
GROUP BY property_id
HAVING count(*) >= 15"""
