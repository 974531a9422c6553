"""DuckDB reference SQL for the hotels that cannot be forecast."""

from nightbook.plans.occupancy_sql import ADJUSTED_OCCUPANCY

UNFORECASTABLE_HOTELS = f"""
SELECT property_id, max(stay_date) AS last_date,
    CASE WHEN count(stay_date) = 0 THEN 'no_history'
        WHEN count(stay_date) < 15 THEN 'short_history'
        WHEN count(DISTINCT isodow(stay_date)) FILTER (guests != 0) < 7
            THEN 'weekday_without_guests' END AS obstacle
FROM (SELECT DISTINCT property_id FROM reservations)
LEFT JOIN ({ADJUSTED_OCCUPANCY}) USING (property_id)
GROUP BY property_id
HAVING obstacle IS NOT NULL"""
