"""DuckDB SQL reference queries for the outputs of the end-to-end pipelines."""

from collections.abc import Mapping

from nightbook.plans import (
    bookings_sql,
    features_sql,
    occupancy_sql,
    profiling_sql,
    quality_sql,
    reports_sql,
)
from nightbook.plans.quality_sql import union_all


def _row_counts_sql(label: str, tables: Mapping[str, str]) -> str:
    return union_all(
        f"SELECT '{name}' AS {label}, count(*) AS row_count FROM ({sql})"
        for name, sql in tables.items()
    )


_PREPARED_TABLES = {
    "clean_bookings": bookings_sql.CLEAN_BOOKINGS,
    "enrich_bookings": bookings_sql.ENRICHED_BOOKINGS,
    "adjusted_occupancy": occupancy_sql.ADJUSTED_OCCUPANCY,
    "occupancy_features": features_sql.OCCUPANCY_FEATURES,
}

_TRAINABLE_HOTELS = f"""
SELECT DISTINCT property_id FROM ({features_sql.TRAINING_SET}) WHERE split = 'fit'"""

PREPARED_ROWS_AND_GUESTS = union_all(
    f"""SELECT '{name}' AS stage, property_id, count(*) AS row_count,
        coalesce(sum(guests), 0)::BIGINT AS guests
    FROM ({sql}) GROUP BY property_id""" for name, sql in _PREPARED_TABLES.items()
)

STAGE_ROW_COUNTS = _row_counts_sql(
    "stage",
    {
        **_PREPARED_TABLES,
        "feature_scaler": features_sql.FEATURE_SCALER,
        "train_forecaster": _TRAINABLE_HOTELS,
        "evaluate_forecaster": _TRAINABLE_HOTELS,
    },
)

DASHBOARD_ROW_COUNTS = _row_counts_sql(
    "report",
    {
        "executive_summary": reports_sql.EXECUTIVE_SUMMARY,
        "bookings_by_date": reports_sql.BOOKINGS_BY_DATE,
        "nights_by_room_type": reports_sql.NIGHTS_BY_ROOM_TYPE,
        "revenue_by_room_type": reports_sql.REVENUE_BY_ROOM_TYPE,
        "stay_length_histogram": reports_sql.STAY_LENGTH_HISTOGRAM,
        "guest_composition": reports_sql.GUEST_COMPOSITION,
        "bookings_by_country": reports_sql.BOOKINGS_BY_COUNTRY,
        "channel_summary": reports_sql.CHANNEL_SUMMARY,
        "top_channel_trend": reports_sql.TOP_CHANNEL_TREND,
        "facet_values": reports_sql.FACET_VALUES,
        "date_bounds": reports_sql.DATE_BOUNDS,
    },
)

EXPLORATION_TABLES = {
    "schema_summary": quality_sql.SCHEMA_SUMMARY,
    "describe_numeric": profiling_sql.DESCRIBE_NUMERIC,
    "describe_categorical": profiling_sql.DESCRIBE_CATEGORICAL,
    "duplicate_row_count": quality_sql.DUPLICATE_ROW_COUNT,
    "top_values": profiling_sql.TOP_VALUES,
    "box_stats": profiling_sql.BOX_STATS,
    "date_ranges": quality_sql.DATE_RANGES,
    "correlation_matrix": profiling_sql.CORRELATION_MATRIX,
    "channel_name_mapping": quality_sql.CHANNEL_NAME_MAPPING,
    "channel_name_conflicts": quality_sql.CHANNEL_NAME_CONFLICTS,
    "top_channel_pairs": quality_sql.TOP_CHANNEL_PAIRS,
    "rule_violations": quality_sql.RULE_VIOLATIONS,
    "clean_bookings_exploratory": bookings_sql.CLEAN_BOOKINGS_EXPLORATORY,
    "negative_counts": quality_sql.NEGATIVE_COUNTS,
    "completeness": quality_sql.COMPLETENESS,
    "moment_summary": profiling_sql.MOMENT_SUMMARY,
    "iqr_outliers": profiling_sql.IQR_OUTLIERS,
    "profile_table": profiling_sql.PROFILE_TABLE,
    "exploratory_occupancy": occupancy_sql.EXPLORATORY_OCCUPANCY,
}

# The normality test has no SQL equivalent, but it covers the same columns as the moment summary.
EXPLORATION_ROW_COUNTS = _row_counts_sql(
    "report", {**EXPLORATION_TABLES, "normality_test": profiling_sql.MOMENT_SUMMARY}
)
