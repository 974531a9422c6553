"""Check that every job expressible in SQL matches its DuckDB reference query on the same input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nightbook.plans import (
    bookings,
    bookings_sql,
    features,
    features_sql,
    occupancy,
    occupancy_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    serving,
    serving_sql,
)
from tests.support import CLUSTER_LIKE_CONF, assert_tables_equal, run_sql

SQL_BY_JOB = {
    bookings.clean_bookings: bookings_sql.CLEAN_BOOKINGS,
    bookings.clean_bookings_exploratory: bookings_sql.CLEAN_BOOKINGS_EXPLORATORY,
    bookings.cleaning_audit: bookings_sql.CLEANING_AUDIT,
    bookings.enrich_bookings: bookings_sql.ENRICHED_BOOKINGS,
    bookings.export_bookings_csv: bookings_sql.EXPORTED_BOOKINGS,
    reports.executive_summary: reports_sql.EXECUTIVE_SUMMARY,
    reports.executive_summary_filtered: reports_sql.EXECUTIVE_SUMMARY_FILTERED,
    reports.kpi_labels_by_property: reports_sql.KPI_LABELS_BY_PROPERTY,
    reports.bookings_by_date: reports_sql.BOOKINGS_BY_DATE,
    reports.nights_by_room_type: reports_sql.NIGHTS_BY_ROOM_TYPE,
    reports.revenue_by_room_type: reports_sql.REVENUE_BY_ROOM_TYPE,
    reports.stay_length_histogram: reports_sql.STAY_LENGTH_HISTOGRAM,
    reports.guest_composition: reports_sql.GUEST_COMPOSITION,
    reports.bookings_by_country: reports_sql.BOOKINGS_BY_COUNTRY,
    reports.channel_summary: reports_sql.CHANNEL_SUMMARY,
    reports.channel_labels: reports_sql.CHANNEL_LABELS,
    reports.bookings_by_channel: reports_sql.BOOKINGS_BY_CHANNEL,
    reports.revenue_by_channel: reports_sql.REVENUE_BY_CHANNEL,
    reports.top_channel_trend: reports_sql.TOP_CHANNEL_TREND,
    reports.facet_values: reports_sql.FACET_VALUES,
    reports.date_bounds: reports_sql.DATE_BOUNDS,
    quality.schema_summary: quality_sql.SCHEMA_SUMMARY,
    quality.null_counts: quality_sql.NULL_COUNTS,
    quality.preview_rows: quality_sql.PREVIEW_ROWS,
    quality.date_ranges: quality_sql.DATE_RANGES,
    quality.validate_date_text: quality_sql.UNREADABLE_DATES,
    quality.duplicate_row_count: quality_sql.DUPLICATE_ROW_COUNT,
    quality.channel_name_mapping: quality_sql.CHANNEL_NAME_MAPPING,
    quality.channel_name_conflicts: quality_sql.CHANNEL_NAME_CONFLICTS,
    quality.top_channel_pairs: quality_sql.TOP_CHANNEL_PAIRS,
    quality.rule_violations: quality_sql.RULE_VIOLATIONS,
    quality.orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.negative_counts: quality_sql.NEGATIVE_COUNTS,
    quality.completeness: quality_sql.COMPLETENESS,
    profiling.describe_numeric: profiling_sql.DESCRIBE_NUMERIC,
    profiling.describe_categorical: profiling_sql.DESCRIBE_CATEGORICAL,
    profiling.top_values: profiling_sql.TOP_VALUES,
    profiling.box_stats: profiling_sql.BOX_STATS,
    profiling.box_outliers: profiling_sql.BOX_OUTLIERS,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.moment_summary: profiling_sql.MOMENT_SUMMARY,
    profiling.iqr_outliers: profiling_sql.IQR_OUTLIERS,
    profiling.column_histograms: profiling_sql.COLUMN_HISTOGRAMS,
    profiling.profile_table: profiling_sql.PROFILE_TABLE,
    occupancy.expand_stays: occupancy_sql.STAY_NIGHTS,
    occupancy.daily_occupancy: occupancy_sql.DAILY_OCCUPANCY,
    occupancy.net_daily_occupancy: occupancy_sql.NET_DAILY_OCCUPANCY,
    occupancy.interpolated_occupancy: occupancy_sql.INTERPOLATED_OCCUPANCY,
    occupancy.adjusted_occupancy: occupancy_sql.ADJUSTED_OCCUPANCY,
    occupancy.adjusted_occupancy_total: occupancy_sql.ADJUSTED_OCCUPANCY_TOTAL,
    occupancy.adjusted_occupancy_by_channel: occupancy_sql.ADJUSTED_OCCUPANCY_BY_CHANNEL,
    occupancy.exploratory_occupancy: occupancy_sql.EXPLORATORY_OCCUPANCY,
    occupancy.exploratory_occupancy_total: occupancy_sql.EXPLORATORY_OCCUPANCY_TOTAL,
    occupancy.level_shift_report: occupancy_sql.LEVEL_SHIFT_REPORT,
    features.occupancy_features: features_sql.OCCUPANCY_FEATURES,
    features.holiday_calendar: features_sql.HOLIDAY_CALENDAR,
    features.feature_scaler: features_sql.FEATURE_SCALER,
    features.training_set: features_sql.TRAINING_SET,
    features.holdout_scaled_features: features_sql.HOLDOUT_SCALED_FEATURES,
    features.weekday_adult_share: features_sql.WEEKDAY_ADULT_SHARE,
    features.forecast_calendar: features_sql.FORECAST_CALENDAR,
    serving.model_store: serving_sql.MODEL_WEIGHTS,
    serving.validate_requests: serving_sql.REQUEST_OUTCOMES,
}
JOBS_REQUIRING_BOOKINGS = (reports.executive_summary, bookings.export_bookings_csv)


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, because one small query leaves most cores idle."""
    cluster_session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        cluster_session.conf.set(name, value)
    inputs = {
        "realistic": (spark, medium_dir),
        "awkward": (cluster_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(query, tables):
        session, data_dir = inputs[tables]
        if tables == "empty" and query in JOBS_REQUIRING_BOOKINGS:
            with pytest.raises(ValueError, match="is empty"):
                query(session, data_dir)
        else:
            expected = run_sql(data_dir, SQL_BY_JOB[query])
            assert expected.num_rows or tables == "empty"
            assert_tables_equal(query(session, data_dir), expected)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case)
        for case in (test.callspec.params for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_JOB, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
