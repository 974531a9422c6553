"""Regression tests for the physical plan properties that scalability depends on."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from nightbook.operators import joins, series
from nightbook.operators.filters import BookingFilter
from nightbook.plans import (
    features,
    inputs,
    occupancy,
    profiling,
    quality,
    reports,
    runs,
    serving,
    stages,
)
from nightbook.sources.workspace import Workspace
from tests.support import settings


def get_executed_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange\b", get_executed_plan(df)))


def test_cleaning_and_enrichment_avoid_shuffles_and_parse_each_date_once(
    spark, small_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        enriched_df = inputs.enriched(spark, small_dir)
        assert count_shuffles(enriched_df) == 0
    assert get_executed_plan(enriched_df).count("RLIKE") == 3


def test_dimension_over_size_limit_is_not_broadcast(spark):
    fact_df = spark.range(10).toDF("key")
    large_dim_df = spark.range(10**9).toDF("key")
    assert "Broadcast" not in get_executed_plan(
        joins.join_dimension(fact_df, large_dim_df, "key")
    )


def test_occupancy_prunes_columns_and_partially_aggregates_before_first_shuffle(
    spark, small_dir
):
    plan = get_executed_plan(occupancy.daily_occupancy(spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    stay_columns = [
        "property_id",
        "arrival",
        "departure",
        "adults",
        "children",
        "status_id",
    ]
    assert scanned_columns == [*stay_columns, "alt_adults", "alt_children"]
    assert "partial_sum" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "query",
    [
        occupancy.adjusted_occupancy_by_channel,
        features.forecast_calendar,
        features.holdout_scaled_features,
        features.latest_sequence,
        features.weekday_adult_share,
    ],
)
def test_series_queries_use_two_shuffles_and_no_joins_or_python_udfs(
    spark, small_dir, query
):
    result_df = query(spark, small_dir)
    assert count_shuffles(result_df) == 2
    assert not re.search("Join|Python|Arrow", get_executed_plan(result_df))


def test_repartition_by_series_keeps_parallelism_after_shuffle_on_same_keys(
    spark, small_dir
):
    repartitioned_df = series.repartition_by_series(
        inputs.load_hotel_series(spark, small_dir), ["property_id"]
    )
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() > 4


@pytest.mark.parametrize(
    "query",
    [
        quality.completeness,
        quality.date_ranges,
        quality.duplicate_row_count,
        profiling.approx_distinct_counts,
        profiling.correlation_matrix,
        profiling.describe_categorical,
        reports.date_bounds,
        serving.compare_model_versions,
    ],
)
def test_multi_column_and_multi_model_queries_use_single_scan(spark, small_dir, query):
    assert get_executed_plan(query(spark, small_dir)).count("FileScan") == 1


def test_top_values_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(profiling.top_values(spark, small_dir)),
    )


def test_requests_are_parsed_once_and_not_shuffled(spark, small_dir):
    validated_df = serving.validate_requests(spark, small_dir)
    assert (
        get_executed_plan(validated_df).count("from_json"),
        count_shuffles(validated_df),
    ) == (1, 0)


def test_booking_filter_uses_predicate_pushdown_and_partition_pruning(spark, small_dir):
    stored_df = stages.store_enriched(
        Workspace(spark), inputs.enriched(spark, small_dir)
    )
    plan = get_executed_plan(
        BookingFilter(date(2019, 10, 15), date(2020, 1, 5), ["MAYORISTA"]).apply(
            stored_df
        )
    )
    assert re.search(r"PushedFilters: .*EqualTo\(channel,MAYORISTA\)", plan)
    assert re.search(r"PartitionFilters: \[[^]]*>= 2019-10-01[^]]*<= 2020-01-05", plan)


def test_approx_distinct_counts_does_not_coalesce_input_partitions(spark, small_dir):
    assert "Coalesce" not in get_executed_plan(
        profiling.approx_distinct_counts(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("run", "module", "reader", "most"),
    [
        (runs.dashboard_run, stages, "store_enriched", 4),
        (runs.exploration_run, inputs, "reservations", 7),
    ],
)
def test_runs_stay_within_max_input_scans(
    spark, small_dir, monkeypatch, run, module, reader, most
):
    original_reader = getattr(module, reader)
    rows_read = spark.sparkContext.accumulator(0)
    row_counts = []
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def counting_reader(*args):
        df = original_reader(*args)
        row_counts.append(df.count())
        return df.filter(count_row_udf())

    monkeypatch.setattr(module, reader, counting_reader)
    run(spark, small_dir)
    assert row_counts[0] <= rows_read.value <= most * row_counts[0]
