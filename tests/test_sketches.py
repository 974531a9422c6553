import math

import pytest
from pyspark.sql.functions import expr, rand

from nightbook.operators import sketches
from nightbook.plans import inputs, profiling, profiling_sql, reports, reports_sql
from tests.support import assert_tables_equal, index_by_key, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimates, exact, column):
    assert estimates.keys() == exact.keys()
    for key, row in exact.items():
        expected = pytest.approx(row[column], rel=0.05, abs=2) if row[column] else 0
        assert estimates[key] == row | {column: expected}


def test_approx_distinct_counts(spark, data_dir):
    estimates = index_by_key(
        profiling.approx_distinct_counts(spark, data_dir), "column_name"
    )
    exact = index_by_key(
        run_sql(data_dir, profiling_sql.DISTINCT_COUNTS), "column_name"
    )
    assert_estimates_close(estimates, exact, "distinct_count")


def test_approx_unique_bookings(spark, data_dir):
    keys = ("channel", "booking_month")
    estimates = index_by_key(reports.approx_unique_bookings(spark, data_dir), *keys)
    exact = index_by_key(run_sql(data_dir, reports_sql.UNIQUE_BOOKINGS_BY_MONTH), *keys)
    assert_estimates_close(estimates, exact, "unique_bookings")


def test_large_distinct_counts_are_invariant_to_order_partitioning_and_duplicates(
    spark,
):
    cardinalities = [300, 1500, 1600, 20_000, 200_000]
    df = spark.range(200_000, numPartitions=1).select(
        [expr(f"id % {n} AS n{n}") for n in cardinalities]
    )
    baseline_df = sketches.approx_distinct_counts(df).drop("value_count")
    assert [row[1] for row in baseline_df.collect()] == pytest.approx(
        cardinalities, rel=0.03
    )
    for variant_df in (df.sortWithinPartitions(rand(1)), df.union(df).repartition(100)):
        assert_tables_equal(
            sketches.approx_distinct_counts(variant_df).drop("value_count"), baseline_df
        )


def test_approx_frequent_values(spark, data_dir):
    total_rows = inputs.reservations(spark, data_dir).count()
    estimates = index_by_key(
        profiling.approx_frequent_values(spark, data_dir), "column_name", "value"
    )
    exact = index_by_key(
        run_sql(data_dir, profiling_sql.CATEGORY_COUNTS), "column_name", "value"
    )
    counts = {
        key: row["row_count"] for key, row in exact.items() if row["value"] is not None
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * total_rows
    } <= estimates.keys()
    for key, row in estimates.items():
        assert counts[key] >= 0.005 * total_rows
        assert abs(row["row_count"] - counts[key]) <= 0.005 * total_rows


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS x"
    )
    df = spark.range(500_000, numPartitions=70).selectExpr(value_expr)
    estimates = [
        tuple(row) for row in sketches.approx_frequent_values(df, ["x"]).collect()
    ]
    assert estimates == [("x", "-1", pytest.approx(5000, abs=2500))]


def test_approx_iqr_outliers(spark, data_dir):
    estimates = index_by_key(
        profiling.approx_iqr_outliers(spark, data_dir), "column_name"
    )
    population = index_by_key(
        run_sql(data_dir, profiling_sql.CONTINUOUS_VALUES), "column_name"
    )
    assert len(estimates) == 10
    for name, row in estimates.items():
        if name not in population:
            assert list(row.values()) == [name, 0, None, None, None, 0]
            continue
        values = population[name]["sorted_values"]
        n = len(values)
        for quartile, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            min_rank = max(math.floor((p - 0.001) * n), 1)
            max_rank = min(math.ceil((p + 0.001) * n) + 1, n)
            assert values[min_rank - 1] <= row[quartile] <= values[max_rank - 1]
        margin = 1.5 * (row["q3"] - row["q1"])
        outlier_count = sum(
            not row["q1"] - margin <= value <= row["q3"] + margin for value in values
        )
        assert (row["value_count"], row["outlier_count"]) == (n, outlier_count)


def test_approx_quartiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000, numPartitions=40).selectExpr("id * 7919 % 1000000 AS x")
    row = sketches.approx_iqr_outliers(df, ["x"]).first()
    assert (row.q1, row.median, row.q3) == pytest.approx(
        (250_000, 500_000, 750_000), abs=1000
    )
    assert (row.value_count, row.outlier_count) == (1_000_000, 0)
