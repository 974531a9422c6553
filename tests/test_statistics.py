import bisect
import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, rand

from nightbook.functions.shapiro import shapiro_wilk
from nightbook.operators import quality, sampling
from nightbook.operators.correlation import correlation_matrix
from nightbook.operators.distribution import Distribution, histograms
from nightbook.operators.frequencies import value_counts
from nightbook.operators.profiling import TableProfile
from nightbook.plans import profiling, profiling_sql
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    assert_tables_equal,
    index_by_key,
    make_df,
    collect_records,
    run_sql,
    settings,
)

COLUMNS = {
    "skewed": [1, 2, 2, 3, 7, 20],
    "constant": [0.1] * 6,
    "three": [1, 2, 4, None, None, math.nan],
    "one": [5, None, None, None, None, None],
    "no.values": [None] * 6,
}


@pytest.fixture(scope="module")
def examples(spark):
    schema = ", ".join(f"`{name}` double" for name in COLUMNS)
    return Distribution.of(
        make_df(spark, zip(*COLUMNS.values()), schema), list(COLUMNS)
    )


def test_moments_of_small_samples_and_constant_columns(examples):
    moments = index_by_key(examples.moment_summary(), "column_name")
    shape_stats = {
        name: (row["stddev"], row["skewness"], row["kurtosis"])
        for name, row in moments.items()
    }
    assert shape_stats["skewed"][1:] == pytest.approx((2.043782, 4.217913))
    assert shape_stats["constant"] == (0, 0, 0)
    assert shape_stats["three"] == (
        pytest.approx(1.527525),
        pytest.approx(0.935220),
        None,
    )
    assert shape_stats["one"] == shape_stats["no.values"] == (None, None, None)
    assert moments["three"]["null_pct"] == 50


def test_box_plot_statistics(examples):
    box_stats = index_by_key(examples.box_stats(), "column_name")
    assert list(box_stats["skewed"].values()) == ["skewed", 2, 2.5, 6, 1, 7, 0, 1]
    assert list(box_stats["no.values"].values()) == ["no.values", *[None] * 5, 0, 0]
    assert_rows_equal(examples.outlier_values(), [("skewed", "high", 20.0, 1)])


def test_box_stats_job_writes_outliers(spark, awkward_dir, tmp_path):
    profiling.box_stats(spark, awkward_dir, tmp_path)
    outliers_df = spark.read.parquet(str(tmp_path / "box_outliers"))
    assert_tables_equal(outliers_df, run_sql(awkward_dir, profiling_sql.BOX_OUTLIERS))


def test_decimals_on_iqr_fence_or_bin_edge_are_compared_exactly(spark):
    # In double precision, 0.3 + 1.5 * (0.3 - 0.1) is just below 0.6.
    amounts = [(Decimal(text),) for text in ("0.1", "0.1", "0.3", "0.3", "0.6")]
    counts_df = value_counts(
        make_df(spark, amounts, "amount decimal(18,2)"), ["amount"]
    )
    assert_rows_equal(
        Distribution(counts_df).iqr_outliers(), [("amount", -0.2, 0.6, 0, 0.0)]
    )
    nonempty_bins_df = histograms(counts_df).filter("value_count > 0")
    assert_rows_equal(
        nonempty_bins_df.select("bin_no", "value_count"), [(1, 2), (21, 2), (50, 1)]
    )


def test_statistics_do_not_overflow_on_extreme_values(spark):
    max_decimal = Decimal("9999999999999999.99")
    df = make_df(
        spark,
        [(2**63 - 1, max_decimal), (-(2**63), -max_decimal)],
        "n long, amount decimal(18,2)",
    )
    for columns in (["n"], ["n", "amount"]):
        counts_df = value_counts(df, columns)
        box_stats = index_by_key(Distribution(counts_df).box_stats(), "column_name")[
            "n"
        ]
        assert (box_stats["q1"], box_stats["whisker_high"]) == (-(2.0**62), 2.0**63)
        nonempty_bins_df = histograms(counts_df).filter(
            "column_name = 'n' AND value_count > 0"
        )
        assert_rows_equal(nonempty_bins_df.select("bin_no"), [(1,), (50,)])


def test_statistics_per_key_match_pandas_across_partitions(spark):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random(3000) < 1 / 3, 1e9, 1e9 + rng.lognormal(3, 1, 3000).round(1)
    )
    pdf = pd.DataFrame({"hotel": rng.choice([1, 1, 1, 2, 3], 3000), "x": values})
    with settings(spark, CLUSTER_LIKE_CONF):
        distribution = Distribution.of(spark.createDataFrame(pdf), ["x"], ["hotel"])
        summaries = index_by_key(distribution.describe_numeric(), "hotel")
        tail_quantiles = index_by_key(distribution.quantiles({"p999": 0.999}), "hotel")
    for hotel, x in pdf.groupby("hotel")["x"]:
        assert list(summaries[hotel].values())[2:] == pytest.approx(
            list(x.describe()), rel=1e-9
        )
        assert tail_quantiles[hotel]["p999"] == pytest.approx(
            x.quantile(0.999), rel=1e-14
        )


def test_correlation_uses_pairwise_deletion_and_is_numerically_stable(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(0, 50, 500).astype(float)
    pdf = pd.DataFrame({"a": a, "b": a + rng.integers(0, 50, 500)})
    pdf["steps"] = np.arange(500.0) // 125
    pdf["flat_beside_b"] = np.where(a < 10, a, 0.1)
    pdf.loc[a < 10, "b"] = np.nan
    expected = pdf.corr()
    with settings(spark, CLUSTER_LIKE_CONF):
        shifted_df = spark.createDataFrame(pdf.assign(a=a + 1e9))
        matrix = index_by_key(
            correlation_matrix(shifted_df, list(pdf)), "column_a", "column_b"
        )
    for (x, y), row in matrix.items():
        assert row["pair_count"] == len(pdf[[x, y]].dropna())
        if {x, y} == {"b", "flat_beside_b"}:
            assert row["correlation"] is None
        else:
            assert row["correlation"] == pytest.approx(expected[x][y], abs=1e-8)
    assert matrix["a", "a"]["correlation"] == 1


def test_rows_differing_only_in_nulls_or_field_boundaries_are_not_duplicates(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a:1", "b"),
        ("a", "1:b"),
        ("-", None),
    ]
    df = make_df(spark, rows + [(None, None)] * 3, "x string, y string")
    assert_rows_equal(quality.duplicate_row_count(df), [(10, 8, 2)])


def get_sampled_values(sample_df):
    values_by_column = {}
    for row in sorted(collect_records(sample_df), key=lambda row: row["draw_no"]):
        values_by_column.setdefault(row["column_name"], []).append(row["value"])
        assert row["draw_no"] == len(values_by_column[row["column_name"]])
    return values_by_column


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_sample_matches_population_distribution_and_is_used_by_normality_test(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    population = index_by_key(
        run_sql(data_dir, profiling_sql.CONTINUOUS_VALUES), "column_name"
    )
    samples = get_sampled_values(profiling.bounded_sample(spark, data_dir))
    assert samples.keys() == population.keys()
    for name, sample in samples.items():
        values = population[name]["sorted_values"]
        sorted_sample = sorted(sample)
        assert len(sample) == min(1000, len(values))
        assert Counter(sample) <= Counter(values)
        for value in set(values):
            population_cdf = bisect.bisect(values, value) / len(values)
            assert bisect.bisect(sorted_sample, value) / len(sample) == pytest.approx(
                population_cdf, abs=0.08
            )

    results = index_by_key(profiling.normality_test(spark, data_dir), "column_name")
    assert len(results) == 10
    for name, row in results.items():
        w, p_value = shapiro_wilk(np.array(samples.get(name, [])))
        is_normal = None if w is None else p_value > 0.05
        assert list(row.values()) == [
            name,
            len(samples.get(name, [])),
            w,
            p_value,
            is_normal,
        ]


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(5000).select((col("id") % 700).alias("x"))
    baseline = get_sampled_values(
        sampling.bounded_sample(Distribution.of(df, ["x"]), size=50)
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        shuffled = Distribution.of(df.orderBy(rand(1)), ["x"])
        assert (
            get_sampled_values(sampling.bounded_sample(shuffled, size=50)) == baseline
        )
        assert (
            get_sampled_values(sampling.bounded_sample(shuffled, size=50, seed=1))
            != baseline
        )


def test_normality_of_small_samples_and_constant_columns(examples):
    results = index_by_key(sampling.normality_test(examples), "column_name")
    assert (results["three"]["w"], results["three"]["p_value"]) == pytest.approx(
        (27 / 28, 0.636887)
    )
    assert [results[name]["w"] for name in ("constant", "one", "no.values")] == [
        None
    ] * 3


def test_shapiro_wilk_matches_example_from_original_paper():
    body_weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    result = shapiro_wilk(np.array(body_weights))
    assert result == pytest.approx((0.7888, 0.0067), abs=1e-4)


@pytest.mark.parametrize("size", [4, 5, 8, 12, 60, 1000])
def test_shapiro_wilk_false_positive_rate_matches_significance_level(size):
    samples = np.random.default_rng(size).normal(size=(2000, size))
    rejection_rate = np.mean([shapiro_wilk(sample)[1] <= 0.05 for sample in samples])
    assert rejection_rate == pytest.approx(0.05, abs=0.015)


def test_profile_report_includes_values_text_statistics_and_warnings(spark):
    rows = [(n, "ab" if n else " ", n - 2 if n < 9 else None, 7) for n in range(10)]
    report_df = TableProfile(
        make_df(spark, rows, "row_id int, note string, n int, flat int")
    ).report()
    report_rows = index_by_key(report_df, "column_name", "section", "position")

    def get_section(*section_key):
        sorted_rows = [
            row for key, row in sorted(report_rows.items()) if key[:2] == section_key
        ]
        return [(row["item"], row["figure"]) for row in sorted_rows]

    assert get_section("note", "frequent_values") == [("ab", 9), (" ", 1)]
    assert [metric for _, metric in get_section("note", "text")] == [1, 1.9, 2, 1]
    assert [item for item, _ in get_section("n", "lowest_values")] == [
        "-2",
        "-1",
        "0",
        "1",
        "2",
    ]
    assert [item for item, _ in get_section("n", "highest_values")] == [
        "6",
        "5",
        "4",
        "3",
        "2",
    ]
    assert dict(get_section("n", "quantiles"))["p95"] == pytest.approx(5.6)
    assert sum(count for _, count in get_section("n", "histogram")) == 9
    expected_warnings = {
        "missing_values": 10,
        "all_unique": 9,
        "many_zeros": 1,
        "negative_values": 2,
    }
    assert dict(get_section("n", "warnings")) == expected_warnings
    assert get_section("flat", "warnings") == [("constant", 10)]
    assert get_section("row_id", "warnings") == [("all_unique", 10)]
    assert get_section("note", "warnings") == [("dominant_value", 90)]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_profile_report_matches_profile_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report_df = profiling.profile_report(spark, data_dir)
    metrics_df = report_df.filter(
        col("section").isin("overview", "statistics", "quantiles")
    )
    metrics = {
        key: row["figure"]
        for key, row in index_by_key(metrics_df, "column_name", "item").items()
    }
    for row in collect_records(run_sql(data_dir, profiling_sql.PROFILE_TABLE)):
        for item in ("missing_count", "distinct_count", "zero_count", "mean", "median"):
            assert metrics.get((row["column_name"], item)) == pytest.approx(row[item])
