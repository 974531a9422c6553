import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from nightbook.functions import labels
from nightbook.operators import joins, ordering, reports
from nightbook.operators.cleaning import clean_bookings
from nightbook.operators.filters import BookingFilter, filter_date_range, filter_facets
from nightbook.plans import reports as report_plans
from nightbook.plans import reports_sql
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    make_reservation,
    run_sql,
    settings,
)


def test_dimension_joins_are_positional_null_safe_and_fan_out_on_duplicate_keys(spark):
    raw_df = make_df(
        spark,
        [
            make_reservation(booking_id=n, status_id=s)
            for n, s in enumerate([1, None, 5])
        ],
    )
    enriched_df = joins.enrich_bookings(
        clean_bookings(raw_df),
        channels=make_df(spark, [], "a long, b string, c string"),
        statuses=make_df(
            spark, [(1, "", "x")] * 2 + [(None, "", "y")], "a long, b string, c string"
        ),
        room_types=make_df(spark, [], "a long, b string, c string, d long, e string"),
    )
    assert_rows_equal(
        enriched_df.select("booking_id", "status"),
        [(0, "x"), (0, "x"), (1, "y"), (2, None)],
    )


def test_date_range_ends_at_midnight(spark):
    timestamps = [
        datetime(2020, 1, 1),
        datetime(2020, 1, 2),
        datetime(2020, 1, 2, 15),
        None,
    ]
    df = make_df(spark, [(timestamp,) for timestamp in timestamps], "day timestamp_ntz")
    assert filter_date_range(df, "day", date(2020, 1, 1), date(2020, 1, 2)).count() == 2
    assert filter_date_range(df, "day", start=date(2020, 1, 2)).count() == 2
    assert filter_date_range(df, "day").count() == 3


def test_empty_facet_filter_matches_all_non_null_values(spark):
    df = make_df(spark, [("a",), ("a ",), ("A",), (None,)], "channel string")
    assert filter_facets(df, {"channel": []}).count() == 3
    assert_rows_equal(filter_facets(df, {"channel": ["a"]}), [("a",)])


def test_summary_returns_zeros_and_nulls_when_filter_matches_no_rows(
    spark, awkward_dir
):
    no_match_filter = BookingFilter(channels=["no such channel"])
    summary_df = report_plans.executive_summary(
        spark, awkward_dir, selection=no_match_filter
    )
    assert_rows_equal(summary_df, [(0, 0, 0, None, None, None, 0.0)])


def test_summary_filters_by_room_type_and_open_ended_date_range(spark, awkward_dir):
    booking_filter = BookingFilter(
        end=date(2020, 3, 1), room_types=["ROOM 1", "POR ASIGNAR"]
    )
    where_clause = "WHERE booked_on <= DATE '2020-03-01' AND room_type IN ('ROOM 1', 'POR ASIGNAR')"
    assert_tables_equal(
        report_plans.executive_summary_filtered(
            spark, awkward_dir, selection=booking_filter
        ),
        run_sql(awkward_dir, f"{reports_sql.EXECUTIVE_SUMMARY} {where_clause}"),
    )


def test_mean_guest_count_rounds_half_to_even(spark):
    df = make_df(
        spark,
        [(1, 1, 2), (1, 1, 3), (2, 1, 3), (2, 1, 4)],
        "k int, nights int, guests int",
    )
    assert_rows_equal(
        df.groupBy("k").agg(*reports.booking_averages()), [(1, 1.0, 2), (2, 1.0, 4)]
    )


def test_top_channel_ranking_includes_bookings_with_null_dates(spark):
    day = datetime(2020, 1, 1)
    rows = [
        ("b", None, 1),
        ("b", None, 2),
        ("b", day, None),
        ("a", day, 3),
        (None, day, 4),
    ]
    df = make_df(
        spark, rows, "channel string, booked_on timestamp_ntz, booking_id long"
    )
    assert_rows_equal(reports.top_channel_trend(df, k=1), [("b", day, 0)])


@pytest.mark.parametrize(
    ("figure", "label"),
    [
        (0.5, "$0"),
        (999, "$999"),
        (999.5, "$1,000"),
        (1050, "$1.1K"),
        (1250, "$1.2K"),
        (999_990, "$1000.0K"),
        (2_500_000_000, "$2500.0M"),
        (None, None),
    ],
)
def test_compact_currency_formatting(spark, figure, label):
    value = lit(figure).cast("double")
    assert (
        spark.range(1).select(labels.format_currency(value, compact=True)).first()[0]
        == label
    )


def test_number_formatting_matches_python_rounding(spark):
    numbers = [n / 2000 for n in range(-2000, 6000)] + [n / 20 for n in range(4000)]
    value = col("value")
    formatted_df = make_df(
        spark, [(number,) for number in numbers], "value double"
    ).select(
        value,
        labels.format_ratio(value),
        labels.format_percent(value),
        labels.format_currency(value),
    )
    for x, ratio, percentage, currency in formatted_df.collect():
        assert ratio == (f"{x:.2f}" if x > 1 else f"{x * 100:.1f}%")
        assert (percentage, currency) == (f"{x:.1f}%", f"${x:,.2f}")


def test_sorting_puts_nulls_and_unknown_categories_last(spark):
    df = make_df(spark, [("10",), (None,), ("x",), ("2",)], "label string")
    descending_df = ordering.sort_rows(df, ["-label"])
    assert [row[0] for row in descending_df.collect()] == ["x", "2", "10", None]
    category_sorted_df = ordering.sort_by_category(df, "label", ["2", "10"])
    assert [row[0] for row in category_sorted_df.collect()] == ["2", "10", "x", None]


def test_preview_of_small_table_includes_all_rows_in_head_and_tail(spark):
    preview_df = ordering.preview_rows(make_df(spark, [(None,), (1,)], "n int"), ["n"])
    assert_rows_equal(
        preview_df,
        [("head", 1, 1), ("head", 2, None), ("tail", 1, 1), ("tail", 2, None)],
    )


def test_running_total_handles_skewed_group_across_partitions(spark):
    rng = random.Random(1)
    rows = [("hot" if n % 5 else f"g{n % 3}", n, rng.randrange(9)) for n in range(600)]
    df = make_df(spark, rng.sample(rows, len(rows)), "g string, n int, w int")
    expected = []
    for g, n, w in sorted(rows):
        group_weights = {
            position: weight for group_key, position, weight in rows if group_key == g
        }
        preceding_sum = sum(
            weight for position, weight in group_weights.items() if position < n
        )
        expected.append((g, n, w, preceding_sum, sum(group_weights.values())))
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_rows_equal(
            ordering.add_running_total(df, col("w"), ["n"], ["g"]), expected
        )
