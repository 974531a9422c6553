from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, lit

from nightbook.functions.calendar import Holidays, is_holiday
from nightbook.functions.numbers import round_half_even
from nightbook.operators import features, occupancy, scaling, sequences, series
from nightbook.plans import inputs
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    collect_records,
)

BOOKINGS_SCHEMA = (
    "arrival timestamp_ntz, nights long, guests long, adults long, children long"
)
SERIES_SCHEMA = "stay_date date, guests long"


def march(day: int) -> date:
    return date(2020, 3, 1) + timedelta(days=day - 1)


def make_features_df(spark, num_days: int):
    guests = (col("id") * 7 % 11).alias("guests")
    stay_date = date_add(lit(date(2019, 2, 13)), col("id").cast("int")).alias(
        "stay_date"
    )
    df = spark.range(num_days).select(lit(1).alias("property_id"), stay_date, guests)
    adults_only_df = df.selectExpr("*", "guests AS adults", "0 AS children")
    return features.add_calendar_features(adults_only_df)


STAY_STRATEGY = st.tuples(
    st.integers(0, 20), st.integers(-1, 8), st.none() | st.integers(-2, 3)
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(STAY_STRATEGY, max_size=12))
def test_daily_occupancy_matches_brute_force(spark, bookings):
    guest_counts, row_counts = Counter(), Counter()
    for offset, nights, party_size in bookings:
        for night in range(nights):
            guest_counts[march(1 + offset + night)] += party_size or 0
            row_counts[march(1 + offset + night)] += 1
    df = make_df(
        spark,
        [(datetime(2020, 3, 1 + d, 15), n, g) for d, n, g in bookings],
        BOOKINGS_SCHEMA,
    )
    expected = [(day, guest_counts[day], row_counts[day]) for day in sorted(row_counts)]
    assert_rows_equal(
        occupancy.daily_occupancy(df, keys=(), measures=["guests"]), expected
    )
    assert occupancy.explode_stays(df).count() == row_counts.total()


def test_adjusted_occupancy_applies_level_shift_gap_filling_and_rounding(spark):
    observed = [(3, 29, 10, 7), (3, 30, 15, 10), (4, 1, 2, 2), (4, 4, 6, 3)]
    df = make_df(
        spark,
        [(datetime(2020, m, d), 1, g, a, 0) for m, d, g, a in observed],
        BOOKINGS_SCHEMA,
    )
    daily_counts = [
        (10, 7, 3),
        (15, 10, 5),
        (13, 9, 4),
        (10, 8, 2),
        (12, 8, 4),
        (13, 9, 4),
        (14, 9, 5),
    ]
    expected = [
        (march(29 + offset), *counts) for offset, counts in enumerate(daily_counts)
    ]
    assert_rows_equal(series.adjusted_occupancy(df, keys=()), expected)


def test_level_shift_uses_custom_modeling_period(spark):
    df = make_df(spark, [(march(day), 10 * day) for day in range(1, 7)], SERIES_SCHEMA)
    period = series.ModelingPeriod(start=march(2), slump_start=march(4), end=march(5))
    expected = [(march(2), 20.0), (march(3), 30.0), (march(4), 20.0), (march(5), 30.0)]
    assert_rows_equal(series.level_shift(df, ["guests"], (), period), expected)


def test_round_half_even_treats_values_within_tolerance_as_ties(spark):
    values = [-2.5, -0.5 - 1e-10, 2.5 + 1e-10, 2.5 + 1e-8, 3.5 - 1e-10]
    df = make_df(spark, [(value,) for value in values], "x double")
    rounded_df = df.select(round_half_even(col("x"), 1e-9).alias("n"))
    assert_rows_equal(rounded_df, [(-2,), (0,), (2,), (3,), (4,)])


def test_interpolation_keeps_leading_nulls_and_forward_fills_trailing_nulls(spark):
    df = make_df(
        spark, zip(map(march, [1, 2, 3, 5, 6]), [None, 3, None, 9, None]), SERIES_SCHEMA
    )
    filled_df = series.interpolate_linear(df, ["guests"], keys=())
    assert [row.guests for row in filled_df.orderBy("stay_date").collect()] == [
        None,
        3,
        5,
        9,
        9,
    ]


def test_fill_gaps_matches_densify_then_interpolate(spark, awkward_dir):
    daily_df = occupancy.daily_occupancy(
        inputs.load_cleaned_bookings(spark, awkward_dir)
    )
    expected_df = series.interpolate_linear(
        series.densify_calendar(daily_df, ["guests"]), ["guests"]
    )
    assert_tables_equal(series.fill_gaps(daily_df, ["guests"]), expected_df)


def test_adjusted_occupancy_is_independent_per_hotel(spark, awkward_dir):
    bookings_df = inputs.load_cleaned_bookings(spark, awkward_dir)
    all_hotels = series.adjusted_occupancy(bookings_df).toArrow()
    single_hotel_df = series.adjusted_occupancy(
        bookings_df.filter("property_id = 2"), keys=()
    )
    expected = all_hotels.filter(
        [hotel == 2 for hotel in all_hotels["property_id"].to_pylist()]
    )
    assert_tables_equal(single_hotel_df, expected.drop_columns("property_id"))


def test_align_series_keeps_only_base_dates(spark):
    base_df = make_df(spark, [(march(1), None), (march(2), 5)], SERIES_SCHEMA)
    other_df = make_df(
        spark, [(march(2), 3), (march(3), 4)], "stay_date date, adults long"
    )
    assert_rows_equal(
        series.align_series(base_df, other_df, keys=()),
        [(march(1), None, 0), (march(2), 5, 3)],
    )


def test_holiday_calendar_matches_brute_force_across_years(spark):
    date_range_df = make_df(
        spark, [(date(2007, 6, 1), 0), (date(2039, 6, 1), 0)], SERIES_SCHEMA
    )
    calendar_df = features.holiday_calendar(
        date_range_df, col("stay_date"), col("stay_date")
    )
    expected = sorted(
        day for year in range(2007, 2041) for day in brute_force.holidays(year)
    )
    assert_rows_equal(calendar_df, [(day, day.month in (2, 3, 11)) for day in expected])


def test_is_holiday_accepts_custom_holidays(spark):
    custom_holidays = Holidays(month_and_day=[(3, 2)], extra_dates=[march(4)])
    df = make_df(spark, [(march(day), day) for day in range(1, 32)], SERIES_SCHEMA)
    assert_rows_equal(
        df.filter(is_holiday(col("stay_date"), custom_holidays)).select("guests"),
        [(2,), (4,)],
    )


@pytest.mark.parametrize(
    ("days", "fit", "validation", "test"),
    [
        (15, 0, 0, 0),
        (16, 0, 0, 1),
        (17, 0, 1, 1),
        (18, 1, 1, 1),
        (30, 10, 2, 3),
        (688, 484, 54, 135),
    ],
)
def test_samples_are_split_chronologically(spark, days, fit, validation, test):
    samples_df = sequences.build_training_set(make_features_df(spark, days)).orderBy(
        "target_date"
    )
    splits = [row.split for row in samples_df.select("split").collect()]
    assert splits == ["fit"] * fit + ["validation"] * validation + ["test"] * test


def test_minmax_scaling_is_invertible_and_maps_constant_feature_to_zero(spark):
    scaled_df = scaling.minmax_transform(
        scaling.with_own_ranges(make_features_df(spark, 20))
    )
    for row in collect_records(
        scaled_df.withColumn("back", scaling.inverse_scale_guests(col("scaled")[0]))
    ):
        assert row["back"] == pytest.approx(row["guests"])
        assert row["scaled"][features.MODEL_FEATURES.index("children")] == 0
        assert 0 <= min(row["scaled"]) <= max(row["scaled"]) <= 1


def test_join_scaler_ranges_requires_join_key(spark):
    features_df = make_features_df(spark, 20)
    with pytest.raises(ValueError, match="constant key"):
        scaling.join_scaler_ranges(
            features_df, scaling.fit_minmax_scaler(features_df, keys=()), keys=()
        )
