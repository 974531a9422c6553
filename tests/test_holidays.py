from datetime import date

import pytest

from nightbook import cli
from nightbook.functions.calendar import MEXICAN_HOLIDAYS, Holidays
from nightbook.operators.features import get_holidays_from_metadata
from nightbook.operators.series import ModelingPeriod
from nightbook.plans import features
from nightbook.sources.workspace import Workspace
from tests.support import index_by_key, is_close, collect_sorted_tuples

# Falls after the historical data ends, so it only affects forecasts.
EXTRA_HOLIDAY = date(2021, 1, 6)
PERIOD_WITH_EXTRA_HOLIDAY = ModelingPeriod(
    holidays=Holidays.parse(f"{MEXICAN_HOLIDAYS},{EXTRA_HOLIDAY}")
)


def find_first_differing_date(baseline, with_holiday):
    assert baseline.keys() == with_holiday.keys()
    unchanged_keys = {
        key
        for key in baseline
        if is_close(baseline[key]["revenue"], with_holiday[key]["revenue"])
    }
    return min(stay_date for _, stay_date in baseline.keys() - unchanged_keys)


def index_by_hotel_and_date(forecast):
    return index_by_key(forecast, "property_id", "stay_date")


def test_holiday_rules_round_trip_through_string():
    holidays = Holidays.parse("02-29, 11-mon3,2020-04-10")
    assert holidays == Holidays(((2, 29),), ((11, 3),), (date(2020, 4, 10),))
    for rules in (holidays, MEXICAN_HOLIDAYS, Holidays()):
        assert Holidays.parse(str(rules)) == rules


@pytest.mark.parametrize("text", ["02-30", "13-mon1", "02-mon6", "easter"])
def test_parse_rejects_invalid_holiday_rules(text):
    with pytest.raises(ValueError):
        Holidays.parse(text)


def test_cli_accepts_holidays_option(spark, medium_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--holidays", "09-mon1,2020-04-10", "--save", output_path]
    cli.main(["holiday_calendar", "--data-dir", medium_dir, *options])
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        (date(2019, 9, 2), True),
        (date(2020, 4, 10), False),
        (date(2020, 9, 7), True),
        (date(2021, 9, 6), True),
    ]


def test_occupancy_features_supports_empty_holiday_calendar(spark, small_dir, tmp_path):
    features.occupancy_features(
        spark, small_dir, tmp_path, period=ModelingPeriod(holidays=Holidays())
    )
    features_df = Workspace(spark, tmp_path).read("occupancy_features")
    assert get_holidays_from_metadata(features_df) == Holidays()
    assert collect_sorted_tuples(features_df.select("is_holiday").distinct()) == [(0,)]
