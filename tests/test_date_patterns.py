from datetime import datetime

import pytest

from nightbook.operators.cleaning import standardize_dates
from nightbook.plans import bookings, quality, runs
from nightbook.schemas import RESERVATIONS
from tests import awkward
from tests.support import (
    index_by_key,
    make_df,
    make_reservation,
    collect_sorted_tuples,
    write_parquet,
)

DAY_FIRST_PATTERN = "dd/MM/yyyy[ HH:mm]"


@pytest.fixture
def day_first_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("day_first")
    awkward.write_tables(data_dir, with_rows=False)
    rows = [
        make_reservation(
            booking_id=1, arrival="01/03/2020 15:30", departure="04/03/2020"
        ),
        make_reservation(booking_id=2),
        make_reservation(booking_id=3, arrival="30/02/2020"),
    ]
    write_parquet(
        data_dir / "reservations.parquet" / "day_first.parquet", rows, RESERVATIONS
    )
    return str(data_dir)


def test_standardize_dates_only_reformats_strings_matching_pattern(spark):
    unchanged = [
        None,
        "",
        "soon",
        "2020-03-01",
        "31/02/2020",
        "1/3/20",
        "01/03/2020 and more",
    ]
    # The second timestamp falls in a daylight saving gap in the session time zone.
    reformatted = {
        " 01/03/2020 ": "2020-03-01 00:00:00",
        "05/04/2020 02:30": "2020-04-05 02:30:00",
    }
    raw_df = make_df(
        spark, enumerate([*unchanged, *reformatted]), "n long, arrival string"
    )
    expected = list(enumerate([*unchanged, *reformatted.values()]))
    assert (
        collect_sorted_tuples(standardize_dates(raw_df, DAY_FIRST_PATTERN)) == expected
    )


def test_clean_bookings_parses_iso_and_custom_date_formats(spark, day_first_dir):
    cleaned_df = bookings.clean_bookings(
        spark, day_first_dir, date_pattern=DAY_FIRST_PATTERN
    )
    assert collect_sorted_tuples(
        cleaned_df.select("booking_id", "arrival", "nights")
    ) == [
        (1, datetime(2020, 3, 1, 15, 30), 2),
        (2, datetime(2020, 3, 1), 2),
    ]
    assert quality.validate_date_text(spark, day_first_dir).count() == 3
    assert (
        quality.validate_date_text(
            spark, day_first_dir, date_pattern=DAY_FIRST_PATTERN
        ).count()
        == 1
    )


def test_full_run_propagates_date_pattern(spark, day_first_dir):
    counts_df = runs.full_run(
        spark, day_first_dir, part="data", date_pattern=DAY_FIRST_PATTERN
    )
    assert index_by_key(counts_df, "stage")["clean_bookings"]["row_count"] == 2
