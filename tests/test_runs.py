from datetime import date
from functools import partial

import pytest

from nightbook import cli
from nightbook.operators.filters import BookingFilter
from nightbook.operators.reports import EXECUTIVE_REPORTS, OVERALL_REPORTS
from nightbook.plans import (
    bookings,
    bookings_sql,
    features_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
)
from nightbook.sources.csv_files import export_csv
from nightbook.sources.tables import DIMENSIONS, read_table
from nightbook.sources.workspace import Workspace
from tests.support import assert_tables_equal, index_by_key, run_sql

DATA_STAGES = [
    "clean_bookings",
    "enrich_bookings",
    "adjusted_occupancy",
    "occupancy_features",
    "feature_scaler",
]


class WriteSpy:
    """Record table writes and optionally interrupt a run after a partial write of ``stop_at``."""

    def __init__(self, monkeypatch):
        self.written, self.stop_at = [], None
        original_write = Workspace.write

        def patched_write(workspace, name, df, *args):
            self.written.append(name)
            if name == self.stop_at:
                original_write(workspace, name, df.limit(1), *args)
                raise InterruptedError
            return original_write(workspace, name, df, *args)

        monkeypatch.setattr(Workspace, "write", patched_write)


@pytest.fixture
def spy(monkeypatch):
    return WriteSpy(monkeypatch)


def test_interrupted_run_is_not_resumed_when_input_changes(
    spark, awkward_dir, empty_dir, tmp_path, spy
):
    spy.stop_at = "enrich_bookings"
    with pytest.raises(InterruptedError):
        runs.full_run(spark, awkward_dir, tmp_path)
    spy.stop_at = None
    counts_df = runs.full_run(spark, empty_dir, tmp_path)
    assert_tables_equal(counts_df, run_sql(empty_dir, runs_sql.STAGE_ROW_COUNTS))


def test_strict_run_fails_before_writing_on_unparseable_date(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="Unreadable date text"):
        runs.full_run(spark, awkward_dir, tmp_path, strict_dates=True)
    assert not list(tmp_path.iterdir())


def test_data_preparation_from_csv_is_idempotent(spark, awkward_dir, tmp_path):
    for name in ("reservations", *DIMENSIONS):
        export_csv(
            read_table(spark, awkward_dir, name), str(tmp_path / "csv" / f"{name}.csv")
        )
    for _ in range(2):
        totals_df = runs.prepare_data_run(spark, tmp_path / "csv", tmp_path / "out")
        assert_tables_equal(
            totals_df, run_sql(awkward_dir, runs_sql.PREPARED_ROWS_AND_GUESTS)
        )
    workspace = Workspace(spark, tmp_path / "out")
    assert_tables_equal(
        workspace.read("clean_bookings"),
        run_sql(awkward_dir, bookings_sql.CLEAN_BOOKINGS),
    )
    assert_tables_equal(
        workspace.read("feature_scaler"),
        run_sql(awkward_dir, features_sql.FEATURE_SCALER),
    )


def test_dashboard_run_writes_all_reports_and_applies_filter(
    spark, awkward_dir, tmp_path
):
    counts_df = runs.dashboard_run(spark, awkward_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert_tables_equal(counts_df, run_sql(awkward_dir, runs_sql.DASHBOARD_ROW_COUNTS))
    for name in index_by_key(counts_df, "report"):
        assert_tables_equal(
            workspace.read(name),
            run_sql(awkward_dir, getattr(reports_sql, name.upper())),
        )

    booking_filter = reports.MAIN_CHANNELS_BEFORE_SLUMP
    runs.dashboard_run(
        spark, "not read", tmp_path, selection=booking_filter, reuse_enriched=True
    )
    expected_summary = run_sql(awkward_dir, reports_sql.EXECUTIVE_SUMMARY_FILTERED)
    assert_tables_equal(workspace.read("executive_summary"), expected_summary)
    assert_tables_equal(
        workspace.read("facet_values"), run_sql(awkward_dir, reports_sql.FACET_VALUES)
    )


def test_reports_and_csv_export_are_served_from_materialised_table(
    spark, awkward_dir, tmp_path
):
    bookings.enrich_bookings(spark, awkward_dir, tmp_path)
    serve = partial(reports.serve_reports, spark, tmp_path / "enrich_bookings")
    for name in EXECUTIVE_REPORTS | OVERALL_REPORTS:
        assert_tables_equal(
            serve(name), run_sql(awkward_dir, getattr(reports_sql, name.upper()))
        )
    summary_df = serve(
        "executive_summary", selection=reports.MAIN_CHANNELS_BEFORE_SLUMP
    )
    assert_tables_equal(
        summary_df, run_sql(awkward_dir, reports_sql.EXECUTIVE_SUMMARY_FILTERED)
    )
    arrival_filter = BookingFilter(
        date(2019, 7, 1), date(2019, 12, 31), date_column="arrival"
    )
    export_df = serve("export_bookings_csv", tmp_path / "out", selection=arrival_filter)
    assert_tables_equal(export_df, run_sql(awkward_dir, bookings_sql.EXPORTED_BOOKINGS))
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "export_bookings_csv"
    ]
    with pytest.raises(ValueError, match="The report must be one of"):
        serve("enrich_bookings")


def test_dashboard_run_and_serve_reports_raise_on_empty_bookings(
    spark, empty_dir, tmp_path
):
    bookings.enrich_bookings(spark, empty_dir, tmp_path)
    with pytest.raises(ValueError, match="is empty"):
        reports.serve_reports(spark, tmp_path / "enrich_bookings", "facet_values")
    with pytest.raises(ValueError, match="is empty"):
        runs.dashboard_run(spark, empty_dir)


def test_exploration_run_writes_all_tables(spark, awkward_dir, tmp_path):
    counts_df = runs.exploration_run(spark, awkward_dir, tmp_path)
    assert_tables_equal(
        counts_df, run_sql(awkward_dir, runs_sql.EXPLORATION_ROW_COUNTS)
    )
    for name, sql in runs_sql.EXPLORATION_TABLES.items():
        assert_tables_equal(
            Workspace(spark, tmp_path).read(name), run_sql(awkward_dir, sql)
        )


def test_cli_passes_options_to_job(spark, awkward_dir, tmp_path):
    options = ["--start", "2020-01-01", "--channels", "MAYORISTA", "PORTAL PROPIO"]
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "guest_composition",
            "--data-dir",
            awkward_dir,
            *options,
            "--save",
            output_path,
        ]
    )
    booking_filter = BookingFilter(
        start=date(2020, 1, 1), channels=["MAYORISTA", "PORTAL PROPIO"]
    )
    expected_df = reports.guest_composition(
        spark, awkward_dir, selection=booking_filter
    )
    assert_tables_equal(spark.read.parquet(output_path), expected_df)


def test_cli_prints_help_for_every_job(capsys):
    for command in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
        assert "usage: nightbook" in capsys.readouterr().out
