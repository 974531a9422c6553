"""End-to-end pipelines that write multiple tables."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from nightbook.cluster import run_concurrently
from nightbook.functions.numbers import sum_or_zero
from nightbook.operators import cleaning, frequencies, quality, reports, series
from nightbook.operators.columns import select_columns
from nightbook.operators.correlation import correlation_matrix
from nightbook.operators.distribution import Distribution
from nightbook.operators.features import add_calendar_features
from nightbook.operators.filters import NO_FILTER, BookingFilter
from nightbook.operators.joins import enrich_bookings
from nightbook.operators.profiling import TableProfile
from nightbook.operators.quality import validate_dates, row_counts
from nightbook.operators.sampling import normality_test
from nightbook.operators.sequences import DEFAULT_SAMPLING, SamplingConfig
from nightbook.operators.series import PANDEMIC_PERIOD, ModelingPeriod
from nightbook.operators.training import DEFAULT_TRAINING, Training
from nightbook.plans import inputs, stages
from nightbook.schemas import (
    BOOKING_COLUMNS,
    BOOKING_MEASURES,
    CHANNEL_PAIR_COLUMNS,
    CONTINUOUS_MEASURES,
    FACET_COLUMNS,
    HOTEL_KEYS,
    RAW_MEASURES,
    with_alt_columns,
)
from nightbook.sources.journal import RunJournal
from nightbook.sources.parquet import require_non_empty
from nightbook.sources.scratch import checkpoint
from nightbook.sources.tables import read_dimensions
from nightbook.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# A step builds and writes one table from the persisted outputs of upstream steps.
Step = Callable[[dict[str, DataFrame]], DataFrame]


def _build_data_steps(
    workspace: Workspace,
    raw: DataFrame,
    data_dir: str,
    period: ModelingPeriod,
    strict_dates: bool,
) -> dict[str, Step]:
    """Return the data preparation steps in order. Missing inputs fail here, before any write."""
    dimensions = read_dimensions(workspace.spark, data_dir)
    return {
        "clean_bookings": lambda _: stages.write_cleaned_bookings(
            workspace, validate_dates(raw) if strict_dates else raw
        ),
        "enrich_bookings": lambda outputs: stages.store_enriched(
            workspace, enrich_bookings(outputs["clean_bookings"], **dimensions)
        ),
        "adjusted_occupancy": lambda outputs: workspace.write(
            "adjusted_occupancy",
            series.adjusted_occupancy(outputs["clean_bookings"], HOTEL_KEYS, period),
        ),
        "occupancy_features": lambda outputs: stages.write_features(
            workspace,
            add_calendar_features(outputs["adjusted_occupancy"], period.holidays),
        ),
        "feature_scaler": lambda outputs: stages.fit_and_write_scaler(
            workspace, outputs["occupancy_features"]
        ),
    }


def _run_resumable_step(
    workspace: Workspace,
    journal: RunJournal,
    name: str,
    write_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Write the table ``name``, or reuse it if this run wrote it before being interrupted."""
    if name in journal.finished and workspace.has(name):
        logger.info("Stage %s is already finished", name)
        return workspace.read(name)
    logger.info("Running stage %s", name)
    table = write_fn()
    journal.record(name)
    return table


def _run_modelling(
    workspace: Workspace,
    journal: RunJournal,
    sampling: SamplingConfig,
    settings: Training,
) -> dict[str, DataFrame]:
    features = workspace.read("occupancy_features")
    store = stages.hotel_models(workspace)
    # Each model version is labelled with its run ID, so saving it also marks training as complete.
    if not store.versions() or store.label() != journal.run_id:
        logger.info("Running stage train_forecaster")
        scaler = workspace.read("feature_scaler")
        stages.train_hotel_models(
            workspace, features, scaler, sampling, settings, journal.run_id
        )
    version = store.resolve()
    stages.report_untrained_hotels(
        workspace, stages.get_known_hotels(workspace, "clean_bookings"), version
    )
    evaluate = partial(
        stages.evaluate_hotel_models, workspace, features, sampling, version
    )
    errors = _run_resumable_step(workspace, journal, "evaluate_forecaster", evaluate)
    return {"train_forecaster": store.load(version), "evaluate_forecaster": errors}


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    part: Literal["all", "data", "modelling"] = "all",
    date_pattern: str | None = None,
    strict_dates: bool = False,
    single_line_csv: bool = False,
    period: ModelingPeriod = PANDEMIC_PERIOD,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
    settings: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Prepare tables from raw reservations, then train and evaluate a new model version.

    ``part`` limits the run to data preparation, or to modelling on the stored features. Restarting
    an interrupted run with the same arguments skips its completed stages. Returns the output row
    count per stage.
    """
    if part not in ("all", "data", "modelling"):
        raise ValueError(f"The part must be 'all', 'data' or 'modelling', not {part!r}")
    workspace = Workspace(spark, output_dir)
    arguments = (
        str(data_dir),
        part,
        date_pattern,
        strict_dates,
        period,
        sampling,
        settings,
    )
    journal = RunJournal(workspace.root / "journal", repr(arguments))
    outputs: dict[str, DataFrame] = {}
    if part != "modelling":
        raw = inputs.reservations(spark, data_dir, date_pattern, single_line_csv)
        steps = _build_data_steps(workspace, raw, data_dir, period, strict_dates)
        for name, step in steps.items():
            outputs[name] = _run_resumable_step(
                workspace, journal, name, partial(step, outputs)
            )
    if part != "data":
        outputs |= _run_modelling(workspace, journal, sampling, settings)
    journal.close()
    return row_counts(outputs, "stage")


def prepare_data_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    date_pattern: str | None = None,
    strict_dates: bool = False,
    single_line_csv: bool = False,
    period: ModelingPeriod = PANDEMIC_PERIOD,
) -> DataFrame:
    """Build the cleaned, enriched, daily, feature and scaler tables from the four raw extracts.

    Set ``single_line_csv`` only if no reservation field contains a line break; it lets Spark split
    a large file across tasks. Returns the row count and guest total per table and hotel.
    """
    outputs: dict[str, DataFrame] = {}
    workspace = Workspace(spark, output_dir)
    raw = inputs.reservations(spark, data_dir, date_pattern, single_line_csv)
    steps = _build_data_steps(workspace, raw, data_dir, period, strict_dates)
    for name, step in steps.items():
        outputs[name] = step(outputs)
    guest_dfs = [
        table.select(lit(name).alias("stage"), *HOTEL_KEYS, "guests")
        for name, table in outputs.items()
        if "guests" in table.columns
    ]
    grouped = reduce(DataFrame.union, guest_dfs).groupBy("stage", *HOTEL_KEYS)
    return grouped.agg(
        count("*").alias("row_count"), sum_or_zero("guests").alias("guests")
    )


def dashboard_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    selection: BookingFilter = NO_FILTER,
    reuse_enriched: bool = False,
) -> DataFrame:
    """Write the report tables for the executive and channel pages, and return their row counts.

    All reports read the same snapshot of the enriched bookings. It is rebuilt first, unless
    ``reuse_enriched`` is set to reuse the one from the last run or update. ``selection`` filters
    the executive page. Nine of the eleven reports are derived from two pre-aggregated tables, so
    the bookings are scanned four times.
    """
    workspace = Workspace(spark, output_dir)
    if reuse_enriched:
        enriched = workspace.read("enrich_bookings")
    else:
        enriched = stages.store_enriched(workspace, inputs.enriched(spark, data_dir))
    flagged = enriched.withColumn("is_selected", selection.condition())

    def pre_aggregate(*group_cols: str) -> DataFrame:
        return checkpoint(
            reports.pre_aggregate_bookings(flagged, "is_selected", *group_cols)
        )

    by_date, by_dimension = run_concurrently(
        spark,
        partial(pre_aggregate, "channel", "booked_on"),
        partial(pre_aggregate, *FACET_COLUMNS, "nights", "country_id"),
    )
    require_non_empty(by_date, "enriched bookings")
    sources = {
        **dict.fromkeys(reports.EXECUTIVE_REPORTS, by_dimension.filter("is_selected")),
        "executive_summary": selection.apply(enriched),
        "bookings_by_date": by_date.filter("is_selected"),
        "channel_summary": by_date,
        "top_channel_trend": by_date,
        "facet_values": by_dimension,
        "date_bounds": enriched,
    }
    builders = reports.EXECUTIVE_REPORTS | reports.OVERALL_REPORTS
    report_fns = {
        name: partial(build, sources[name]) for name, build in builders.items()
    }
    return row_counts(workspace.write_all(report_fns), "report")


def _repair_measures(raw: DataFrame) -> DataFrame:
    """Apply the exploratory repairs and reduce non-booking, non-measure columns to true or null."""
    repaired = cleaning.repair_for_exploration(raw)
    other_cols = [
        name for name in repaired.columns if name not in BOOKING_COLUMNS + RAW_MEASURES
    ]
    return repaired.withColumns(
        {name: when(isnotnull(name), True) for name in other_cols}
    )


def exploration_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    date_pattern: str | None = None,
) -> DataFrame:
    """Profile and validate a raw extract, clean it, profile it again and build its daily series.

    Every result is written, and data quality issues do not fail the run. The twenty results share
    seven scans of the extract. Returns the row count of each result.
    """
    workspace = Workspace(spark, output_dir)
    raw = inputs.reservations(spark, data_dir, date_pattern)
    category_cols = frequencies.get_category_columns(raw)
    raw_distribution, category_counts, pair_counts, checks, repaired = run_concurrently(
        spark,
        partial(Distribution.of, raw, RAW_MEASURES),
        lambda: checkpoint(frequencies.value_counts(raw, category_cols)),
        lambda: quality.ColumnPairCounts(raw, *CHANNEL_PAIR_COLUMNS).stored(),
        partial(quality.structure_checks, raw),
        lambda: Workspace(spark).write("repaired", _repair_measures(raw)),
    )
    clamped = cleaning.clamp_negative(repaired)
    cleaned_distribution, cleaned, _ = run_concurrently(
        spark,
        partial(Distribution.of, clamped, CONTINUOUS_MEASURES),
        partial(workspace.write, "clean_bookings_exploratory", select_columns(clamped)),
        lambda: workspace.write("box_outliers", raw_distribution.outlier_values()),
    )
    measure_cols = with_alt_columns(*BOOKING_MEASURES)
    is_reported = col("column_name").isin(
        category_cols[: frequencies.MAX_CATEGORY_COLUMNS]
    )
    report_fns = {
        "profile_table": lambda: TableProfile(cleaned).table(),
        "correlation_matrix": partial(correlation_matrix, raw, RAW_MEASURES),
        "duplicate_row_count": partial(quality.duplicate_row_count, raw),
        **{name: partial(checks.get, name) for name in checks},
        "describe_categorical": partial(
            frequencies.describe_categorical, category_counts
        ),
        "top_values": partial(
            frequencies.top_values, category_counts.filter(is_reported)
        ),
        "channel_name_mapping": pair_counts.distinct_mapping,
        "channel_name_conflicts": partial(
            pair_counts.dependency_violations, "name_count"
        ),
        "top_channel_pairs": pair_counts.top_pairs,
        "describe_numeric": raw_distribution.describe_numeric,
        "box_stats": raw_distribution.box_stats,
        "negative_counts": partial(quality.negative_counts, repaired, measure_cols),
        "completeness": partial(quality.completeness, clamped),
        "moment_summary": cleaned_distribution.moment_summary,
        "iqr_outliers": cleaned_distribution.iqr_outliers,
        "normality_test": partial(normality_test, cleaned_distribution),
        "exploratory_occupancy": partial(series.exploratory_occupancy, cleaned),
    }
    outputs = workspace.write_all(report_fns)
    return row_counts({"clean_bookings_exploratory": cleaned, **outputs}, "report")
