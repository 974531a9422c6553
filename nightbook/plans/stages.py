"""Stages that persist their output, shared by standalone jobs and end-to-end pipelines."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date, trunc

from nightbook.operators import cleaning, forecasting, scoring, series
from nightbook.operators.features import (
    add_calendar_features,
    get_holidays_from_metadata,
)
from nightbook.operators.scaling import fit_minmax_scaler
from nightbook.operators.sequences import SamplingConfig, build_training_set
from nightbook.operators.series import ModelingPeriod
from nightbook.operators.training import Training, spread_for_training, train_forecaster
from nightbook.schemas import BOOKING_MONTH, HOTEL_KEYS
from nightbook.sources.model_store import ModelStore
from nightbook.sources.scratch import checkpoint
from nightbook.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Synthetic key for the all-hotels series, so it can use the same code path as per-hotel series.
ALL_HOTELS = ("scope",)


def write_cleaned_bookings(workspace: Workspace, raw: DataFrame) -> DataFrame:
    """Write the cleaned bookings and log the number of unparseable date strings."""
    parse_failures = Observation()
    stored = workspace.write(
        "clean_bookings", cleaning.clean_bookings(raw, parse_failures)
    )
    counts = parse_failures.get
    level = logging.WARNING if any(counts.values()) else logging.INFO
    logger.log(
        level, "%d date texts could not be read: %s", sum(counts.values()), counts
    )
    return stored


def add_booking_month(enriched: DataFrame) -> DataFrame:
    """Add the partition column of the enriched bookings table."""
    return enriched.withColumn(BOOKING_MONTH, trunc(to_date("booked_on"), "month"))


def store_enriched(workspace: Workspace, enriched: DataFrame) -> DataFrame:
    """Write enriched bookings partitioned by booking month, so date filters prune partitions."""
    by_month = add_booking_month(enriched).hint("rebalance", BOOKING_MONTH)
    return workspace.write("enrich_bookings", by_month, [BOOKING_MONTH])


def write_features(workspace: Workspace, features: DataFrame) -> DataFrame:
    """Write the unscaled per-hotel series with their calendar features."""
    return workspace.write("occupancy_features", features)


def total_features(total: DataFrame, period: ModelingPeriod) -> DataFrame:
    """Build features for the adjusted all-hotels series, keyed by ``ALL_HOTELS``."""
    keyed = total.select(lit("all_hotels").alias(*ALL_HOTELS), "*")
    return add_calendar_features(keyed, period.holidays)


def write_total_features(
    workspace: Workspace, bookings: DataFrame, period: ModelingPeriod
) -> DataFrame:
    """Compute ``total_features`` from cleaned bookings and write the result."""
    total = series.adjusted_occupancy(bookings, (), period)
    return workspace.write("total_features", total_features(total, period))


def fit_and_write_scaler(workspace: Workspace, features: DataFrame) -> DataFrame:
    """Fit and write a min-max scaler for each hotel."""
    return workspace.write("feature_scaler", fit_minmax_scaler(features))


def write_issues(
    workspace: Workspace, name: str, issues: DataFrame, description: str
) -> None:
    """Write rows that need manual review, and log a warning if there are any."""
    observation = Observation()
    workspace.write(name, issues.observe(observation, F.count("*").alias("rows")))
    if count := observation.get.get("rows"):
        logger.warning("%d %s, see %s", count, description, workspace.root / name)


def append_issues(
    workspace: Workspace, name: str, issues: DataFrame, description: str
) -> None:
    """Like ``write_issues``, but keep issues from earlier runs and append only new rows."""
    if not workspace.has(name):
        write_issues(workspace, name, issues, description)
        return
    new_issues = checkpoint(issues.subtract(workspace.read(name)))
    if count := new_issues.count():
        new_issues.write.parquet((workspace.root / name).uri, mode="append")
        logger.warning("%d more %s, see %s", count, description, workspace.root / name)


def report_unforecastable_series(
    workspace: Workspace, seeds: DataFrame, expected_series: DataFrame
) -> None:
    """Write the series in ``expected_series`` that cannot be forecast."""
    unforecastable = forecasting.blocked_series(seeds, expected_series)
    write_issues(workspace, "not_forecast", unforecastable, "series cannot be forecast")


def hotel_models(workspace: Workspace) -> ModelStore:
    """Return the model store for the per-hotel models."""
    return ModelStore(workspace.root / "hotel_models")


def train_hotel_models(
    workspace: Workspace,
    features: DataFrame,
    scaler: DataFrame,
    sampling: SamplingConfig,
    training: Training,
    label: str | None = None,
) -> int:
    """Train one model per hotel, save the models with their scaler and return the new version."""
    # Co-partition the scaler: if it is too large to broadcast, the join would reshuffle the features.
    samples = sampling.apply(
        spread_for_training(features), scaler=spread_for_training(scaler)
    )
    models = train_forecaster(samples, HOTEL_KEYS, training)
    return hotel_models(workspace).save(models, scaler, label=label)


def report_untrained_hotels(
    workspace: Workspace, hotels: DataFrame, version: int
) -> None:
    """Write the ``hotels`` that have no model in the given version."""
    untrained = hotels.join(
        hotel_models(workspace).load(version), list(HOTEL_KEYS), "left_anti"
    )
    write_issues(
        workspace, "not_trained", untrained, "hotels have too little history to train"
    )


def evaluate_hotel_models(
    workspace: Workspace, features: DataFrame, sampling: SamplingConfig, version: int
) -> DataFrame:
    """Write and log the test errors of a model version, using the scaler saved with it."""
    store = hotel_models(workspace)
    samples = sampling.apply(
        features, scaler=store.load_scaler(version), only_test=True
    )
    scored = scoring.score_with_series_models(samples, store.load(version))
    errors = workspace.write("evaluate_forecaster", scoring.forecast_errors(scored))
    log_forecast_errors(errors, version)
    return errors


def errors_of(
    models: DataFrame, features: DataFrame, scaler: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Compute per-hotel errors on the ``sampling`` test set, using each model's sequence length."""

    def score_for_length(length: int) -> DataFrame:
        window_kwargs = {"steps": length, "split_steps": sampling.sequence_length}
        samples = build_training_set(
            features,
            HOTEL_KEYS,
            scaler,
            test=sampling.test_share,
            only_test=True,
            **window_kwargs,
        )
        return scoring.score_with_series_models(
            samples, models.filter(f"sequence_length = {length}")
        )

    lengths = [
        length for (length,) in models.select("sequence_length").distinct().collect()
    ]
    scored_dfs = map(score_for_length, lengths or [sampling.sequence_length])
    return scoring.forecast_errors(reduce(DataFrame.union, scored_dfs))


def get_known_hotels(workspace: Workspace, also: str = "not_trained") -> DataFrame:
    """Return the distinct hotels in the stored features, earlier updates or the ``also`` table."""
    table_names = ["occupancy_features", *filter(workspace.has, ("hotels", also))]
    return reduce(
        DataFrame.union, [workspace.read(n).select(*HOTEL_KEYS) for n in table_names]
    ).distinct()


def forecast_with_hotel_models(
    workspace: Workspace, version: int | None, horizon: int
) -> DataFrame:
    """Forecast from the stored features with a model version, and report unforecastable hotels.

    Features are scaled with the version's training scaler, unless an incremental update has
    extended the series. In that case they are scaled by their current min-max ranges.
    """
    store = hotel_models(workspace)
    version = store.resolve(version)
    models = store.load(version)
    features = workspace.read("occupancy_features")
    scaler = (
        None
        if "occupancy_features" in workspace.released
        else store.load_scaler(version)
    )
    max_length = models.agg(F.max("sequence_length")).first()[0] or 1
    seeds = checkpoint(
        forecasting.forecast_seeds(features, HOTEL_KEYS, scaler, max_length)
    )
    # Join after the checkpoint: weights are far larger than seeds, and only the forecast reads them.
    seeds = forecasting.with_own_models(seeds, models)
    report_unforecastable_series(workspace, seeds, get_known_hotels(workspace))
    return forecasting.recursive_forecast(
        seeds, horizon=horizon, holidays=get_holidays_from_metadata(features)
    )


def log_forecast_errors(errors: DataFrame, version: int) -> None:
    """Log a model version's error metrics, pooled over all test samples."""
    pooled = scoring.pool_forecast_errors(errors).first()
    if pooled.test_samples:
        message = "Model version %d on %d test days: MAE %.3f, RMSE %.3f, MAPE %.3g"
        logger.info(
            message, version, pooled.test_samples, pooled.mae, pooled.rmse, pooled.mape
        )
    else:
        logger.warning("Model version %d has no test days", version)
