"""Batch scoring and evaluation jobs for the stored shared model.

The model is loaded from the ``model_versions`` input table or the model store at ``model_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightbook.operators import requests, scoring
from nightbook.operators.features import add_calendar_features
from nightbook.operators.sequences import TEST_FRACTION, build_training_set
from nightbook.operators.series import (
    PANDEMIC_PERIOD,
    ModelingPeriod,
    repartition_by_series,
)
from nightbook.plans import inputs
from nightbook.schemas import HOTEL_KEYS
from nightbook.sources.model_store import ModelStore
from nightbook.sources.tables import read_table
from nightbook.sources.workspace import Workspace


def _load_hotel_samples(
    spark: SparkSession,
    data_dir: str,
    period: ModelingPeriod,
    test_share: float,
    only_test: bool = False,
) -> DataFrame:
    partitioned = repartition_by_series(
        inputs.load_hotel_series(spark, data_dir, period), HOTEL_KEYS
    )
    return build_training_set(
        add_calendar_features(partitioned), test=test_share, only_test=only_test
    )


def model_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import missing model versions into the store and return all weights read back from it."""
    store = ModelStore(Workspace(spark, output_dir).root / "shared_model")
    is_saved = col("model_version").isin(store.versions())
    store.save_all(inputs.model_versions(spark, data_dir).filter(~is_saved))
    weights = scoring.explode_model_weights(store.load_all())
    return weights.withColumn("is_latest", col("model_version") == store.resolve())


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payload type and shape of every logged prediction request."""
    parsed = requests.parse_sequence_requests(
        read_table(spark, data_dir, "scoring_requests")
    )
    return parsed.select("request_id", "outcome", "sequence_count", "number_count")


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score logged requests with the latest model and write a JSON prediction or error for each."""
    network = inputs.latest_network(spark, data_dir, model_dir)
    responses = requests.score_requests(
        read_table(spark, data_dir, "scoring_requests"), network
    )
    stored = Workspace(spark, output_dir).write("replies", responses)
    return stored.select("request_id", "outcome", "prediction")


def score_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    period: ModelingPeriod = PANDEMIC_PERIOD,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Return the latest model's one-day-ahead prediction for each hotel and historical date."""
    network = inputs.latest_network(spark, data_dir, model_dir)
    scored = scoring.score_sequences(
        _load_hotel_samples(spark, data_dir, period, test_share), network
    )
    prediction_cols = ["scaled_prediction", "predicted_guests", "actual_guests"]
    return scored.select(*HOTEL_KEYS, "target_date", "split", *prediction_cols)


def forecast_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    period: ModelingPeriod = PANDEMIC_PERIOD,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Compute the latest model's MAE, RMSE and MAPE on each hotel's test set."""
    network = inputs.latest_network(spark, data_dir, model_dir)
    samples = _load_hotel_samples(spark, data_dir, period, test_share, only_test=True)
    return scoring.forecast_errors(scoring.score_sequences(samples, network)).drop(
        "baseline_mae"
    )


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    period: ModelingPeriod = PANDEMIC_PERIOD,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Rank all stored model versions by their error on the same test set."""
    versions = inputs.model_versions(spark, data_dir, model_dir)
    samples = _load_hotel_samples(spark, data_dir, period, test_share, only_test=True)
    return scoring.compare_models(samples, versions)
