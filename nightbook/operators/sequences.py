"""Build fixed-length model input sequences from gap-free feature series."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    when,
)

from nightbook.functions.numbers import decimal_lit
from nightbook.operators.features import MODEL_FEATURES
from nightbook.operators.scaling import (
    minmax_transform,
    join_scaler_ranges,
    with_own_ranges,
)
from nightbook.operators.series import series_window, full_series_window
from nightbook.schemas import HOTEL_KEYS

SEQUENCE_DAYS = 15
TEST_FRACTION = 0.2


def validate_split(steps: int, test: float) -> None:
    """Raise ``ValueError`` unless ``steps`` is a positive integer and ``0 < test < 1``."""
    if not isinstance(steps, int) or steps < 1:
        raise ValueError(
            f"The sequence length must be 1 or more whole days, not {steps}"
        )
    if not 0 < test < 1:
        raise ValueError(f"The test share must be strictly between 0 and 1, not {test}")


def chronological_split(
    keys: Sequence[str] = HOTEL_KEYS,
    steps: int = SEQUENCE_DAYS,
    test: float = TEST_FRACTION,
    validation: float = 0.1,
) -> Column:
    """Assign each target day to the ``fit``, ``validation`` or ``test`` split, in time order.

    The first ``steps`` days of a series are only used as inputs and get null. The ``test`` fraction
    of the other days is rounded up, as is the ``validation`` fraction of the remainder.
    """
    validate_split(steps, test)
    sample_number = row_number().over(series_window(keys)) - steps
    sample_count = count("*").over(full_series_window(keys)) - steps
    non_test_count = sample_count - ceil(sample_count * decimal_lit(test))
    fit_count = non_test_count - ceil(non_test_count * decimal_lit(validation))
    split = when(sample_number <= fit_count, "fit").when(
        sample_number <= non_test_count, "validation"
    )
    return when(sample_number > 0, split.otherwise("test"))


def build_sliding_sequences(
    df: DataFrame, keys: Sequence[str] = HOTEL_KEYS, steps: int = SEQUENCE_DAYS
) -> DataFrame:
    """Build samples with the previous ``steps`` days as ``x`` and the day's scaled guests as ``y``.

    Days with fewer than ``steps`` preceding days are dropped.
    """
    history = collect_list("scaled").over(series_window(keys).rowsBetween(-steps, -1))
    is_sample = row_number().over(series_window(keys)) > steps
    return (
        df.withColumns({"x": history, "y": col("scaled")[0], "is_sample": is_sample})
        .filter("is_sample")
        .drop("is_sample")
        .withColumnRenamed("stay_date", "target_date")
    )


def _add_scaler_ranges(
    features: DataFrame, keys: Sequence[str], scaler: DataFrame | None
) -> DataFrame:
    if scaler is None:
        return with_own_ranges(features, keys)
    return join_scaler_ranges(features, scaler, keys)


def build_training_set(
    features: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    scaler: DataFrame | None = None,
    steps: int = SEQUENCE_DAYS,
    test: float = TEST_FRACTION,
    only_test: bool = False,
    split_steps: int | None = None,
) -> DataFrame:
    """Build each series' samples, scaled with ``scaler`` or, by default, its own min-max ranges.

    Besides ``target_date``, ``split``, ``x`` and ``y``, each sample has the columns needed to
    evaluate a prediction without another join: the scaler ranges, ``actual_guests``, and
    ``baseline_guests`` (the series' mean over the fit split). With ``only_test``, only test samples
    are built. ``split_steps`` computes the holdout splits as if for that longer sequence length and
    assigns all other samples to the fit split.
    """
    split_label = coalesce(
        chronological_split(keys, split_steps or steps, test), lit("fit")
    )
    split, guests = col("split"), col("guests")
    baseline = avg(when(split == "fit", guests)).over(full_series_window(keys))
    daily_df = (
        _add_scaler_ranges(features, keys, scaler)
        .withColumn(
            "split", when(row_number().over(series_window(keys)) > steps, split_label)
        )
        .withColumns({"actual_guests": guests, "baseline_guests": baseline})
    )
    if only_test:
        is_needed_for_test = (
            lead(split, steps, "test").over(series_window(keys)) == "test"
        )
        daily_df = daily_df.withColumn("is_needed", is_needed_for_test).filter(
            "is_needed"
        )
    eval_columns = ["actual_guests", "baseline_guests", "minimum", "maximum"]
    samples = build_sliding_sequences(minmax_transform(daily_df), keys, steps)
    return samples.select(*keys, "target_date", "split", "x", "y", *eval_columns)


@dataclass(frozen=True)
class SamplingConfig:
    """The model's lookback in days and the fraction of each series held out for testing."""

    sequence_length: int = SEQUENCE_DAYS
    test_share: float = TEST_FRACTION

    def __post_init__(self) -> None:
        validate_split(self.sequence_length, self.test_share)

    def apply(
        self, features: DataFrame, keys: Sequence[str] = HOTEL_KEYS, **options: Any
    ) -> DataFrame:
        """Call ``build_training_set`` with these settings."""
        settings = {"steps": self.sequence_length, "test": self.test_share}
        return build_training_set(features, keys, **settings, **options)


DEFAULT_SAMPLING = SamplingConfig()


def build_latest_sequence(
    features: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    scaler: DataFrame | None = None,
    steps: int = SEQUENCE_DAYS,
) -> DataFrame:
    """Return each series' ``last_date``, scaler ranges, and last ``steps`` scaled days as ``x``.

    A series with fewer than ``steps`` days has a shorter ``x``.
    """
    is_recent = lead("stay_date", steps).over(series_window(keys)).isNull()
    sorted_days = sort_array(collect_list(struct("stay_date", "scaled")))
    return (
        _add_scaler_ranges(features, keys, scaler)
        .withColumn("is_recent", is_recent)
        .filter("is_recent")
        .transform(minmax_transform)
        .groupBy(*keys, "minimum", "maximum")
        .agg(F.max("stay_date").alias("last_date"), sorted_days["scaled"].alias("x"))
    )


def holdout_scaled_features(
    features: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    steps: int = SEQUENCE_DAYS,
    test: float = TEST_FRACTION,
) -> DataFrame:
    """Return the test split's features, scaled with ranges fitted on non-test days only."""
    is_test = col("is_test")
    scaled = (
        features.withColumn(
            "is_test", chronological_split(keys, steps, test).eqNullSafe("test")
        )
        .transform(with_own_ranges, keys, fitted_on=~is_test)
        .filter(is_test)
        .transform(minmax_transform)
    )
    feature_map = map_from_arrays(lit(list(MODEL_FEATURES)), "scaled")
    return scaled.select(
        *keys, "stay_date", explode(feature_map).alias("feature", "scaled")
    )
