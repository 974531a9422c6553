"""Min-max scaling of model features, with one set of ranges per series.

A scaler is a DataFrame with one row per series and feature. It grows with the number of series,
so it is joined by key and never collected to the driver. Ranges are attached to rows as the array
columns ``minimum`` and ``maximum``, in feature order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from nightbook.functions.numbers import minmax_inverse, minmax_scale
from nightbook.operators.features import MODEL_FEATURES
from nightbook.operators.series import get_join_keys, full_series_window
from nightbook.schemas import HOTEL_KEYS


def _build_feature_array(func: Callable[[Column], Column]) -> Column:
    return array([func(col(name)).cast("double") for name in MODEL_FEATURES])


def fit_minmax_scaler(
    features: DataFrame, keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Fit a scaler per series, returning ``feature``, ``position``, ``minimum`` and ``maximum``."""
    ranges = features.groupBy(*keys).agg(
        _build_feature_array(F.min).alias("minimum"),
        _build_feature_array(F.max).alias("maximum"),
    )
    exploded_features = posexplode(lit(list(MODEL_FEATURES))).alias(
        "position", "feature"
    )
    return ranges.select("*", exploded_features).selectExpr(
        *keys,
        "feature",
        "position",
        "minimum[position] AS minimum",
        "maximum[position] AS maximum"
    )


def join_scaler_ranges(
    df: DataFrame, scaler: DataFrame, keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Join the scaler's ranges onto ``df``, dropping series that are not in the scaler."""
    sorted_ranges = sort_array(collect_list(struct("position", "minimum", "maximum")))
    ranges = scaler.groupBy(*keys).agg(sorted_ranges.alias("ranges"))
    return df.join(
        ranges.select(*keys, "ranges.minimum", "ranges.maximum"), get_join_keys(keys)
    )


def with_own_ranges(
    features: DataFrame,
    keys: Sequence[str] = HOTEL_KEYS,
    fitted_on: Column | None = None,
    days: WindowSpec | None = None,
) -> DataFrame:
    """Add each series' feature ranges, computed over all rows or those matching ``fitted_on``.

    ``days`` overrides the default window, which spans the full series.
    """
    window = days or full_series_window(keys)

    def apply_fit_mask(value: Column) -> Column:
        return value if fitted_on is None else when(fitted_on, value)

    return features.withColumns(
        {
            "minimum": _build_feature_array(
                lambda value: F.min(apply_fit_mask(value)).over(window)
            ),
            "maximum": _build_feature_array(
                lambda value: F.max(apply_fit_mask(value)).over(window)
            ),
        }
    )


def scale_features(values: Mapping[str, Column] | Column) -> Column:
    """Return the model features in ``values`` as an ordered array, scaled by the row's ranges."""
    mins, maxs = col("minimum"), col("maximum")
    vector = array([values[name] for name in MODEL_FEATURES])
    return transform(vector, lambda value, i: minmax_scale(value, mins[i], maxs[i]))


def minmax_transform(ranged: DataFrame) -> DataFrame:
    """Add the ``scaled`` feature vector. Requires the ``minimum`` and ``maximum`` columns."""
    return ranged.withColumn(
        "scaled", scale_features({n: col(n) for n in MODEL_FEATURES})
    )


def inverse_scale_guests(scaled: Column) -> Column:
    """Convert a scaled prediction back to a guest count using the row's ranges."""
    return minmax_inverse(scaled, col("minimum")[0], col("maximum")[0])
