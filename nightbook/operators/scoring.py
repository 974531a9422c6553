"""One-day-ahead predictions and their error metrics."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
)
from pyspark.sql.types import DoubleType, StructType

from nightbook.functions.lstm import Lstm
from nightbook.functions.tensors import to_tensor
from nightbook.operators.ordering import rank_by
from nightbook.operators.scaling import inverse_scale_guests
from nightbook.schemas import HOTEL_KEYS, MODEL_FIELDS, WEIGHT_COLUMNS, fields
from nightbook.sources.scratch import checkpoint

# Lower bound on the MAPE denominator, which keeps the error finite on days with zero guests.
_MAPE_EPSILON = 2.0**-52


def _require_shared_models(model_versions: DataFrame, versions: Sequence[int]) -> None:
    if set(HOTEL_KEYS) & set(model_versions.columns) or len(set(versions)) < len(
        versions
    ):
        raise ValueError(
            "This job needs one shared model per version; forecast_run uses those of single hotels"
        )
    if not versions:
        raise LookupError("There is no stored model version")


def load_latest_network(model_versions: DataFrame) -> Lstm:
    """Load the shared model with the highest ``model_version``, small enough to send to tasks."""
    rows = model_versions.orderBy(desc("model_version")).take(2)
    _require_shared_models(model_versions, [row.model_version for row in rows])
    return Lstm.from_row(rows[0])


def explode_model_weights(
    models: DataFrame, keys: Sequence[str] = ("model_version",)
) -> DataFrame:
    """Explode a model table to one row per weight, with ``tensor``, ``position`` and ``weight``."""
    tensors = map_from_arrays(
        lit([*WEIGHT_COLUMNS, "output_bias"]),
        array(*WEIGHT_COLUMNS, array("output_bias")),
    )
    tensors_df = models.select(*keys, explode(tensors).alias("tensor", "weights"))
    return tensors_df.select(
        *keys, "tensor", posexplode("weights").alias("position", "weight")
    )


def predict(network: Lstm, x: Column) -> Column:
    """Run batched inference on a column of sequences. A null sequence yields null."""

    @arrow_udf("double")
    def lstm_output(sequences: pa.Array) -> pa.Array:
        outputs = pa.array(network.predict(to_tensor(sequences.drop_null())))
        nulls = pa.nulls(len(sequences), pa.float64())
        return pc.replace_with_mask(nulls, sequences.is_valid(), outputs)

    return lstm_output(x)


def score_sequences(samples: DataFrame, network: Lstm) -> DataFrame:
    """Replace ``x`` with one shared model's ``scaled_prediction`` and ``predicted_guests``."""
    scored = samples.withColumn("scaled_prediction", predict(network, col("x"))).drop(
        "x"
    )
    return scored.withColumn(
        "predicted_guests", inverse_scale_guests(col("scaled_prediction"))
    )


def score_with_series_models(
    samples: DataFrame, models: DataFrame, keys: Sequence[str] = HOTEL_KEYS
) -> DataFrame:
    """Like ``score_sequences``, but with one model per series. Series without a model are dropped.

    Cogrouping passes each model once per series, whereas a join would copy it onto every sample.
    """

    def score_group(series: pa.Table, model: pa.Table) -> pa.Table:
        if model.num_rows:
            row = {
                field.name: to_tensor(model[field.name][:1])[0]
                for field in MODEL_FIELDS
            }
            outputs = Lstm.from_row(row).predict(to_tensor(series["x"]))
        else:
            series, outputs = series.slice(0, 0), []
        predictions = pa.array(outputs, pa.float64())
        return series.drop_columns("x").append_column("scaled_prediction", predictions)

    weights = models.select(*keys, *[field.name for field in MODEL_FIELDS])
    schema = StructType(
        samples.drop("x").schema.fields + fields(DoubleType(), "scaled_prediction")
    )
    scored = (
        samples.groupBy(*keys)
        .cogroup(weights.groupBy(*keys))
        .applyInArrow(score_group, schema)
    )
    return scored.withColumn(
        "predicted_guests", inverse_scale_guests(col("scaled_prediction"))
    )


def forecast_errors(scored: DataFrame, keys: Sequence[str] = HOTEL_KEYS) -> DataFrame:
    """Compute MAE and RMSE in guests, MAPE as a fraction, and the baseline MAE for comparison."""
    actual = col("actual_guests")
    error = F.abs(col("predicted_guests") - actual)
    return scored.groupBy(*keys).agg(
        count("*").alias("test_samples"),
        avg(error).alias("mae"),
        # Keep floating-point rounding from pushing RMSE below MAE when all errors are equal.
        greatest(sqrt(avg(error * error)), avg(error)).alias("rmse"),
        avg(error / greatest(F.abs(actual), lit(_MAPE_EPSILON))).alias("mape"),
        avg(F.abs(col("baseline_guests") - actual)).alias("baseline_mae"),
    )


def pool_forecast_errors(errors: DataFrame) -> DataFrame:
    """Aggregate the output of ``forecast_errors`` into one row, weighted by sample count."""
    return errors.selectExpr(
        "nvl(sum(test_samples), 0) AS test_samples",
        "try_divide(sum(test_samples * mae), sum(test_samples)) AS mae",
        "sqrt(try_divide(sum(test_samples * rmse * rmse), sum(test_samples))) AS rmse",
        "try_divide(sum(test_samples * mape), sum(test_samples)) AS mape",
    )


def _evaluate_versions(samples: DataFrame, models: Sequence[Row]) -> DataFrame:
    versions = lit([model.model_version for model in models]).cast("array<bigint>")
    outputs = array([predict(Lstm.from_row(model), col("x")) for model in models])
    by_version = explode(map_from_arrays(versions, "outputs")).alias(
        "model_version", "scaled"
    )
    scored = samples.withColumn("outputs", outputs).select("*", by_version)
    predicted = scored.withColumn(
        "predicted_guests", inverse_scale_guests(col("scaled"))
    )
    return forecast_errors(predicted, ["model_version"]).drop("mape", "baseline_mae")


def compare_models(
    samples: DataFrame, model_versions: DataFrame, versions_per_pass: int = 32
) -> DataFrame:
    """Rank the versions of a shared model by their error on the same samples.

    Each pass over the samples scores ``versions_per_pass`` versions, sending their weights to the
    tasks. With multiple passes, each is checkpointed so that no query plan holds all the weights.
    """
    versions = [
        row.model_version for row in model_versions.select("model_version").collect()
    ]
    _require_shared_models(model_versions, versions)
    error_dfs = []
    for batch in batched(versions, versions_per_pass):
        models = model_versions.filter(col("model_version").isin(*batch)).collect()
        errors = _evaluate_versions(samples, models)
        error_dfs.append(checkpoint(errors) if len(batch) < len(versions) else errors)
    return reduce(DataFrame.union, error_dfs).withColumn(
        "rank", rank_by("mae", "-model_version")
    )
