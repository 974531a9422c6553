"""Score JSON prediction requests in batch or streaming. Malformed requests never fail the job."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    map_from_arrays,
    shiftright,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from nightbook.functions.lstm import Lstm
from nightbook.operators.columns import with_columns_no_pushdown
from nightbook.operators.features import MODEL_FEATURES
from nightbook.operators.scoring import predict
from nightbook.operators.sequences import SEQUENCE_DAYS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_SCHEMA = "array<struct<data: array<array<array<double>>>>>"
_ERROR_MESSAGES = {
    "bad_body": "The body must be a JSON object whose data is a 3-level list of finite numbers",
    "bad_shape": f"data must hold 1 sequence of {SEQUENCE_DAYS} x {len(MODEL_FEATURES)} numbers",
}


def build_request_payload(sequence: Column) -> Column:
    """Serialize an input sequence as a JSON prediction request."""
    return to_json(struct(array(sequence).alias("data")))


def _payload_checksum(payload: Column) -> Column:
    """Hash the payload to 53 bits so that the result is exactly representable as a double."""
    return shiftright(xxhash64(payload), 11)


def _parse_with_checksum(payload: Column) -> Column:
    """Parse the payload as the first element of a JSON array that ends with its checksum.

    ``from_json`` stops after the first value and ignores trailing text. The checksum is the
    second and last element only if the payload is exactly one JSON value.
    """
    envelope = concat(
        lit("["), payload, lit(',{"data":[[['), _payload_checksum(payload), lit("]]]}]")
    )
    return from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def parse_sequence_requests(requests: DataFrame, column: str = "payload") -> DataFrame:
    """Parse ``{"data": [[[...]]]}`` payloads and validate their type and shape.

    Adds ``outcome`` (``ok``, ``bad_body`` or ``bad_shape``), ``sequence_count`` and
    ``number_count`` for well-formed payloads, and the input sequence ``x`` for valid ones.
    """
    payload = col(column)
    data = col("_data")
    numbers = col("_numbers")
    elements = col("_envelope.data")
    checksum = flatten(flatten(get(elements, 1)))
    has_valid_checksum = (size(elements) == 2) & (
        checksum == array(_payload_checksum(payload).cast("double"))
    )
    parsed = (
        with_columns_no_pushdown(requests, {"_envelope": _parse_with_checksum(payload)})
        .withColumn("_data", when(has_valid_checksum, get(elements, 0)))
        .withColumn("_numbers", flatten(flatten(data)))
    )
    # A null at any depth makes this null, which is treated as a malformed payload.
    is_well_formed = forall(numbers, lambda number: F.abs(number) < math.inf)
    sequence = get(data, 0)
    expected_widths = lit([len(MODEL_FEATURES)] * SEQUENCE_DAYS)
    has_valid_shape = (size(data) == 1) & (
        transform(sequence, lambda row: size(row)) == expected_widths
    )
    outcome_expr = when(
        is_well_formed, when(has_valid_shape, "ok").otherwise("bad_shape")
    ).otherwise("bad_body")
    outcome = col("outcome")
    return parsed.withColumn("outcome", outcome_expr).select(
        *requests.columns,
        outcome,
        when(outcome != "bad_body", size(data)).alias("sequence_count"),
        when(outcome != "bad_body", size(numbers)).alias("number_count"),
        when(outcome == "ok", sequence).alias("x"),
    )


def score_requests(requests: DataFrame, model: Lstm) -> DataFrame:
    """Replace each ``payload`` with its ``outcome``, scaled ``prediction`` and JSON ``reply``."""
    parsed = parse_sequence_requests(requests)
    scored = parsed.withColumn("prediction", predict(model, col("x")))
    outcome = col("outcome")
    error_messages = map_from_arrays(
        lit(list(_ERROR_MESSAGES)), lit(list(_ERROR_MESSAGES.values()))
    )
    reply = when(
        outcome == "ok", to_json(struct(array(array("prediction")).alias("prediction")))
    ).otherwise(to_json(struct(error_messages[outcome].alias("error"))))
    passthrough_columns = [name for name in requests.columns if name != "payload"]
    return scored.select(
        *passthrough_columns, "outcome", "prediction", reply.alias("reply")
    )


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Keep one reply per ``request_id``, regardless of how often or how late it was retried.

    In streaming, Spark shuffles every duplicate of an ID to the same task. Deduplicating each
    Arrow batch first prevents a retry storm from skewing that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return replies.mapInArrow(deduplicate_batches, replies.schema).dropDuplicates(
        ["request_id"]
    )
