import json
import math
from statistics import fmean

import pytest

from nightbook.functions.lstm import Lstm
from nightbook.operators import requests, scoring
from nightbook.operators.sequences import build_training_set
from nightbook.plans import features, features_sql, inputs, serving
from tests import awkward, brute_force
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    assert_tables_equal,
    index_by_key,
    make_df,
    collect_records,
    run_sql,
    settings,
)

MODELS = {
    row["model_version"]: brute_force.convert_weights_to_arrays(row)
    for row in awkward.model_versions()
}
LATEST_MODEL = MODELS[10]


def body(first: str = "0.5", days: int = 15, last_width: int = 10) -> str:
    """Build a JSON request body with its first number replaced by the raw text ``first``."""
    rows = [[0.5] * 10] * (days - 1) + [[0.5] * last_width]
    return json.dumps({"data": [rows]}).replace("0.5", first, 1)


# The malformed payloads are synthetic test data.
PAYLOADS_BY_OUTCOME = {
    ("ok", 1, 150): [
        *map(body, ["1", "-1E0", "1e-400", "123456789012345678901234567890"]),
        f"\n {body()}\t\r\n",
        body().replace("{", '{"Data": "x", "seal": [{"data": null}], ', 1),
    ],
    ("bad_shape", 0, 0): ['{"data": []}'],
    ("bad_shape", 2, 0): ['{"data": [[], [[]]]}'],
    ("bad_shape", 1, 140): [body(days=14), body(last_width=0)],
    ("bad_shape", 1, 150): [body("1, 2", last_width=9)],
    ("bad_body", None, None): [
        *map(body, ["null", '"1"', '"NaN"', '""', "true", "[1]", "{}"]),
        *map(body, ["NaN", "-Infinity", "1e999"]),
        *map(body, ["01", "+1", ".5", "1.", "1,", "/**/1"]),
        *[None, "", " ", "null", "7", "{}", "[]", f"[{body()}]", json.dumps(body())],
        *[
            '{"data": null}',
            '{"data": [null]}',
            '{"data": [[null]]}',
            '{"data": [[1]]}',
        ],
        *['{"data": "[[[1]]]"}', '{"data": {}}', '{"data": 1}', '{"data": [[[1]], 2]}'],
        *[body()[:-1], body() + "x", body() + "}", body() * 2, body() + ',"seal":0}'],
        *[
            body() + ', "note": 1',
            f'null,"body":{body()}',
            f"{body()},{body()}",
            body() + "]",
        ],
        *[
            body() + ',{"data":[[[0]]]}]',
            f"{body()}],[{body()}",
            f"1,{body()}",
            body() + ",",
        ],
        *[
            body().replace("data", "DATA"),
            body().replace('"', "'"),
            body().replace('"', ""),
        ],
    ],
}


@pytest.mark.parametrize("expected", PAYLOADS_BY_OUTCOME, ids=str)
def test_request_outcomes(spark, expected):
    df = make_df(
        spark,
        [(payload,) for payload in PAYLOADS_BY_OUTCOME[expected]],
        "payload string",
    )
    for row in requests.parse_sequence_requests(df).collect():
        assert (
            row.outcome,
            row.sequence_count,
            row.number_count,
        ) == expected, row.payload


def test_fuzzed_request_outcomes_match_strict_json_parser(spark):
    # The mutations are synthetic test data.
    valid_json = (
        '{"a":[1,{"b":"c"}], "data" :[ [[1,2.5],[]] , [[-3e2]] ],"d":{"data":[[[4]]]} }'
    )
    tokens = [
        *"{}[]\",:\\ \n\t\x00\x0b0-.e'",
        "null",
        "true",
        "NaN",
        "[]",
        '"x"',
        "1,",
        "\ufeff",
    ]
    members = [
        ',"e":1',
        ',"data":[[[5]]]',
        ',{"data":[[[6]]]}',
        f',"body":{valid_json}',
        f",{valid_json}",
    ]
    payloads = awkward.generate_mutations(valid_json, tokens + members, 20_000)
    payloads += [
        payload + member
        for payload in [valid_json, *payloads[:500]]
        for member in members
    ]
    df = make_df(spark, zip(payloads), "payload string")
    for row in collect_records(requests.parse_sequence_requests(df)):
        outcome = row["outcome"], row["sequence_count"], row["number_count"]
        assert outcome == brute_force.classify_request(row["payload"]), row["payload"]


def test_score_requests_handles_batch_with_no_valid_requests(spark):
    df = make_df(spark, [(None,), ("{",)], "payload string")
    replies_df = requests.score_requests(df, Lstm.from_row(LATEST_MODEL))
    assert_rows_equal(
        replies_df.select("outcome", "prediction"), [("bad_body", None)] * 2
    )


def test_score_requests_uses_highest_model_version(spark, awkward_dir, tmp_path):
    logged_requests = awkward.scoring_requests()
    assert serving.score_requests(spark, awkward_dir, tmp_path).count() == len(
        logged_requests
    )
    payloads_by_id = {
        request_id: payload for request_id, _, _, payload in logged_requests
    }
    for row in spark.read.parquet(str(tmp_path / "replies")).collect():
        if row.outcome == "ok":
            sequence = json.loads(payloads_by_id[row.request_id])["data"][0]
            assert row.prediction == pytest.approx(
                brute_force.predict_lstm(LATEST_MODEL, sequence), 1e-12
            )
            assert json.loads(row.reply) == {"prediction": [[row.prediction]]}
        else:
            assert row.prediction is None
            assert list(json.loads(row.reply)) == ["error"]


def test_score_requests_matches_reference_lstm(spark, medium_dir):
    versions = collect_records(
        run_sql(medium_dir, "FROM model_versions ORDER BY model_version")
    )
    model = brute_force.convert_weights_to_arrays(versions[-1])
    expected = []
    for request in collect_records(
        run_sql(medium_dir, "FROM scoring_requests ORDER BY request_id")
    ):
        outcome = brute_force.classify_request(request["payload"])[0]
        prediction = None
        if outcome == "ok":
            prediction = brute_force.predict_lstm(
                model, json.loads(request["payload"])["data"][0]
            )
        expected.append((request["request_id"], outcome, prediction))
    assert_rows_equal(serving.score_requests(spark, medium_dir), expected)


def test_latest_sequence_produces_valid_request_payload(spark, awkward_dir):
    latest_df = features.latest_sequence(spark, awkward_dir)
    expected = run_sql(awkward_dir, features_sql.LATEST_MODEL_INPUT)
    assert_tables_equal(latest_df.drop("payload"), expected)
    parsed_df = requests.parse_sequence_requests(latest_df.drop("x"))
    assert_tables_equal(parsed_df.select(expected.column_names), expected)


def reference_predictions(data_dir, model, splits=("fit", "validation", "test")):
    ranges = index_by_key(
        run_sql(data_dir, features_sql.FEATURE_SCALER), "property_id", "feature"
    )
    samples = index_by_key(
        run_sql(data_dir, features_sql.TRAINING_SET), "property_id", "target_date"
    )
    for (hotel, day), sample in sorted(samples.items()):
        if sample["split"] in splits:
            low = ranges[hotel, "guests"]["minimum"]
            high = ranges[hotel, "guests"]["maximum"]
            scaled = brute_force.predict_lstm(model, sample["x"])
            actual = round(sample["y"] * (high - low) + low)
            yield hotel, day, sample["split"], scaled, scaled * (
                high - low
            ) + low, actual


def compute_error_metrics(rows):
    errors = [(abs(predicted - actual), abs(actual)) for *_, predicted, actual in rows]
    mape = fmean(error / max(actual, 2**-52) for error, actual in errors)
    rmse = math.sqrt(fmean(error**2 for error, _ in errors))
    return len(errors), fmean(error for error, _ in errors), rmse, mape


def test_score_sequences_predicts_each_day_from_observed_history(spark, awkward_dir):
    with settings(spark, CLUSTER_LIKE_CONF):
        scored_df = serving.score_sequences(spark, awkward_dir)
        assert_rows_equal(
            scored_df, list(reference_predictions(awkward_dir, LATEST_MODEL))
        )


def test_forecast_errors_per_hotel(spark, awkward_dir):
    rows = list(reference_predictions(awkward_dir, LATEST_MODEL, ["test"]))
    hotels = sorted({row[0] for row in rows})
    expected = [
        (hotel, *compute_error_metrics(r for r in rows if r[0] == hotel))
        for hotel in hotels
    ]
    assert_rows_equal(serving.forecast_errors(spark, awkward_dir), expected)


def test_model_versions_are_ranked_by_mae(spark, awkward_dir):
    metrics = {
        v: compute_error_metrics(reference_predictions(awkward_dir, m, ["test"]))
        for v, m in MODELS.items()
    }
    ranking = sorted(metrics, key=lambda version: metrics[version][1])
    expected = [(v, *metrics[v][:3], ranking.index(v) + 1) for v in sorted(metrics)]
    assert_rows_equal(serving.compare_model_versions(spark, awkward_dir), expected)
    samples_df = build_training_set(
        inputs.load_hotel_features(spark, awkward_dir), only_test=True
    )
    versions_df = inputs.model_versions(spark, awkward_dir)
    assert_rows_equal(
        scoring.compare_models(samples_df, versions_df, versions_per_pass=2), expected
    )


def test_pooled_error_metrics_match_metrics_over_all_samples(spark):
    rows = [(1, 100, 110.0), (2, 200, 170.0)]
    scored_df = make_df(
        spark, rows, "property_id int, actual_guests long, predicted_guests double"
    )
    scored_df = scored_df.selectExpr("*", "150D AS baseline_guests")
    expected = (2, 20.0, math.sqrt(500), 0.125)
    assert_rows_equal(scoring.forecast_errors(scored_df, keys=()), [(*expected, 50.0)])
    assert_rows_equal(
        scoring.pool_forecast_errors(scoring.forecast_errors(scored_df)), [expected]
    )


@pytest.mark.parametrize(
    "query",
    [
        serving.score_requests,
        serving.score_sequences,
        serving.forecast_errors,
        serving.compare_model_versions,
        features.latest_sequence,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert not query(spark, empty_dir).collect()
