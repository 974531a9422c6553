"""DuckDB SQL reference queries for stored model weights and prediction request validation."""

from nightbook.schemas import WEIGHT_COLUMNS

MODEL_WEIGHTS = f"""
SELECT model_version, tensor, unnest(range(len(weights)))::INT AS position,
    unnest(weights) AS weight,
    model_version = (SELECT max(model_version) FROM model_versions) AS is_latest
FROM (SELECT * REPLACE ([output_bias] AS output_bias) FROM model_versions)
UNPIVOT (weights FOR tensor IN ({", ".join(WEIGHT_COLUMNS)}, output_bias))"""

REQUEST_OUTCOMES = r"""
WITH members AS (
    SELECT request_id, try(json_extract(payload, '$.data')) AS member FROM scoring_requests),
decoded AS (
    SELECT request_id, try_cast(member AS DOUBLE[][][]) AS lenient,
        CASE WHEN regexp_full_match(member || lenient::VARCHAR, '[-+.,0-9eE\[\]\s]*')
            THEN lenient END AS data
    FROM members)
SELECT request_id,
    CASE WHEN data IS NULL THEN 'bad_body'
        WHEN len(data) = 1 AND len(data[1]) = 15
            AND list_distinct([len(day) FOR day IN data[1]]) = [10] THEN 'ok'
        ELSE 'bad_shape' END AS outcome,
    len(data)::INT AS sequence_count, len(flatten(flatten(data)))::INT AS number_count
FROM decoded"""
