-- Triage of every distinct landed pull.
WITH pulls AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pull_id) AS _n FROM api_pulls) WHERE _n = 1
),
jb AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM pulls),
audit AS (
  SELECT *,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
         WHEN j IS NULL THEN 'malformed'
         WHEN json_type(j, '$.errors') = 'ARRAY' AND json_array_length(j, '$.errors') > 0 THEN 'graphql_error'
         WHEN COALESCE(json_array_length(j, '$.data.viewer.zones'), 0) = 0 THEN 'no_zone'
         WHEN COALESCE(json_array_length(j, '$.data.viewer.zones[0].' || dataset), 0) = 0 THEN 'no_rows'
         ELSE 'ok' END AS outcome
  FROM jb
),
audited AS (
  SELECT *,
    CAST(CASE WHEN outcome = 'ok' THEN json_array_length(j, '$.data.viewer.zones[0].' || dataset) ELSE 0 END AS INTEGER) AS groups,
    CASE WHEN outcome = 'graphql_error' THEN array_to_string(json_extract_string(j, '$.errors[*].message'), '; ') END AS message
  FROM audit
)
SELECT pull_id, run_id, zone, dataset, outcome, groups, message FROM audited
