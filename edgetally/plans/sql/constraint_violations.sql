-- Keys repeated within one run's normalized rows.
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
), raw AS (
  SELECT pull_id, run_id, zone, unnest(from_json(json_extract(j, '$.data.viewer.zones[0].httpRequestsAdaptiveGroups'), '[{"count":"BIGINT","dimensions":{"datetimeHour":"VARCHAR","clientRequestPath":"VARCHAR","clientCountryName":"VARCHAR","edgeResponseStatus":"INTEGER"},"sum":{"edgeResponseBytes":"BIGINT"},"avg":{"sampleInterval":"DOUBLE"}}]')) AS g
  FROM audited WHERE outcome = 'ok' AND dataset = 'httpRequestsAdaptiveGroups'
),
unwrapped AS (
  SELECT pull_id, run_id, zone, g.dimensions.datetimeHour AS datetime_hour, g.dimensions.clientRequestPath AS path,
         g.dimensions.clientCountryName AS country, g.dimensions.edgeResponseStatus AS status, g.count AS count,
         g.sum.edgeResponseBytes AS bytes, g.avg.sampleInterval AS sample_interval
  FROM raw
),
normalized AS (
  SELECT pull_id, run_id, zone,
         timezone('UTC', CAST(strptime(datetime_hour, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP)) AS ts,
         COALESCE(path, '') AS path, COALESCE(country, '') AS country, CAST(status AS SMALLINT) AS status,
         count, COALESCE(NULLIF(sample_interval, 0), 1.0) AS sample_interval,
         CAST(round_even(count * COALESCE(NULLIF(sample_interval, 0), 1.0), 0) AS BIGINT) AS est_requests,
         COALESCE(bytes, 0) AS bytes
  FROM unwrapped
)
SELECT run_id, zone, ts, path, country, status, COUNT(*) AS "rows"
FROM normalized GROUP BY run_id, zone, ts, path, country, status HAVING COUNT(*) > 1
