-- Every hour of each zone's archive span, gaps filled from the fallback dataset.
WITH totals AS (
-- Fallback hourly totals per zone, newest pull winning each hour.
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
), fgroups AS (
  SELECT pull_id, zone, pulled_at, unnest(from_json(json_extract(j, '$.data.viewer.zones[0].httpRequests1hGroups'), '[{"dimensions":{"datetime":"VARCHAR"},"sum":{"requests":"BIGINT","bytes":"BIGINT","countryMap":[{"clientCountryName":"VARCHAR","requests":"BIGINT"}],"responseStatusMap":[{"edgeResponseStatus":"INTEGER","requests":"BIGINT"}]}}]')) AS g
  FROM audited WHERE outcome = 'ok' AND dataset = 'httpRequests1hGroups'
),
fwin AS (
  SELECT * FROM (
    SELECT zone, timezone('UTC', CAST(strptime(g.dimensions.datetime, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP)) AS ts, pull_id, g,
           row_number() OVER (PARTITION BY zone, timezone('UTC', CAST(strptime(g.dimensions.datetime, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP))
                              ORDER BY pulled_at DESC, pull_id DESC) AS _r
    FROM fgroups) WHERE _r = 1
)
SELECT zone, ts, g.sum.requests AS requests, g.sum.bytes AS bytes, pull_id FROM fwin
),
stored AS (
  SELECT zone, date_trunc('hour', ts) AS ts, CAST(SUM(est_requests) AS BIGINT) AS requests, CAST(SUM(bytes) AS BIGINT) AS bytes
  FROM requests_hourly GROUP BY 1, 2
),
hours AS (SELECT zone, unnest(range(MIN(ts), MAX(ts) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ts FROM stored GROUP BY zone)
SELECT h.zone, h.ts,
       CASE WHEN s.zone IS NOT NULL THEN s.requests ELSE t.requests END AS requests,
       CASE WHEN s.zone IS NOT NULL THEN s.bytes ELSE t.bytes END AS bytes,
       CASE WHEN s.zone IS NOT NULL THEN 'archive' WHEN t.zone IS NOT NULL THEN 'fallback' ELSE 'none' END AS source
FROM hours h LEFT JOIN stored s USING (zone, ts) LEFT JOIN totals t USING (zone, ts)
