-- Hours in which the archive differs from the landed answer that should stand.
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
), runs AS (
  SELECT run_id, zone, MIN(since) AS since, MAX("until") AS "until", MAX(pulled_at) AS pulled_at,
         COUNT(*) AS chunks,
         COUNT(*) FILTER (WHERE outcome NOT IN ('ok', 'no_rows')) AS failed,
         COUNT(*) FILTER (WHERE since <> date_trunc('hour', since) OR "until" <> date_trunc('hour', "until")) AS unaligned,
         BOOL_OR(groups = 10000) AS capped
  FROM audited WHERE dataset = 'httpRequestsAdaptiveGroups' GROUP BY run_id, zone
),
run_rows AS (
  SELECT r.run_id, r.zone, COUNT(n.run_id) AS n_rows,
         COUNT(n.run_id) FILTER (WHERE n.ts IS NULL OR n.ts < r.since OR n.ts >= r."until") AS outside
  FROM runs r LEFT JOIN normalized n ON n.run_id = r.run_id AND n.zone = r.zone GROUP BY r.run_id, r.zone
),
dups AS (
  SELECT DISTINCT run_id, zone FROM normalized GROUP BY run_id, zone, ts, path, country, status HAVING COUNT(*) > 1
),
applicable AS (
  SELECT r.*, rr.n_rows FROM runs r JOIN run_rows rr USING (run_id, zone)
  WHERE r.failed = 0 AND r.unaligned = 0 AND rr.outside = 0
    AND NOT EXISTS (SELECT 1 FROM dups d WHERE d.run_id = r.run_id AND d.zone = r.zone)
),
run_hours AS (
  SELECT run_id, zone, pulled_at, unnest(range(since, "until", INTERVAL 1 HOUR)) AS ts FROM applicable
),
winners AS (
  SELECT zone, ts, arg_max(run_id, (pulled_at, run_id)) AS run_id, MAX(pulled_at) AS pulled_at, COUNT(*) AS runs
  FROM run_hours GROUP BY zone, ts
),
answered AS (
  SELECT w.run_id, n.zone, n.ts, n.path, n.country, n.status, n.count, n.sample_interval, n.est_requests, n.bytes
  FROM normalized n JOIN winners w ON w.zone = n.zone AND w.run_id = n.run_id AND w.ts = n.ts
),
stored AS (
  SELECT w.run_id, h.zone, w.ts, h.path, h.country, h.status, h.count, h.sample_interval, h.est_requests, h.bytes
  FROM requests_hourly h JOIN winners w ON w.zone = h.zone AND w.ts = date_trunc('hour', h.ts)
),
pairs AS (
  SELECT COALESCE(a.zone, s.zone) AS zone, COALESCE(a.ts, s.ts) AS ts, COALESCE(a.run_id, s.run_id) AS run_id,
         s.run_id IS NULL AS missing, a.run_id IS NULL AS extra,
         (a.count, a.sample_interval, a.est_requests, a.bytes) <> (s.count, s.sample_interval, s.est_requests, s.bytes) AS differs
  FROM answered a FULL JOIN stored s USING (zone, ts, path, country, status)
)
SELECT zone, ts, run_id, COUNT(*) FILTER (WHERE missing) AS missing, COUNT(*) FILTER (WHERE extra) AS extra,
       COUNT(*) FILTER (WHERE differs AND NOT missing AND NOT extra) AS changed
FROM pairs GROUP BY zone, ts, run_id
HAVING COUNT(*) FILTER (WHERE missing OR extra OR differs) > 0
