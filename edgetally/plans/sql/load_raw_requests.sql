-- The archive with each zone's rolled-up window replaced by the rolled-up raw lines.
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ray_id) AS _n FROM raw_requests) WHERE _n = 1
),
rolled AS (
  SELECT zone, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS ts, COALESCE(path, '') AS path,
         COALESCE(country, '') AS country, CAST(status AS SMALLINT) AS status, COUNT(*) AS count,
         AVG(COALESCE(NULLIF(sample_interval, 0), 1.0)) AS sample_interval,
         CAST(round_even(COUNT(*) * AVG(COALESCE(NULLIF(sample_interval, 0), 1.0)), 0) AS BIGINT) AS est_requests,
         CAST(SUM(COALESCE(bytes, 0)) AS BIGINT) AS bytes
  FROM lines GROUP BY 1, 2, 3, 4, 5
),
win AS (SELECT zone, MIN(ts) AS since, MAX(ts) + INTERVAL 1 HOUR AS "until" FROM rolled GROUP BY zone)
SELECT h.zone, h.ts, h.path, h.country, h.status, h.count, h.sample_interval, h.est_requests, h.bytes
FROM requests_hourly h LEFT JOIN win ON win.zone = h.zone
WHERE win.zone IS NULL OR h.ts < win.since OR h.ts >= win."until"
UNION ALL
SELECT zone, ts, path, country, status, count, sample_interval, est_requests, bytes FROM rolled
