-- Duplicate keys and null-holding columns of the archive.
WITH n AS (
  SELECT COUNT(*) FILTER (WHERE zone IS NULL) AS zone, COUNT(*) FILTER (WHERE ts IS NULL) AS ts,
         COUNT(*) FILTER (WHERE path IS NULL) AS path, COUNT(*) FILTER (WHERE country IS NULL) AS country,
         COUNT(*) FILTER (WHERE status IS NULL) AS status, COUNT(*) FILTER (WHERE count IS NULL) AS count,
         COUNT(*) FILTER (WHERE sample_interval IS NULL) AS sample_interval,
         COUNT(*) FILTER (WHERE est_requests IS NULL) AS est_requests, COUNT(*) FILTER (WHERE bytes IS NULL) AS bytes
  FROM requests_hourly
),
u AS (UNPIVOT n ON zone, ts, path, country, status, count, sample_interval, est_requests, bytes INTO NAME "column" VALUE "rows")
SELECT 'duplicate_key' AS kind, CAST(NULL AS VARCHAR) AS "column", zone, ts, path, country, status, COUNT(*) AS "rows"
FROM requests_hourly GROUP BY zone, ts, path, country, status HAVING COUNT(*) > 1
UNION ALL
SELECT 'null_value', "column", NULL, NULL, NULL, NULL, NULL, "rows" FROM u WHERE "rows" > 0
