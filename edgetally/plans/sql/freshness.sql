-- Collector freshness per zone from the age of the newest hour bucket.
WITH n AS (SELECT zone, MAX(ts) AS newest FROM requests_hourly GROUP BY zone),
a AS (
  SELECT zone, newest,
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(newest)) / 60000000.0) AS BIGINT) AS m
  FROM n
),
b AS (SELECT *, CAST(floor(m / 60.0) AS BIGINT) AS h FROM a),
c AS (SELECT *, CAST(floor(h / 24.0) AS BIGINT) AS d FROM b)
SELECT zone, newest, m AS age_minutes,
       CASE WHEN h < 3 THEN 'ok' WHEN h < 12 THEN 'warn' ELSE 'dead' END AS status,
       CASE WHEN d > 0 THEN d || 'd ago' WHEN h > 0 THEN h || 'h ago' WHEN m > 0 THEN m || 'm ago' ELSE 'just now' END
         AS age_label
FROM c
