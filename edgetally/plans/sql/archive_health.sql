-- Archive extent per zone.
SELECT zone, COUNT(*) AS "rows", MIN(ts) AS since, MAX(ts) AS "until", CAST(epoch(MAX(ts)) AS BIGINT) AS until_ts
FROM requests_hourly GROUP BY zone
