-- Requests of each post per week since the day it was first read.
WITH daily AS (
  SELECT zone, path, CAST(timezone('UTC', ts) AS DATE) AS d, CAST(SUM(est_requests) AS BIGINT) AS requests
  FROM requests_hourly WHERE starts_with(path, '/blog/') AND status IN (200, 304) GROUP BY 1, 2, 3
),
posts AS (SELECT zone, path, MIN(d) AS first_day, SUM(requests) AS total FROM daily GROUP BY 1, 2)
SELECT zone, path, CAST((d - first_day) // 7 AS INTEGER) AS week, first_day, CAST(SUM(requests) AS BIGINT) AS requests,
       CAST(SUM(requests) AS DOUBLE) / NULLIF(CAST(ANY_VALUE(total) AS DOUBLE), 0) AS share
FROM daily JOIN posts USING (zone, path) GROUP BY zone, path, week, first_day
