-- Sampling and stored-versus-recomputed estimates per zone and UTC day.
SELECT zone, CAST(timezone('UTC', ts) AS DATE) AS d, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE sample_interval > 1) AS sampled_rows,
       CAST(SUM(count) AS BIGINT) AS count, CAST(SUM(est_requests) AS BIGINT) AS est_requests,
       CAST(SUM(CAST(round_even(count * sample_interval, 0) AS BIGINT)) AS BIGINT) AS recomputed,
       COUNT(*) FILTER (WHERE est_requests IS DISTINCT FROM CAST(round_even(count * sample_interval, 0) AS BIGINT)) AS mismatched_rows,
       MAX(sample_interval) AS max_interval
FROM requests_hourly GROUP BY 1, 2
