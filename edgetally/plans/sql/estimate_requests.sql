-- Per archive row: the half-to-even estimate recomputed from count and interval.
SELECT zone, ts, path, country, status, count, sample_interval,
       CAST(round_even(count * sample_interval, 0) AS BIGINT) AS est_requests
FROM requests_hourly
