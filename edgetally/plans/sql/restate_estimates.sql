-- The archive with every estimate by the current method: count times interval, rounded half to even.
SELECT zone, ts, path, country, status, count, sample_interval,
       CAST(round_even(count * sample_interval, 0) AS BIGINT) AS est_requests, bytes
FROM requests_hourly
