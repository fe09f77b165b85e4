-- Every archive row with its declared columns.
SELECT zone, ts, path, country, status, count, sample_interval, est_requests, bytes FROM requests_hourly
