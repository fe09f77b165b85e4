-- Hours of the 30 days before as_of without an archive row, per zone with rows.
WITH zones AS (SELECT DISTINCT zone FROM requests_hourly),
hours AS (SELECT unnest(range(TIMESTAMPTZ '2026-06-01 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00', INTERVAL 1 HOUR)) AS ts)
SELECT z.zone, h.ts FROM zones z, hours h
WHERE NOT EXISTS (SELECT 1 FROM requests_hourly r WHERE r.zone = z.zone AND r.ts = h.ts)
