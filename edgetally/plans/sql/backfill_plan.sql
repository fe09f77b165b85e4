-- Gaps of missing hours cut into backfill chunks of at most 24 hours.
WITH zones AS (SELECT DISTINCT zone FROM requests_hourly),
hours AS (SELECT unnest(range(TIMESTAMPTZ '2026-06-01 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00', INTERVAL 1 HOUR)) AS ts),
missing AS (
  SELECT z.zone, h.ts FROM zones z, hours h
  WHERE NOT EXISTS (SELECT 1 FROM requests_hourly r WHERE r.zone = z.zone AND r.ts = h.ts)
),
isl AS (SELECT zone, ts, ts - to_hours(row_number() OVER (PARTITION BY zone ORDER BY ts)) AS island FROM missing),
gaps AS (SELECT zone, MIN(ts) AS since, MAX(ts) + INTERVAL 1 HOUR AS "until" FROM isl GROUP BY zone, island),
chunks AS (
  SELECT zone, unnest(range(since, "until", INTERVAL 24 HOUR)) AS since, "until" AS gap_until FROM gaps
)
SELECT zone, since, LEAST(since + INTERVAL 24 HOUR, gap_until) AS "until",
       CAST((epoch(LEAST(since + INTERVAL 24 HOUR, gap_until)) - epoch(since)) / 3600 AS INTEGER) AS hours
FROM chunks
