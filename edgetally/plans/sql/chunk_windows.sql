-- Requested backfill ranges resolved to UTC and cut into chunks of at most 24 hours.
WITH b AS (
  SELECT range_id, zone,
         COALESCE(CAST("until" AS TIMESTAMPTZ), timezone('UTC', date_trunc('hour', timezone('UTC', requested_at)))) AS u,
         since AS since_text, COALESCE(hours, 4) AS h
  FROM backfill_ranges
),
r AS (SELECT range_id, zone, COALESCE(CAST(since_text AS TIMESTAMPTZ), u - to_hours(h)) AS s, u FROM b),
c AS (
  SELECT range_id, zone, u, unnest(range(s, u, INTERVAL 24 HOUR)) AS cs, generate_subscripts(range(s, u, INTERVAL 24 HOUR), 1) AS k
  FROM r WHERE s < u
)
SELECT range_id, zone, CAST(k AS INTEGER) AS chunk, cs AS since, LEAST(cs + INTERVAL 24 HOUR, u) AS "until" FROM c
