-- Raw request lines rolled up to the archive's hourly grain.
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ray_id) AS _n FROM raw_requests) WHERE _n = 1
),
rolled AS (
  SELECT zone, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS ts, COALESCE(path, '') AS path,
         COALESCE(country, '') AS country, CAST(status AS SMALLINT) AS status, COUNT(*) AS count,
         AVG(COALESCE(NULLIF(sample_interval, 0), 1.0)) AS sample_interval,
         CAST(round_even(COUNT(*) * AVG(COALESCE(NULLIF(sample_interval, 0), 1.0)), 0) AS BIGINT) AS est_requests,
         CAST(SUM(COALESCE(bytes, 0)) AS BIGINT) AS bytes
  FROM lines GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM rolled
