-- Lateness of request lines per zone and UTC day.
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ray_id) AS _n FROM raw_requests) WHERE _n = 1
),
d AS (SELECT zone, CAST(timezone('UTC', ts) AS DATE) AS d, epoch_us(received_at) - epoch_us(ts) AS delay FROM lines)
SELECT zone, d, COUNT(*) AS lines, COUNT(*) FILTER (WHERE delay > 14400000000::BIGINT) AS late_lines,
       (COUNT(*) FILTER (WHERE delay > 14400000000::BIGINT))::DOUBLE / COUNT(*) AS late_share,
       CAST(floor(MAX(delay) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d GROUP BY 1, 2
