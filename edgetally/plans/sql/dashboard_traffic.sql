-- Traffic series for every period and granularity pair of the dashboard.
WITH pairs AS (
  SELECT * FROM (VALUES ('day', 'hour', 1), ('day', 'day', 1), ('week', 'hour', 7), ('week', 'day', 7), ('week', 'month', 7),
    ('quarter', 'day', 90), ('quarter', 'month', 90), ('semester', 'day', 180), ('semester', 'month', 180),
    ('year', 'day', 365), ('year', 'month', 365), ('all', 'day', NULL), ('all', 'month', NULL)) AS t(period, granularity, days)
),
c AS (SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly)
SELECT p.period, p.granularity, c.zone, epoch_ms(date_trunc(p.granularity, timezone('UTC', c.ts))) AS ts_ms,
       CAST(SUM(CASE WHEN category = 'blog' THEN est_requests ELSE 0 END) AS BIGINT) AS blog,
       CAST(SUM(CASE WHEN category = 'site' THEN est_requests ELSE 0 END) AS BIGINT) AS site,
       CAST(SUM(CASE WHEN category = 'spam' THEN est_requests ELSE 0 END) AS BIGINT) AS spam,
       CAST(SUM(est_requests) AS BIGINT) AS total
FROM pairs p JOIN c ON p.days IS NULL OR c.ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - to_days(p.days)
GROUP BY 1, 2, 3, 4
