-- Top 15 by country per zone for each dashboard period, successful loads only.
WITH periods AS (
  SELECT * FROM (VALUES ('day', 1), ('week', 7), ('quarter', 90), ('semester', 180), ('year', 365), ('all', NULL)) AS t(period, days)
),
c AS (SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly WHERE status IN (200, 304)),
t AS (
  SELECT p.period, c.zone, c.country, CAST(SUM(c.est_requests) AS BIGINT) AS requests
  FROM periods p JOIN c ON p.days IS NULL OR c.ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - to_days(p.days)
  WHERE category IN ('blog', 'site') GROUP BY 1, 2, 3
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period, zone ORDER BY requests DESC, country) AS INTEGER) AS rank FROM t)
SELECT period, zone, rank, country, requests FROM r WHERE rank <= 15
