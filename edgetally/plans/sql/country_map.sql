-- Every map region per zone with the week's top-15 country totals attached.
WITH c AS (
  SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly
  WHERE ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY AND status IN (200, 304)
),
t AS (SELECT zone, country, CAST(SUM(est_requests) AS BIGINT) AS requests FROM c WHERE category IN ('blog', 'site') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY requests DESC, country) AS rank FROM t),
top AS (SELECT zone, lower(country) AS region_key, CAST(SUM(requests) AS BIGINT) AS requests FROM r WHERE rank <= 15 GROUP BY 1, 2),
zones AS (SELECT DISTINCT zone FROM requests_hourly)
SELECT z.zone, g.region_key, g.label, top.requests
FROM zones z CROSS JOIN geo_regions g
LEFT JOIN top ON top.zone = z.zone AND top.region_key = g.region_key
