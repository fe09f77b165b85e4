-- Blog requests, site requests and spam share per zone over the last week.
WITH c AS (
  SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly
  WHERE ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
),
per AS (SELECT zone, category, CAST(SUM(est_requests) AS BIGINT) AS requests FROM c GROUP BY 1, 2),
pct AS (
  SELECT zone, category, requests,
         ROUND(100.0::DOUBLE * requests / NULLIF(SUM(requests) OVER (PARTITION BY zone), 0), 1) AS pct
  FROM per
),
zones AS (SELECT DISTINCT zone FROM requests_hourly)
SELECT z.zone,
       CAST(COALESCE(MAX(CASE WHEN category = 'blog' THEN requests END), 0) AS BIGINT) AS blog_requests,
       CAST(COALESCE(MAX(CASE WHEN category = 'site' THEN requests END), 0) AS BIGINT) AS site_requests,
       CAST(COALESCE(MAX(CASE WHEN category = 'spam' THEN pct END), 0.0) AS DOUBLE) AS spam_pct
FROM zones z LEFT JOIN pct p ON p.zone = z.zone
GROUP BY z.zone
