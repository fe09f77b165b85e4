-- Spam paths per zone first seen in the last day.
WITH c AS (SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly),
g AS (
  SELECT zone, path, MIN(ts) AS first_seen, CAST(SUM(est_requests) AS BIGINT) AS requests,
         COUNT(DISTINCT status) AS statuses
  FROM c WHERE category = 'spam' GROUP BY 1, 2
)
SELECT zone, path, first_seen, requests, statuses FROM g
WHERE first_seen > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 1 DAY
