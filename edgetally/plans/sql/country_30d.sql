-- Legitimate successful traffic per zone and country over the last 30 days.
WITH c AS (
  SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly
  WHERE ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY AND status IN (200, 304)
)
SELECT zone, country, CAST(SUM(est_requests) AS BIGINT) AS requests
FROM c WHERE category IN ('blog', 'site') GROUP BY 1, 2 ORDER BY zone, requests DESC, country
