-- Most-read blog posts per zone over the last 30 days, successful loads, top 50.
WITH c AS (
  SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly
  WHERE ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY AND status IN (200, 304)
),
t AS (SELECT zone, path, CAST(SUM(est_requests) AS BIGINT) AS requests FROM c WHERE category = 'blog' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY requests DESC, path) AS INTEGER) AS rank FROM t)
SELECT zone, rank, path, requests FROM r WHERE rank <= 50
