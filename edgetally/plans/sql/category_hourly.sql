-- Requests and bytes per zone, hour and category, all statuses and all time.
WITH c AS (SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly)
SELECT zone, ts, category, CAST(SUM(est_requests) AS BIGINT) AS requests, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM c GROUP BY zone, ts, category
