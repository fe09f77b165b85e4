-- Blog, site and spam requests per zone and UTC day, side by side.
WITH c AS (SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly)
SELECT zone,
       timezone('UTC', date_trunc('day', timezone('UTC', ts))) AS d,
       CAST(SUM(CASE WHEN category = 'blog' THEN est_requests ELSE 0 END) AS BIGINT) AS blog,
       CAST(SUM(CASE WHEN category = 'site' THEN est_requests ELSE 0 END) AS BIGINT) AS site,
       CAST(SUM(CASE WHEN category = 'spam' THEN est_requests ELSE 0 END) AS BIGINT) AS spam,
       CAST(SUM(est_requests) AS BIGINT) AS total
FROM c GROUP BY 1, 2 ORDER BY 1, 2
