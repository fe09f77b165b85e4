-- Requests and percentage share per zone and category (category_summary).
WITH c AS (SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly WHERE TRUE),
     per AS (SELECT zone, category, CAST(SUM(est_requests) AS BIGINT) AS requests FROM c GROUP BY 1, 2)
SELECT zone, category, requests,
       ROUND(100.0::DOUBLE * requests / NULLIF(SUM(requests) OVER (PARTITION BY zone), 0), 1) AS pct
FROM per ORDER BY zone, requests DESC, category
