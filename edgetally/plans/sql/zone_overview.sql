-- One line per zone: rows, requests, bytes, per-category requests, spam share and span.
WITH c AS (SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly),
z AS (
  SELECT zone, COUNT(*) AS "rows", CAST(SUM(est_requests) AS BIGINT) AS requests, CAST(SUM(bytes) AS BIGINT) AS bytes,
         CAST(SUM(CASE WHEN category = 'blog' THEN est_requests ELSE 0 END) AS BIGINT) AS blog,
         CAST(SUM(CASE WHEN category = 'site' THEN est_requests ELSE 0 END) AS BIGINT) AS site,
         CAST(SUM(CASE WHEN category = 'spam' THEN est_requests ELSE 0 END) AS BIGINT) AS spam,
         MIN(ts) AS since, MAX(ts) AS "until"
  FROM c GROUP BY zone
)
SELECT zone, "rows", requests, bytes, blog, site, spam,
       ROUND(100.0::DOUBLE * spam / NULLIF(requests, 0), 1) AS spam_pct, since, "until"
FROM z
