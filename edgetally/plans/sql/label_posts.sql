-- Top posts of the quarter with slug, link and a short display label.
WITH c AS (
  SELECT *, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category FROM requests_hourly
  WHERE ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY AND status IN (200, 304)
),
t AS (SELECT zone, path, CAST(SUM(est_requests) AS BIGINT) AS requests FROM c WHERE category = 'blog' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY requests DESC, path) AS INTEGER) AS rank FROM t),
s1 AS (SELECT *, CASE WHEN starts_with(path, '/blog/') THEN substr(path, 7) ELSE path END AS b FROM r WHERE rank <= 15),
s2 AS (SELECT *, COALESCE(NULLIF(CASE WHEN ends_with(b, '/') THEN substr(b, 1, length(b) - 1) ELSE b END, ''), path) AS slug FROM s1)
SELECT zone, rank, path, requests, slug, 'https://site.example' || path AS url,
       CASE WHEN length(slug) <= 30 THEN slug ELSE substr(slug, 1, 29) || '…' END AS label
FROM s2
