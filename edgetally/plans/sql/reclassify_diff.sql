-- Rows and requests that move category from the default rules to the edited rule table.
WITH r AS (SELECT * FROM path_rules WHERE match_kind IN ('exact', 'prefix')),
m AS (
  SELECT h.zone, h.path, h.est_requests, CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS old_category,
         COALESCE((SELECT r.category FROM r
          WHERE (r.match_kind = 'exact' AND h.path = r.pattern) OR (r.match_kind = 'prefix' AND starts_with(h.path, r.pattern))
          ORDER BY r.rule_order, r.rule_id LIMIT 1), 'spam') AS new_category
  FROM requests_hourly h
)
SELECT zone, old_category, new_category, COUNT(*) AS "rows", COUNT(DISTINCT path) AS paths,
       CAST(SUM(est_requests) AS BIGINT) AS requests
FROM m WHERE old_category <> new_category GROUP BY 1, 2, 3
