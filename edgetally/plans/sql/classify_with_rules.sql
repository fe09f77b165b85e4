-- Every archive row labelled by the first matching rule of the edited rule table (default spam).
WITH r AS (SELECT * FROM path_rules WHERE match_kind IN ('exact', 'prefix')),
m AS (
  SELECT h.zone, h.ts, h.path, h.country, h.status, h.est_requests,
         (SELECT r.category FROM r
          WHERE (r.match_kind = 'exact' AND h.path = r.pattern) OR (r.match_kind = 'prefix' AND starts_with(h.path, r.pattern))
          ORDER BY r.rule_order, r.rule_id LIMIT 1) AS category
  FROM requests_hourly h
)
SELECT zone, ts, path, country, status, est_requests, COALESCE(category, 'spam') AS category FROM m
