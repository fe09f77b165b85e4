-- Rows and requests each rule of the edited rule table labels, per zone (first match wins).
WITH r AS (SELECT * FROM path_rules WHERE match_kind IN ('exact', 'prefix') AND pattern IS NOT NULL),
m AS (
  SELECT h.zone, h.est_requests,
         (SELECT r.rule_id FROM r
          WHERE (r.match_kind = 'exact' AND h.path = r.pattern) OR (r.match_kind = 'prefix' AND starts_with(h.path, r.pattern))
          ORDER BY r.rule_order, r.rule_id LIMIT 1) AS rule_id
  FROM requests_hourly h
),
g AS (SELECT zone, rule_id, COUNT(*) AS "rows", CAST(SUM(est_requests) AS BIGINT) AS requests FROM m GROUP BY 1, 2)
SELECT g.zone, g.rule_id, p.rule_order, COALESCE(p.category, 'spam') AS category, p.match_kind, p.pattern, g."rows", g.requests
FROM g LEFT JOIN path_rules p ON p.rule_id = g.rule_id
