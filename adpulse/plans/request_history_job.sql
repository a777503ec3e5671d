-- One row per request id of the five logs; rows that repeat in full count once.
WITH r AS (SELECT DISTINCT * FROM ad_requests), p AS (SELECT DISTINCT * FROM persona_decisions), t AS (SELECT DISTINCT * FROM targeting_decisions),
v AS (SELECT DISTINCT * FROM ad_views), a AS (SELECT DISTINCT * FROM ad_actions),
ids AS (SELECT tracking_id AS request_id FROM r UNION SELECT ad_viewid FROM p UNION SELECT avi FROM t UNION SELECT ad_view_id FROM v UNION SELECT ad_view_id FROM a),
line AS (
  SELECT *, row_number() OVER (PARTITION BY tracking_id ORDER BY call_time NULLS LAST, udid NULLS LAST, exp_label NULLS LAST, control_test NULLS LAST, day NULLS LAST) AS k,
         count(*) OVER (PARTITION BY tracking_id) AS n
  FROM r)
SELECT request_id, udid, exp_label, control_test, day, coalesce(line.n, 0) AS request_lines, coalesce(p.n, 0) AS v1_decisions, coalesce(t.n, 0) AS v2_decisions,
       coalesce(t.yes, 0) AS v2_accepted, coalesce(v.n, 0) AS views, coalesce(a.n, 0) AS conversions, coalesce(-a.amount / 100, 0) AS spend
FROM ids LEFT JOIN line ON line.tracking_id = request_id AND k = 1
LEFT JOIN (SELECT ad_viewid AS id, count(*) AS n FROM p GROUP BY 1) p ON p.id = request_id
LEFT JOIN (SELECT avi AS id, count(*) AS n, count(*) FILTER (accepted = 'true') AS yes FROM t GROUP BY 1) t ON t.id = request_id
LEFT JOIN (SELECT ad_view_id AS id, count(*) AS n FROM v GROUP BY 1) v ON v.id = request_id
LEFT JOIN (SELECT ad_view_id AS id, count(*) AS n, CAST(sum(advertiser_amount) AS DOUBLE) AS amount FROM a GROUP BY 1) a ON a.id = request_id
WHERE request_id IS NOT NULL
