-- March 2026: conversions, charges and reversals per app, per partner and over all.
WITH a AS (SELECT DISTINCT * FROM ad_actions WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'),
j AS (SELECT partner_id, app_id, app_name, advertiser_amount AS x FROM a JOIN app_partners ON publisher_app_id = app_id),
s AS (
  SELECT 'app' AS level, partner_id, app_id, app_name, x FROM j
  UNION ALL SELECT 'partner', partner_id, NULL, NULL, x FROM j
  UNION ALL SELECT 'all', NULL, NULL, NULL, x FROM j)
SELECT level, partner_id, app_id, app_name, count(*) AS conversions, coalesce(-sum(x) FILTER (x < 0), 0) / 100 AS charges,
       coalesce(sum(x) FILTER (x > 0), 0) / 100 AS reversals, -coalesce(sum(x), 0) / 100 AS spend
FROM s GROUP BY 1, 2, 3, 4
