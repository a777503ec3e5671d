-- SDK 11.2.0 on android apps, 10 to 17 March 2026: devices on and off the release and the uniqueness of their publisher user ids.
WITH d AS (
  SELECT v.app_id, udid, coalesce(bool_or(library_version = '11.2.0'), false) AS is_on
  FROM ad_views v JOIN app_partners p ON v.app_id = p.app_id AND app_platform = 'android'
  WHERE day BETWEEN DATE '2026-03-10' AND DATE '2026-03-17' AND udid IS NOT NULL GROUP BY 1, 2),
u AS (SELECT app_id, count(*) FILTER (is_on) AS users_on, count(*) FILTER (NOT is_on) AS users_off FROM d GROUP BY 1),
c AS (
  SELECT app_id, count(*) FILTER (is_on) AS n1, count(*) FILTER (NOT is_on) AS n0,
         count(DISTINCT publisher_user_id) FILTER (is_on) AS i1, count(DISTINCT publisher_user_id) FILTER (NOT is_on) AS i0
  FROM ad_actions a JOIN d ON a.publisher_app_id = d.app_id AND a.udid = d.udid
  WHERE day BETWEEN DATE '2026-03-10' AND DATE '2026-03-17' GROUP BY 1)
SELECT p.app_id, app_name, partner_id, partner_name, users_on, users_off, coalesce(n1, 0) AS conversions_on, coalesce(n0, 0) AS conversions_off,
       CASE WHEN n1 > 0 THEN ((200 * i1 + n1) // (2 * n1)) / 100 END AS unique_on, CASE WHEN n0 > 0 THEN ((200 * i0 + n0) // (2 * n0)) / 100 END AS unique_off
FROM u JOIN app_partners p USING (app_id) LEFT JOIN c USING (app_id) WHERE users_on > 0
