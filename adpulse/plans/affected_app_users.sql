-- Distinct devices, any SDK version, on 2026-03-10 of that day's currency_views apps.
WITH sv AS (
  SELECT v.udid, v.day, ap.app_id, ap.app_name, ap.partner_id, ap.partner_name, c.callback_url,
         CASE WHEN c.callback_url ILIKE '%TAP_POINTS_CURRENCY%' THEN 'Managed' ELSE 'Non-managed' END AS currency_type
  FROM ad_views v JOIN app_partners ap ON v.app_id = ap.app_id JOIN currencies c ON v.currency_id = c.currency_id
  WHERE v.library_version = '11.2.0' AND ap.app_platform = 'android'
), a AS (
  SELECT app_id, app_name, partner_id, partner_name, currency_type FROM sv WHERE day = DATE '2026-03-10'
  GROUP BY 1, 2, 3, 4, 5
)
SELECT a.app_id, a.app_name, a.partner_id, a.partner_name, CAST(count(DISTINCT v.udid) AS BIGINT) AS users
FROM a LEFT JOIN ad_views v ON v.app_id = a.app_id AND v.day = DATE '2026-03-10'
GROUP BY 1, 2, 3, 4
