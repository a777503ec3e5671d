-- SDK 11.2.0 views on android apps per app and currency type, 2026-03-10 to 2026-03-17.
WITH sv AS (
  SELECT v.udid, v.day, ap.app_id, ap.app_name, ap.partner_id, ap.partner_name, c.callback_url,
         CASE WHEN c.callback_url ILIKE '%TAP_POINTS_CURRENCY%' THEN 'Managed' ELSE 'Non-managed' END AS currency_type
  FROM ad_views v JOIN app_partners ap ON v.app_id = ap.app_id JOIN currencies c ON v.currency_id = c.currency_id
  WHERE v.library_version = '11.2.0' AND ap.app_platform = 'android'
)
SELECT app_id, app_name, partner_id, partner_name, currency_type, CAST(count(udid) AS BIGINT) AS sdk11_2_0_views
FROM sv WHERE day BETWEEN DATE '2026-03-10' AND DATE '2026-03-17'
GROUP BY 1, 2, 3, 4, 5 ORDER BY 6 DESC
