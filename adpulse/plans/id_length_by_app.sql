-- Id length profile per app name, partner name and currency type of one day's affected apps.
WITH sv AS (
  SELECT v.udid, v.day, ap.app_id, ap.app_name, ap.partner_id, ap.partner_name, c.callback_url,
         CASE WHEN c.callback_url ILIKE '%TAP_POINTS_CURRENCY%' THEN 'Managed' ELSE 'Non-managed' END AS currency_type
  FROM ad_views v JOIN app_partners ap ON v.app_id = ap.app_id JOIN currencies c ON v.currency_id = c.currency_id
  WHERE v.library_version = '11.2.0' AND ap.app_platform = 'android'
), a AS (
  SELECT app_id, app_name, partner_id, partner_name, currency_type FROM sv WHERE day = DATE '2026-03-10'
  GROUP BY 1, 2, 3, 4, 5
)
SELECT a.app_name, a.partner_name, a.currency_type, CAST(length(x.publisher_user_id) AS INTEGER) AS id_length,
       CAST(count(DISTINCT x.publisher_user_id) AS BIGINT) AS distinct_userid,
       CAST(count(*) AS BIGINT) AS count_star,
       ((200 * count(DISTINCT x.publisher_user_id) + count(*)) // (2 * count(*))) / 100 AS pct_unique
FROM ad_actions x JOIN a ON x.publisher_app_id = a.app_id
WHERE x.day = DATE '2026-03-10'
GROUP BY 1, 2, 3, 4 ORDER BY 4 DESC NULLS LAST
