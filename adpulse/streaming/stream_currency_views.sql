-- SDK 11.2.0 android views with a device per partition day, app and currency type.
SELECT v.day, ap.app_id, ap.app_name, ap.partner_id, ap.partner_name,
       CASE WHEN c.callback_url ILIKE '%TAP_POINTS_CURRENCY%' THEN 'Managed' ELSE 'Non-managed' END AS currency_type,
       CAST(count(v.udid) AS BIGINT) AS views
FROM ad_views v JOIN app_partners ap ON v.app_id = ap.app_id JOIN currencies c ON v.currency_id = c.currency_id
WHERE v.library_version = '11.2.0' AND ap.app_platform = 'android'
GROUP BY 1, 2, 3, 4, 5, 6
