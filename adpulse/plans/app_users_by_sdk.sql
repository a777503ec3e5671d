-- Views with a device and distinct devices per day, app and SDK version.
SELECT v.day, v.app_id, ap.app_name, ap.app_platform, v.library_version,
       CAST(count(v.udid) AS BIGINT) AS views, CAST(count(DISTINCT v.udid) AS BIGINT) AS users
FROM ad_views v JOIN app_partners ap ON v.app_id = ap.app_id
GROUP BY 1, 2, 3, 4, 5
