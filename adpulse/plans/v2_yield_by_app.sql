-- Accepted 2.0 yield per publisher app, named from the app table.
WITH po AS (
  SELECT * FROM offers
  WHERE gender IS NULL AND (age IS NULL OR age = '[]') AND (income IS NULL OR income = '[]')
    AND personas IS NOT NULL AND personas NOT IN ('', '[]')
), d AS (
  SELECT td.avi, td.udid, td.offer_id FROM targeting_decisions td JOIN po ON td.offer_id = po.offer_id
  WHERE td.accepted = 'true'
), imp AS (
  SELECT v.app_id, count(*) AS n FROM ad_views v JOIN d ON v.ad_view_id = d.avi AND v.udid = d.udid AND v.offer_id = d.offer_id
  WHERE v.source IN ('offerwall', 'tj_games') GROUP BY v.app_id
), conv AS (
  SELECT a.publisher_app_id AS app_id, count(*) AS n, sum(a.advertiser_amount) AS amt FROM ad_actions a JOIN d
    ON a.ad_view_id = d.avi AND a.udid = d.udid AND a.offer_id = d.offer_id GROUP BY a.publisher_app_id
)
SELECT imp.app_id, ap.app_name, ap.partner_name, CAST(imp.n AS BIGINT) AS impressions,
       CAST(coalesce(conv.n, 0) AS BIGINT) AS conversions,
       coalesce(-(conv.amt) / 100, 0.0) AS spend, coalesce(conv.n, 0) / imp.n AS cvr,
       coalesce(-(conv.amt) / 100, 0.0) / imp.n * 1000 AS ecpm
FROM imp LEFT JOIN conv ON imp.app_id = conv.app_id JOIN app_partners ap ON ap.app_id = imp.app_id
