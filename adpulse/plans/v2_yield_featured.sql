-- v2 overall yield with rendered featured placements also counted as impressions.
WITH po AS (
  SELECT * FROM offers
  WHERE gender IS NULL AND (age IS NULL OR age = '[]') AND (income IS NULL OR income = '[]')
    AND personas IS NOT NULL AND personas NOT IN ('', '[]')
), d AS (
  SELECT td.avi, td.udid, td.offer_id FROM targeting_decisions td JOIN po ON td.offer_id = po.offer_id
  WHERE td.accepted = 'true'
), imp AS (
  SELECT count(*) AS n FROM ad_views v JOIN d ON v.ad_view_id = d.avi AND v.udid = d.udid AND v.offer_id = d.offer_id
  WHERE v.source IN ('offerwall', 'tj_games')
     OR (v.source IN ('direct_play', 'featured') AND v.path = '[featured_offer_rendered]')
), conv AS (
  SELECT count(*) AS n, sum(a.advertiser_amount) AS amt FROM ad_actions a JOIN d
    ON a.ad_view_id = d.avi AND a.udid = d.udid AND a.offer_id = d.offer_id
)
SELECT CAST(imp.n AS BIGINT) AS impressions, CAST(conv.n AS BIGINT) AS conversions,
       -(conv.amt) / 100 AS spend, conv.n / imp.n AS cvr, -(conv.amt) / 100 / imp.n * 1000 AS ecpm
FROM imp, conv WHERE imp.n > 0 AND conv.n > 0
