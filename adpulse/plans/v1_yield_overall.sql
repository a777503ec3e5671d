-- Impressions and conversions joined row by row to 1.0 decisions on persona-only offer rows.
WITH po AS (
  SELECT * FROM offers
  WHERE gender IS NULL AND (age IS NULL OR age = '[]') AND (income IS NULL OR income = '[]')
    AND personas IS NOT NULL AND personas NOT IN ('', '[]')
), d AS (
  SELECT pd.ad_viewid, pd.udid, pd.primary_offerid FROM persona_decisions pd JOIN po ON pd.primary_offerid = po.offer_id
), imp AS (
  SELECT count(*) AS n FROM ad_views v JOIN d
    ON v.ad_view_id = d.ad_viewid AND v.udid = d.udid AND v.offer_id = d.primary_offerid
  WHERE v.source IN ('offerwall', 'tj_games')
), conv AS (
  SELECT count(*) AS n, sum(a.advertiser_amount) AS amt FROM ad_actions a JOIN d
    ON a.ad_view_id = d.ad_viewid AND a.udid = d.udid AND a.offer_id = d.primary_offerid
)
SELECT CAST(imp.n AS BIGINT) AS impressions, CAST(conv.n AS BIGINT) AS conversions,
       -(conv.amt) / 100 AS spend, conv.n / imp.n AS cvr, -(conv.amt) / 100 / imp.n * 1000 AS ecpm
FROM imp, conv WHERE imp.n > 0 AND conv.n > 0
