-- Per-offer 1.0 yield: impression groups left-joined to conversion groups on offer.
WITH po AS (
  SELECT * FROM offers
  WHERE gender IS NULL AND (age IS NULL OR age = '[]') AND (income IS NULL OR income = '[]')
    AND personas IS NOT NULL AND personas NOT IN ('', '[]')
), d AS (
  SELECT pd.ad_viewid, pd.udid, pd.primary_offerid FROM persona_decisions pd JOIN po ON pd.primary_offerid = po.offer_id
), imp AS (
  SELECT v.offer_id, count(*) AS n FROM ad_views v JOIN d
    ON v.ad_view_id = d.ad_viewid AND v.udid = d.udid AND v.offer_id = d.primary_offerid
  WHERE v.source IN ('offerwall', 'tj_games') GROUP BY v.offer_id
), conv AS (
  SELECT a.offer_id, count(*) AS n, sum(a.advertiser_amount) AS amt FROM ad_actions a JOIN d
    ON a.ad_view_id = d.ad_viewid AND a.udid = d.udid AND a.offer_id = d.primary_offerid
  GROUP BY a.offer_id
)
SELECT imp.offer_id, CAST(imp.n AS BIGINT) AS impressions, CAST(coalesce(conv.n, 0) AS BIGINT) AS conversions,
       coalesce(-(conv.amt) / 100, 0.0) AS spend, coalesce(conv.n, 0) / imp.n AS cvr,
       coalesce(-(conv.amt) / 100, 0.0) / imp.n * 1000 AS ecpm
FROM imp LEFT JOIN conv ON imp.offer_id = conv.offer_id
