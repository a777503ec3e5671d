-- Offerwall impressions, conversions and spend per (day, offer), full outer join of both sides.
WITH imp AS (
  SELECT day, offer_id, count(*) AS n FROM ad_views
  WHERE source IN ('offerwall', 'offerwall_from_message', 'offerwall_interstitial', 'offerwall_pubinitiated')
  GROUP BY day, offer_id
), conv AS (
  SELECT day, offer_id, count(*) AS n, sum(advertiser_amount) AS amt FROM ad_actions
  WHERE source IN ('offerwall', 'offerwall_from_message', 'offerwall_interstitial', 'offerwall_pubinitiated')
  GROUP BY day, offer_id
)
SELECT coalesce(imp.day, conv.day) AS day, coalesce(imp.offer_id, conv.offer_id) AS offer_id,
       CAST(coalesce(imp.n, 0) AS BIGINT) AS impressions, CAST(coalesce(conv.n, 0) AS BIGINT) AS conversions,
       coalesce(-(conv.amt) / 100, 0.0) AS spend,
       coalesce(conv.n, 0) / nullif(coalesce(imp.n, 0), 0) AS cvr
FROM imp FULL OUTER JOIN conv ON imp.day = conv.day AND imp.offer_id = conv.offer_id
