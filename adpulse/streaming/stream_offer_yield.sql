-- Impressions, conversions and spend per UTC event day and offer, either side present.
WITH e AS (
  SELECT CAST(time AS DATE) AS event_day, offer_id, 1 AS imp, 0 AS conv, NULL::BIGINT AS amt
  FROM ad_views WHERE source IN ('offerwall', 'tj_games')
  UNION ALL
  SELECT CAST(time AS DATE), offer_id, 0, 1, advertiser_amount FROM ad_actions
)
SELECT event_day, offer_id, CAST(sum(imp) AS BIGINT) AS impressions, CAST(sum(conv) AS BIGINT) AS conversions,
       coalesce(-(sum(amt)) / 100, 0.0) AS spend
FROM e GROUP BY 1, 2
