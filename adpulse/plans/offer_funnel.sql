-- Offerwall funnel per device, app and offer, 2026-03-10 to 2026-03-16, with device ratings.
WITH imp AS (
  SELECT udid, device_type, device_name, app_id, offer_id, count(udid) AS ow_impressions
  FROM ad_views
  WHERE day BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
    AND source IN ('offerwall', 'offerwall_from_message', 'offerwall_interstitial', 'offerwall_pubinitiated')
  GROUP BY 1, 2, 3, 4, 5
), conv AS (
  SELECT udid, device_type, device_name, publisher_app_id, offer_id, count(udid) AS ow_conversions
  FROM ad_actions
  WHERE day BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
    AND source IN ('offerwall', 'offerwall_from_message', 'offerwall_interstitial', 'offerwall_pubinitiated')
  GROUP BY 1, 2, 3, 4, 5
)
SELECT imp.udid, imp.device_type, imp.device_name, imp.app_id, imp.offer_id,
       CAST(imp.ow_impressions AS BIGINT) AS ow_impressions, CAST(conv.ow_conversions AS BIGINT) AS ow_conversions,
       r.date, r.udid AS ratings_udid, r.ratings
FROM imp
LEFT JOIN conv ON imp.udid = conv.udid AND imp.device_type = conv.device_type AND imp.device_name = conv.device_name
             AND imp.app_id = conv.publisher_app_id AND imp.offer_id = conv.offer_id
LEFT JOIN device_ratings r ON imp.udid = r.udid
