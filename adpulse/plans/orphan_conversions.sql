-- Conversions without a view of equal request id, device and offer.
SELECT a.ad_view_id, a.udid, a.offer_id, a.publisher_app_id, a.advertiser_amount, a.day
FROM ad_actions a
WHERE NOT EXISTS (SELECT 1 FROM ad_views v WHERE v.ad_view_id = a.ad_view_id AND v.udid = a.udid AND v.offer_id = a.offer_id)
