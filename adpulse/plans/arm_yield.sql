-- Requests, attributed impressions, conversions and spend per labelled arm and user type.
WITH j AS (
  SELECT d.udid, d.avi AS ad_view_id, d.offer_id, d.accepted, r.udid AS tracking_udid, r.tracking_id,
         r.exp_label AS opt_soa_type, r.control_test
  FROM targeting_decisions d JOIN ad_requests r ON d.avi = r.tracking_id AND d.udid = r.udid
  WHERE d.publisher_app_id IS NOT NULL AND d.publisher_app_id <> ''
), l AS (
  SELECT j.udid, j.ad_view_id, j.tracking_id, j.opt_soa_type, j.control_test, j.offer_id, j.accepted,
         k.user_type, k.targeting_version, k.control_type
  FROM j JOIN arm_lookup k ON j.opt_soa_type = k.opt_soa_type AND j.control_test = k.control_test
), rr AS (
  SELECT DISTINCT ad_view_id, udid, offer_id, user_type, targeting_version, control_type FROM l
), req AS (
  SELECT user_type, targeting_version, control_type, count(DISTINCT ad_view_id) AS requests FROM rr GROUP BY 1, 2, 3
), imp AS (
  SELECT rr.user_type, rr.targeting_version, rr.control_type, count(*) AS n
  FROM ad_views v JOIN rr ON v.ad_view_id = rr.ad_view_id AND v.udid = rr.udid AND v.offer_id = rr.offer_id
  WHERE v.source IN ('offerwall', 'tj_games') GROUP BY 1, 2, 3
), conv AS (
  SELECT rr.user_type, rr.targeting_version, rr.control_type, count(*) AS n, sum(a.advertiser_amount) AS amt
  FROM ad_actions a JOIN rr ON a.ad_view_id = rr.ad_view_id AND a.udid = rr.udid AND a.offer_id = rr.offer_id
  GROUP BY 1, 2, 3
)
SELECT req.user_type, req.targeting_version, req.control_type, CAST(req.requests AS BIGINT) AS requests,
       CAST(coalesce(imp.n, 0) AS BIGINT) AS impressions, CAST(coalesce(conv.n, 0) AS BIGINT) AS conversions,
       coalesce(-(conv.amt) / 100, 0.0) AS spend,
       coalesce(conv.n, 0) / nullif(coalesce(imp.n, 0), 0) AS cvr,
       coalesce(-(conv.amt) / 100, 0.0) / nullif(coalesce(imp.n, 0), 0) * 1000 AS ecpm
FROM req
LEFT JOIN imp ON req.user_type = imp.user_type AND req.targeting_version = imp.targeting_version AND req.control_type = imp.control_type
LEFT JOIN conv ON req.user_type = conv.user_type AND req.targeting_version = conv.targeting_version AND req.control_type = conv.control_type
