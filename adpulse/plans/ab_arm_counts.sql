-- Labelled 2.0 rows per arm and raw logged flag.
WITH j AS (
  SELECT d.udid, d.avi AS ad_view_id, d.offer_id, d.accepted, r.udid AS tracking_udid, r.tracking_id,
         r.exp_label AS opt_soa_type, r.control_test
  FROM targeting_decisions d JOIN ad_requests r ON d.avi = r.tracking_id AND d.udid = r.udid
  WHERE d.publisher_app_id IS NOT NULL AND d.publisher_app_id <> ''
), l AS (
  SELECT j.udid, j.ad_view_id, j.tracking_id, j.opt_soa_type, j.control_test, j.offer_id, j.accepted,
         k.user_type, k.targeting_version, k.control_type
  FROM j JOIN arm_lookup k ON j.opt_soa_type = k.opt_soa_type AND j.control_test = k.control_test
)
SELECT control_type, accepted, CAST(count(*) AS BIGINT) AS count_requests FROM l GROUP BY 1, 2
