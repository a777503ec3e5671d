-- Valid 2.0 decisions joined to request-log lines on request id and device.
WITH j AS (
  SELECT d.udid, d.avi AS ad_view_id, d.offer_id, d.accepted, r.udid AS tracking_udid, r.tracking_id,
         r.exp_label AS opt_soa_type, r.control_test
  FROM targeting_decisions d JOIN ad_requests r ON d.avi = r.tracking_id AND d.udid = r.udid
  WHERE d.publisher_app_id IS NOT NULL AND d.publisher_app_id <> ''
)
SELECT * FROM j
