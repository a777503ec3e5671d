-- Distinct (avi, udid) per offer, user type and persona-list decision of valid 2.0 rows.
WITH d AS (
  SELECT avi, udid, offer_id,
         CASE WHEN coalesce(list_has_any(regexp_extract_all(offer_persona, '[0-9]+'),
                                         regexp_extract_all(device_persona, '[0-9]+')), false)
              THEN 'accepted' ELSE 'rejected' END AS accepted
  FROM targeting_decisions
  WHERE publisher_app_id IS NOT NULL AND publisher_app_id <> '' AND offer_persona IS NOT NULL AND offer_persona <> ''
), j AS (
  SELECT d.*, CASE WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.new') THEN 'new'
              WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.old') THEN 'old'
              ELSE 'unknown' END AS user_type, r.control_test
  FROM d JOIN ad_requests r ON d.avi = r.tracking_id
)
SELECT offer_id, user_type, accepted,
       CAST(count(DISTINCT (avi, coalesce(udid, chr(0) || 'null'))) AS BIGINT) AS freq
FROM j WHERE user_type IN ('new', 'old') AND control_test IS NOT NULL
GROUP BY 1, 2, 3
