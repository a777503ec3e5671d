-- Distinct (ad_viewid, udid) per offer, user type and 1.0 decision, known type and bucket only.
WITH d AS (
  SELECT ad_viewid, udid, primary_offerid,
         CASE WHEN pval_confidence_score IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS accepted
  FROM persona_decisions WHERE is_offer_persona_targeted
), j AS (
  SELECT d.*, CASE WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.new') THEN 'new'
              WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.old') THEN 'old'
              ELSE 'unknown' END AS user_type, r.control_test
  FROM d JOIN ad_requests r ON d.ad_viewid = r.tracking_id
)
SELECT primary_offerid AS offer_id, user_type, accepted,
       CAST(count(DISTINCT (ad_viewid, coalesce(udid, chr(0) || 'null'))) AS BIGINT) AS freq
FROM j WHERE user_type IN ('new', 'old') AND control_test IS NOT NULL
GROUP BY 1, 2, 3
