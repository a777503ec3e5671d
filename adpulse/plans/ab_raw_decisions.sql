-- Every targeted 1.0 decision x request-line row per offer, user type and decision.
WITH d AS (
  SELECT ad_viewid, primary_offerid,
         CASE WHEN pval_confidence_score IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS accepted
  FROM persona_decisions WHERE is_offer_persona_targeted
)
SELECT d.primary_offerid AS offer_id, CASE WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.new') THEN 'new'
              WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.old') THEN 'old'
              ELSE 'unknown' END AS user_type, d.accepted, CAST(count(*) AS BIGINT) AS freq
FROM d JOIN ad_requests r ON d.ad_viewid = r.tracking_id
GROUP BY 1, 2, 3
