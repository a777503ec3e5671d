-- Accepted (distinct 1.0 pairs on persona-only offers) against the control-arm line count.
WITH po AS (
  SELECT * FROM offers
  WHERE gender IS NULL AND (age IS NULL OR age = '[]') AND (income IS NULL OR income = '[]')
    AND personas IS NOT NULL AND personas NOT IN ('', '[]')
), pairs AS (
  SELECT DISTINCT d.ad_viewid, d.udid FROM persona_decisions d JOIN po ON d.primary_offerid = po.offer_id
), acc AS (
  SELECT count(ad_viewid) AS a FROM pairs HAVING count(*) > 0
), typed AS (
  SELECT tracking_id, control_test,
         CASE WHEN regexp_full_match(lower(exp_label), '.*offerwall.new') THEN 'new'
              WHEN regexp_full_match(lower(exp_label), '.*offerwall.old') THEN 'old'
              ELSE 'unknown' END AS ut
  FROM ad_requests
), tot AS (
  SELECT count(tracking_id) AS t FROM typed
  WHERE ut <> 'unknown' AND control_test IS NOT NULL
    AND ((ut = 'new' AND control_test NOT IN ('7','8','9')) OR (ut = 'old' AND control_test NOT IN ('1','2','3')))
  HAVING count(*) > 0
)
SELECT CAST(a AS BIGINT) AS accepted_requests,
       a / nullif(t, 0) AS accepted_ratio,
       CAST(t - a AS BIGINT) AS rejected_requests,
       (t - a) / nullif(t, 0) AS rejected_ratio,
       CAST(t AS BIGINT) AS total_requests
FROM acc, tot
