-- Distinct (ad_viewid, udid) of 1.0 decisions on persona-only offers; one row or none.
WITH po AS (
  SELECT * FROM offers
  WHERE gender IS NULL AND (age IS NULL OR age = '[]') AND (income IS NULL OR income = '[]')
    AND personas IS NOT NULL AND personas NOT IN ('', '[]')
), pairs AS (
  SELECT DISTINCT d.ad_viewid, d.udid
  FROM persona_decisions d JOIN po ON d.primary_offerid = po.offer_id
)
SELECT CAST(count(ad_viewid) AS BIGINT) AS accepted_cnt FROM pairs HAVING count(*) > 0
