-- Logged 'true' / 'false' counts and shares per persona-only offer.
WITH po AS (
  SELECT * FROM offers
  WHERE gender IS NULL AND (age IS NULL OR age = '[]') AND (income IS NULL OR income = '[]')
    AND personas IS NOT NULL AND personas NOT IN ('', '[]')
), j AS (
  SELECT d.offer_id, d.avi, d.accepted FROM targeting_decisions d JOIN po ON d.offer_id = po.offer_id
), c AS (
  SELECT offer_id,
         count(*) FILTER (WHERE accepted = 'true' AND avi IS NOT NULL) AS a,
         count(*) FILTER (WHERE accepted = 'false' AND avi IS NOT NULL) AS r
  FROM j WHERE accepted IN ('true', 'false') GROUP BY offer_id
)
SELECT offer_id, CAST(a AS BIGINT) AS accepted_requests, a / nullif(a + r, 0) AS accepted_ratio,
       CAST(r AS BIGINT) AS rejected_requests, r / nullif(a + r, 0) AS rejected_ratio,
       CAST(a + r AS BIGINT) AS total_requests
FROM c
