-- Logged 'true' / 'false' counts and shares of 2.0 decisions on persona-only offer rows, per publisher app.
WITH po AS (
  SELECT * FROM offers
  WHERE gender IS NULL AND (age IS NULL OR age = '[]') AND (income IS NULL OR income = '[]')
    AND personas IS NOT NULL AND personas NOT IN ('', '[]')
), c AS (
  SELECT d.publisher_app_id,
         count(*) FILTER (WHERE d.accepted = 'true' AND d.avi IS NOT NULL) AS a,
         count(*) FILTER (WHERE d.accepted = 'false' AND d.avi IS NOT NULL) AS r
  FROM targeting_decisions d JOIN po ON d.offer_id = po.offer_id
  WHERE d.accepted IN ('true', 'false') GROUP BY 1
)
SELECT publisher_app_id, CAST(a AS BIGINT) AS accepted_requests, a / nullif(a + r, 0) AS accepted_ratio,
       CAST(r AS BIGINT) AS rejected_requests, r / nullif(a + r, 0) AS rejected_ratio,
       CAST(a + r AS BIGINT) AS total_requests
FROM c
