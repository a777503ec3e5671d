-- Conversion rate by how often the device has been shown the offer.
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY udid, offer_id ORDER BY time) AS n, lead(time) OVER (PARTITION BY udid, offer_id ORDER BY time) AS following
  FROM (SELECT DISTINCT udid, offer_id, time FROM ad_views WHERE udid IS NOT NULL AND offer_id IS NOT NULL AND time IS NOT NULL)),
c AS (SELECT DISTINCT e.udid, e.offer_id, n FROM e JOIN ad_actions a ON a.udid = e.udid AND a.offer_id = e.offer_id AND a.time >= e.time AND (following IS NULL OR a.time < following))
SELECT n AS exposure_no, count(*) AS exposures, count(c.n) AS converted, count(c.n) / count(*) AS conversion_rate
FROM e LEFT JOIN c USING (udid, offer_id, n) GROUP BY 1
