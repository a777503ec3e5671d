-- Offers that the same devices converted on, and how much more often than chance.
WITH p AS (SELECT DISTINCT udid, offer_id FROM ad_actions WHERE udid IS NOT NULL AND offer_id IS NOT NULL),
o AS (SELECT offer_id, count(*) AS n FROM p GROUP BY 1),
b AS (SELECT x.offer_id AS offer_a, y.offer_id AS offer_b, count(*) AS n
      FROM p x JOIN p y ON x.udid = y.udid AND x.offer_id < y.offer_id GROUP BY 1, 2)
SELECT offer_a, offer_b, oa.n AS devices_a, ob.n AS devices_b, b.n AS devices_both,
       b.n * CAST((SELECT count(DISTINCT udid) FROM p) AS DOUBLE) / (oa.n * ob.n) AS lift
FROM b JOIN o oa ON oa.offer_id = offer_a JOIN o ob ON ob.offer_id = offer_b
