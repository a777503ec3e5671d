-- Every conversion with the latest view of equal device and offer that is not after it.
WITH a AS (SELECT *, row_number() OVER () AS n FROM ad_actions),
j AS (
  SELECT a.n, v.ad_view_id, v.source, v.time,
         row_number() OVER (PARTITION BY a.n ORDER BY v.time DESC, v.ad_view_id NULLS LAST, v.source NULLS LAST) AS k
  FROM a JOIN ad_views v ON a.udid = v.udid AND a.offer_id = v.offer_id AND v.time <= a.time
)
SELECT a.ad_view_id, a.udid, a.offer_id, a.advertiser_amount, a.time AS action_time,
       j.ad_view_id AS view_request_id, j.source AS view_source, j.time AS view_time,
       (epoch_us(a.time) - epoch_us(j.time)) / 1000000.0 AS delay_seconds
FROM a LEFT JOIN j ON a.n = j.n AND j.k = 1
