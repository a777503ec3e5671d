-- Offers within the top ten by spend per publisher app, ties at the boundary kept.
WITH g AS (
  SELECT publisher_app_id, offer_id, -(sum(advertiser_amount)) / 100 AS spend, count(*) AS conversions
  FROM ad_actions WHERE publisher_app_id IS NOT NULL
  GROUP BY publisher_app_id, offer_id HAVING count(advertiser_amount) > 0
), r AS (
  SELECT *, (SELECT count(*) FROM g g2 WHERE g2.publisher_app_id = g.publisher_app_id AND g2.spend > g.spend) + 1 AS spend_rank
  FROM g
)
SELECT publisher_app_id, offer_id, spend, CAST(conversions AS BIGINT) AS conversions, CAST(spend_rank AS INTEGER) AS spend_rank
FROM r WHERE spend_rank <= 10
