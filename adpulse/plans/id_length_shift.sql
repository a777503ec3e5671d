-- The day that best divides each app's devices into two distributions of publisher user id length.
WITH f AS (
  SELECT publisher_app_id AS app_id, day, coalesce(length(publisher_user_id), -1) AS len,
         row_number() OVER (PARTITION BY publisher_app_id, udid ORDER BY day, time NULLS LAST, coalesce(length(publisher_user_id), -1)) AS k
  FROM ad_actions WHERE publisher_app_id IS NOT NULL AND udid IS NOT NULL),
d AS (SELECT app_id, day, len FROM f WHERE k = 1),
c AS (SELECT DISTINCT app_id, day FROM d a WHERE day > (SELECT min(day) FROM d b WHERE a.app_id = b.app_id)),
x AS (SELECT DISTINCT app_id, len FROM d),
p AS (
  SELECT c.app_id, c.day, x.len, count(*) FILTER (d.day < c.day) AS a, count(*) FILTER (d.day >= c.day) AS b,
         count(*) FILTER (d.day < c.day AND d.len <= x.len) AS ax, count(*) FILTER (d.day >= c.day AND d.len <= x.len) AS bx
  FROM c JOIN x USING (app_id) JOIN d USING (app_id) GROUP BY 1, 2, 3),
s AS (SELECT app_id, day, any_value(a) AS a, any_value(b) AS b, max(abs(ax / a - bx / b)) * sqrt(any_value(a * b / (a + b))) AS score FROM p GROUP BY 1, 2),
m AS (SELECT *, max(score) OVER (PARTITION BY app_id) AS best FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY day) AS k FROM m WHERE score >= best - 1e-9)
SELECT app_id, day AS shift_day, a AS devices_before, b AS devices_after, score,
       least(1, 2 * (SELECT count(*) FROM c) * exp(-2 * score * score)) AS p_value, least(1, 2 * (SELECT count(*) FROM c) * exp(-2 * score * score)) <= 0.01 AS alarm
FROM r WHERE k = 1
