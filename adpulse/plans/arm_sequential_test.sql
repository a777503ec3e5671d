-- Converting devices per arm up to each day, and the evidence that the test arm wins more than its share of buckets.
WITH s AS (SELECT user_type, count(*) FILTER (control_type = 'test') / count(*) AS s FROM arm_lookup WHERE control_type IN ('test', 'control') GROUP BY 1),
d AS (
  SELECT r.udid, any_value(l.user_type) AS user_type, any_value(l.control_type) AS control_type
  FROM ad_requests r JOIN arm_lookup l ON r.exp_label = l.opt_soa_type AND r.control_test = l.control_test
  WHERE r.udid IS NOT NULL GROUP BY 1 HAVING count(DISTINCT (l.user_type, l.control_type)) = 1),
c AS (SELECT udid, min(day) AS day FROM ad_actions GROUP BY 1),
n AS (
  SELECT user_type, day, count(*) FILTER (control_type = 'test') AS x, count(*) FILTER (control_type = 'control') AS y
  FROM c JOIN d USING (udid) WHERE control_type IN ('test', 'control') GROUP BY 1, 2),
r AS (
  SELECT user_type, day, CAST(sum(x) OVER w AS BIGINT) AS x, CAST(sum(y) OVER w AS BIGINT) AS y, s
  FROM n JOIN s USING (user_type) WHERE s > 0 AND s < 1 WINDOW w AS (PARTITION BY user_type ORDER BY day)),
e AS (SELECT *, lgamma(x + 1) + lgamma(y + 1) - lgamma(x + y + 2) - x * ln(s) - y * ln(1 - s) AS log_evidence FROM r)
SELECT user_type, day, x AS test_converters, y AS control_converters, x * (1 - s) / nullif(y * s, 0) AS rate_ratio, log_evidence,
       least(1, exp(-max(log_evidence) OVER (PARTITION BY user_type ORDER BY day))) AS p_value
FROM e
