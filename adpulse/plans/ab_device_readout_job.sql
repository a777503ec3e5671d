-- Conversions and spend per device, test against control, for devices seen in one arm only.
WITH d AS (
  SELECT r.udid, any_value(user_type) AS user_type, any_value(control_type) AS control_type
  FROM ad_requests r JOIN arm_lookup l ON r.exp_label = l.opt_soa_type AND r.control_test = l.control_test
  WHERE r.udid IS NOT NULL GROUP BY 1 HAVING count(DISTINCT (l.user_type, l.control_type)) = 1),
a AS (SELECT udid, count(*) AS n, coalesce(-sum(advertiser_amount) / 100, 0) AS spend FROM ad_actions GROUP BY 1),
m AS (
  SELECT user_type, control_type, 'conversions' AS metric, coalesce(n, 0) AS value FROM d LEFT JOIN a USING (udid)
  UNION ALL SELECT user_type, control_type, 'spend', coalesce(spend, 0) FROM d LEFT JOIN a USING (udid)),
s AS (SELECT user_type, metric, control_type, count(*) AS n, avg(value) AS mean, var_samp(value) AS v FROM m GROUP BY 1, 2, 3 HAVING count(*) >= 2),
b AS (SELECT c.user_type, c.metric, c.n AS control_devices, t.n AS test_devices, c.mean AS control_mean, t.mean AS test_mean,
             t.mean - c.mean AS difference, sqrt(t.v / t.n + c.v / c.n) AS std_error
      FROM s c JOIN s t ON c.user_type = t.user_type AND c.metric = t.metric AND c.control_type = 'control' AND t.control_type = 'test')
SELECT *, difference - 1.96 * std_error AS ci_low, difference + 1.96 * std_error AS ci_high FROM b
