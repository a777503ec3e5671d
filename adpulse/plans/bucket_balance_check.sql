-- Distinct devices per user type and bucket, shares, and the chi-square against even buckets.
WITH t AS (
  SELECT r.udid, r.control_test, CASE WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.new') THEN 'new'
              WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.old') THEN 'old'
              ELSE 'unknown' END AS user_type FROM ad_requests r
), k AS (
  SELECT * FROM t WHERE user_type IN ('new', 'old') AND control_test IN ('0','1','2','3','4','5','6','7','8','9')
), g AS (
  SELECT DISTINCT k.user_type, b.control_test
  FROM k, (SELECT unnest(['0','1','2','3','4','5','6','7','8','9']) AS control_test) b
), c AS (
  SELECT g.user_type, g.control_test,
         (SELECT count(DISTINCT udid) FROM k WHERE k.user_type = g.user_type AND k.control_test = g.control_test) AS devices
  FROM g
), n AS (SELECT user_type, sum(devices) AS n FROM c GROUP BY user_type)
SELECT c.user_type, c.control_test, CAST(c.devices AS BIGINT) AS devices,
       c.devices / nullif(n.n, 0) AS share,
       (SELECT sum((c2.devices - n.n / 10.0) ^ 2 / nullif(n.n / 10.0, 0)) FROM c c2 WHERE c2.user_type = c.user_type) AS chi_square
FROM c JOIN n ON c.user_type = n.user_type
