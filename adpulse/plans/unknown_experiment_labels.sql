-- Request labels and buckets with no arm lookup row.
SELECT exp_label, control_test, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT udid) AS BIGINT) AS devices
FROM ad_requests r
WHERE NOT EXISTS (SELECT 1 FROM arm_lookup k WHERE k.opt_soa_type = r.exp_label AND k.control_test = r.control_test)
GROUP BY 1, 2
