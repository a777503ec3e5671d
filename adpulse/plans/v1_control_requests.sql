-- Request lines in the control arm of the targeting 1.0 ratio split; one row or none.
WITH typed AS (
  SELECT tracking_id, control_test,
         CASE WHEN regexp_full_match(lower(exp_label), '.*offerwall.new') THEN 'new'
              WHEN regexp_full_match(lower(exp_label), '.*offerwall.old') THEN 'old'
              ELSE 'unknown' END AS ut
  FROM ad_requests
), armed AS (
  SELECT tracking_id,
         CASE WHEN ut = 'unknown' OR control_test IS NULL THEN 'unknown'
              WHEN ut = 'new' THEN CASE WHEN control_test IN ('7','8','9') THEN 'test' ELSE 'control' END
              ELSE CASE WHEN control_test IN ('1','2','3') THEN 'test' ELSE 'control' END END AS arm
  FROM typed
)
SELECT 'control' AS control_test, CAST(count(tracking_id) AS BIGINT) AS requests
FROM armed WHERE arm = 'control'
HAVING count(*) > 0
