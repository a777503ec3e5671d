-- Every request line with user type and its arm under the three rule sets.
WITH t AS (
  SELECT r.tracking_id, r.udid, r.control_test, CASE WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.new') THEN 'new'
              WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.old') THEN 'old'
              ELSE 'unknown' END AS user_type FROM ad_requests r
)
SELECT tracking_id, udid, control_test, user_type,
  CASE WHEN user_type = 'unknown' OR control_test IS NULL THEN 'unknown'
       WHEN user_type = 'new' THEN CASE WHEN control_test IN ('7','8','9') THEN 'test' ELSE 'control' END
       ELSE CASE WHEN control_test IN ('1','2','3') THEN 'test' ELSE 'control' END END AS arm_ratio,
  CASE WHEN user_type = 'unknown' OR control_test IS NULL THEN 'other'
       WHEN user_type = 'new' THEN CASE WHEN control_test IN ('0','1','2','3','4','5','6') THEN 'control' ELSE 'unknown' END
       ELSE CASE WHEN control_test IN ('0','4','5','6') THEN 'control' ELSE 'unknown' END END AS arm_eval_v1,
  CASE WHEN user_type = 'unknown' OR control_test IS NULL THEN 'other'
       WHEN user_type = 'new' THEN CASE WHEN control_test IN ('7','8','9') THEN 'test' ELSE 'unknown' END
       ELSE CASE WHEN control_test IN ('1','2','3') THEN 'test' ELSE 'unknown' END END AS arm_eval_v2
FROM t
